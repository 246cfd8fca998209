-- Tap rows without a known station, by old id, stop code and label, with the station that code or label names.
WITH areas AS (
  SELECT CAST(regexp_extract(zdcid, '^([0-9]+)', 1) AS BIGINT) AS station,
         nullif(trim(regexp_replace(strip_accents(upper(zdaname)), '\s+', ' ', 'g')), '') AS label
  FROM stop_areas WHERE regexp_full_match(zdcid, '[0-9]+(\.0+)?')
),
taps AS (
  SELECT DISTINCT src_file, src_row, ID_ZDC, CODE_STIF_ARRET AS code,
         nullif(trim(regexp_replace(strip_accents(upper(LIBELLE_ARRET)), '\s+', ' ', 'g')), '') AS label,
         CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS measure,
         ID_ZDC IS NOT NULL AND ID_ZDC IN (SELECT station FROM areas) AS is_known
  FROM tap_counts
),
by_code AS (
  SELECT code, CAST(min(ID_ZDC) AS BIGINT) AS station FROM taps WHERE is_known AND code IS NOT NULL
  GROUP BY code HAVING min(ID_ZDC) = max(ID_ZDC)
),
named AS (SELECT label, CAST(ID_ZDC AS BIGINT) AS station FROM taps WHERE is_known UNION SELECT label, station FROM areas),
by_label AS (
  SELECT label, min(station) AS station FROM named WHERE label IS NOT NULL GROUP BY label HAVING min(station) = max(station)
)
SELECT t.ID_ZDC AS old_id, t.code AS stop_code, t.label, coalesce(c.station, l.station) AS new_id,
       CASE WHEN c.station IS NOT NULL THEN 'code' WHEN l.station IS NOT NULL THEN 'label' END AS found_by,
       count(*) AS n_rows, coalesce(sum(t.measure), 0.0) AS taps
FROM taps t LEFT JOIN by_code c ON t.code = c.code LEFT JOIN by_label l ON t.label = l.label
WHERE NOT t.is_known
GROUP BY ALL
