-- Join coverage with thousands separators and one-decimal percentages.
WITH known AS (SELECT DISTINCT CASE WHEN regexp_full_match(trim(zdcid, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(zdcid, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS s FROM stop_areas),
taps AS (SELECT ID_ZDC FROM tap_counts WHERE contains(src_file, '2024')),
t AS (SELECT count(*) AS n_rows,
             count_if(ID_ZDC IS NULL OR NOT EXISTS (SELECT 1 FROM known WHERE known.s = taps.ID_ZDC)) AS n_unmatched
      FROM taps),
r0 AS (SELECT string_split(stop_point_id, ':')[-1] AS tok FROM access_ratings),
r AS (SELECT count(*) AS n_rows,
             count_if(tok IS NULL OR NOT EXISTS (SELECT 1 FROM stop_areas a WHERE a.zdaid = r0.tok)) AS n_unmatched
      FROM r0),
cov AS (
  SELECT 'taps_to_areas' AS check_name, n_rows, n_unmatched,
         CASE WHEN n_rows > 0 THEN 100.0 * n_unmatched / n_rows END AS pct_unmatched FROM t
  UNION ALL
  SELECT 'ratings_to_areas', n_rows, n_unmatched, CASE WHEN n_rows > 0 THEN 100.0 * n_unmatched / n_rows END FROM r
)
SELECT check_name, format('{:,}', n_unmatched) AS n_text,
       CASE WHEN pct_unmatched IS NOT NULL THEN printf('%.1f', round(pct_unmatched, 1)) || '%' END AS pct_text
FROM cov
