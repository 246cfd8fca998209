-- needs: clean_inputs gold_ctes
-- What became of each tap row of the period, summed up per tap file.
, known AS (
  SELECT DISTINCT TRY_CAST(trim(zdcid, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) AS station FROM stop_areas
  WHERE regexp_full_match(trim(zdcid, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
rows_of_period AS (
  SELECT t.src_file, t.src_row, t.JOUR, t.ID_ZDC, t.CATEGORIE_TITRE,
         CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS measure,
         CASE WHEN t.ID_ZDC IS NULL THEN 'no_station'
              WHEN t.ID_ZDC NOT IN (SELECT station FROM known) THEN 'unknown_station'
              WHEN t.ID_ZDC NOT IN (SELECT zdcid FROM clean_areas WHERE zdcid IS NOT NULL) THEN 'no_wanted_area'
              WHEN t.ID_ZDC NOT IN (SELECT ID_ZDC FROM gold) THEN 'no_level' END AS lost
  FROM tap_counts t WHERE contains(t.src_file, '2024')
),
copies AS (
  SELECT *, row_number() OVER (PARTITION BY src_file, src_row) AS copy FROM rows_of_period
),
fates AS (
  SELECT src_file, measure,
         CASE WHEN lost IS NOT NULL THEN lost
              WHEN copy > 1 THEN 'repeat'
              WHEN row_number() OVER (PARTITION BY ID_ZDC, JOUR, CATEGORIE_TITRE ORDER BY src_file, src_row, copy) > 1 THEN 'not_first'
              ELSE 'counted' END AS fate
  FROM copies
)
SELECT src_file, fate, count(*) AS n_rows, count_if(measure IS NULL) AS n_unparsed, coalesce(sum(measure), 0.0) AS taps
FROM fates GROUP BY src_file, fate
