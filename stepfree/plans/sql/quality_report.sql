-- needs: clean_inputs
-- Rows that fail each check the ranking relies on.
, stations AS (SELECT DISTINCT TRY_CAST(zdcid AS DOUBLE) AS id FROM stop_areas),
taps AS (
  SELECT *, ID_ZDC IS NULL OR ID_ZDC NOT IN (SELECT id FROM stations WHERE id IS NOT NULL) AS no_station,
         coalesce(year(CASE WHEN regexp_full_match(JOUR, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(JOUR AS DATE)
                            WHEN regexp_full_match(JOUR, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(JOUR, '%d/%m/%Y') AS DATE) END), 0) AS y,
         regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS readable
  FROM tap_counts WHERE contains(src_file, '2024')
),
areas AS (SELECT zdaid, (SELECT count(DISTINCT b.zdcid) FROM stop_areas b WHERE b.zdaid = a.zdaid) AS n FROM stop_areas a),
ratings AS (SELECT r.*, string_split(stop_point_id, ':')[-1] AS area FROM access_ratings r),
checks AS (
  SELECT 'tap_station' AS check_name, count(*) AS n_rows, count_if(no_station) AS n_failed FROM taps
  UNION ALL SELECT 'tap_measure', count(*), count_if(readable IS NOT TRUE) FROM taps
  UNION ALL SELECT 'tap_day', count(*), count_if(y <> 2024) FROM taps
  UNION ALL SELECT 'tap_repeat', count(*), count(*) - count(DISTINCT (src_file, src_row)) FROM taps
  UNION ALL SELECT 'area_station', count(*), count_if(n <> 1) FROM areas
  UNION ALL SELECT 'area_repeat', count(*), count(*) - count(DISTINCT zdaid) FROM areas
  UNION ALL SELECT 'rating_area', count(*), count_if(area IS NULL OR area NOT IN (SELECT zdaid FROM stop_areas)) FROM ratings
  UNION ALL SELECT 'rating_level', count(*), count_if(accessibility_level_id IS NULL) FROM ratings
  UNION ALL SELECT 'rating_repeat', count(*), count(*) - count(DISTINCT coalesce('=' || stop_point_id, '')) FROM ratings
)
SELECT *, CASE WHEN n_rows > 0 THEN 100.0 * n_failed / n_rows END AS pct_failed FROM checks
