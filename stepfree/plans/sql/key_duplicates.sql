-- Rows beyond the first for the area id and the raw stop point id (null counted as one value).
SELECT 'stop_areas' AS table_name, 'zdaid' AS key_column, count(*) AS n_rows,
       count(DISTINCT coalesce(zdaid, chr(0) || 'null')) AS n_distinct,
       count(*) - count(DISTINCT coalesce(zdaid, chr(0) || 'null')) AS n_duplicates
FROM stop_areas
UNION ALL
SELECT 'access_ratings', 'stop_point_id', count(*),
       count(DISTINCT coalesce(stop_point_id, chr(0) || 'null')),
       count(*) - count(DISTINCT coalesce(stop_point_id, chr(0) || 'null'))
FROM access_ratings
