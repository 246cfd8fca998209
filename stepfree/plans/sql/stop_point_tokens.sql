-- Area id extracted from each distinct stop point id.
SELECT stop_point_id, string_split(stop_point_id, ':')[-1] AS token, count(*) AS n_rows
FROM access_ratings GROUP BY stop_point_id
