-- Areas rated more than once with different levels.
WITH r AS (SELECT string_split(stop_point_id, ':')[-1] AS zdaid, accessibility_level_id AS lvl FROM access_ratings)
SELECT zdaid, count(*) AS n_ratings, count(DISTINCT lvl) AS n_levels, min(lvl) AS min_level, max(lvl) AS max_level
FROM r WHERE zdaid IS NOT NULL GROUP BY zdaid HAVING count(DISTINCT lvl) >= 2
