-- Per station: stop areas by type and how many carry a rated level.
WITH a AS (
  SELECT CASE WHEN regexp_full_match(zdcid, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(zdcid, '^([0-9]+)', 1) AS BIGINT) END AS zdcid,
         zdaid, zdatype
  FROM stop_areas
),
rated AS (SELECT DISTINCT string_split(stop_point_id, ':')[-1] AS zdaid FROM access_ratings
          WHERE accessibility_level_id IS NOT NULL AND stop_point_id IS NOT NULL)
SELECT zdcid, count(DISTINCT zdaid) AS n_areas,
       count(DISTINCT zdaid) FILTER (WHERE zdatype = 'railStation') AS n_rail,
       count(DISTINCT zdaid) FILTER (WHERE zdatype = 'metroStation') AS n_metro,
       count(DISTINCT zdaid) FILTER (WHERE zdatype = 'liftStation') AS n_lift,
       count(DISTINCT zdaid) FILTER (WHERE zdatype IS NULL OR zdatype NOT IN ('railStation', 'metroStation', 'liftStation')) AS n_other,
       count(DISTINCT zdaid) FILTER (WHERE zdaid IN (SELECT zdaid FROM rated)) AS n_rated
FROM a WHERE zdcid IS NOT NULL GROUP BY zdcid
