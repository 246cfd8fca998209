-- Does every stop area belong to exactly one station (non-null raw id text)?
WITH per AS (SELECT zdaid, count(DISTINCT zdcid) AS k FROM stop_areas GROUP BY zdaid)
SELECT count(*) AS n_areas, count_if(k <> 1) AS n_violating, count_if(k <> 1) = 0 AS holds FROM per
