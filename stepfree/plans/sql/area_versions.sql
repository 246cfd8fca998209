-- Area ids filed more than once, and how their records differ.
WITH d AS (SELECT zdaid, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM stop_areas) GROUP BY zdaid)
SELECT a.zdaid, count(*) AS n_rows, count(DISTINCT zdaversion) AS n_versions, count(DISTINCT zdcid) AS n_stations,
       count(DISTINCT zdaname) AS n_names, count(*) - any_value(d.n_distinct) AS exact_repeats
FROM stop_areas a JOIN d ON a.zdaid = d.zdaid
GROUP BY a.zdaid HAVING count(*) > 1
