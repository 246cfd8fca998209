-- Distinct area ids per exact (name, town) pair.
SELECT zdaname, zdatown, count(DISTINCT zdaid) AS n_ids, count(*) AS n_rows
FROM stop_areas WHERE zdaname IS NOT NULL AND zdatown IS NOT NULL GROUP BY zdaname, zdatown
