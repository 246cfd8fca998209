-- needs: clean_inputs gold_ctes
-- Per ranked station, the closest one with a better level, by comparing all pairs of points.
, points AS (
  SELECT DISTINCT g.ID_ZDC, g.score_pmr, a.zdaxepsg2154 AS x, a.zdayepsg2154 AS y
  FROM gold g
  JOIN stop_areas a ON CASE WHEN regexp_full_match(a.zdcid, '[0-9]+(\.0+)?') THEN CAST(regexp_extract(a.zdcid, '^([0-9]+)', 1) AS BIGINT) END = g.ID_ZDC
  WHERE a.zdatype IN ('metroStation', 'railStation', 'liftStation') AND isfinite(a.zdaxepsg2154) AND isfinite(a.zdayepsg2154)
),
pairs AS (
  SELECT p.ID_ZDC, q.ID_ZDC AS nearest_id, q.score_pmr AS nearest_score, min(sqrt((p.x - q.x) ** 2 + (p.y - q.y) ** 2)) AS distance_m
  FROM points p JOIN points q ON q.score_pmr > p.score_pmr GROUP BY ALL
),
closest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY ID_ZDC ORDER BY distance_m, nearest_id) = 1)
SELECT g.ID_ZDC, g.rank_priorite, g.score_pmr, p.nearest_id, p.nearest_score, p.distance_m
FROM gold g LEFT JOIN closest p ON p.ID_ZDC = g.ID_ZDC
