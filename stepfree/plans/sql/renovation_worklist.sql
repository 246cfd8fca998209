-- needs: clean_inputs gold_ctes
-- Per ranked station, the areas that hold it at its score and the next lowest level.
, area_levels AS (
  SELECT zdcid, zdaid, min(lvl) AS lvl FROM bridge WHERE lvl IS NOT NULL GROUP BY zdcid, zdaid
)
SELECT g.ID_ZDC, g.rank_priorite, g.score_pmr,
       list(a.zdaid ORDER BY a.zdaid) FILTER (a.lvl = g.score_pmr) AS areas,
       count(*) FILTER (a.lvl = g.score_pmr) AS n_areas,
       min(a.lvl) FILTER (a.lvl > g.score_pmr) AS next_score
FROM gold g JOIN area_levels a ON a.zdcid = g.ID_ZDC
GROUP BY g.ID_ZDC, g.rank_priorite, g.score_pmr
