-- needs: clean_inputs gold_ctes
-- The three highest-priority stations of each town.
SELECT zdatown, CAST(row_number() OVER (PARTITION BY zdatown ORDER BY rank_priorite) AS BIGINT) AS town_rank,
       ID_ZDC, score_pmr, total_validations, rank_priorite
FROM gold
QUALIFY town_rank <= 3
