-- needs: clean_inputs gold_ctes
-- Per town: ranked stations, worst-rated ones and their traffic.
SELECT zdatown, count(*) AS n_stations, count_if(score_pmr = 1) AS n_level1,
       sum(total_validations) AS taps,
       coalesce(sum(total_validations) FILTER (WHERE score_pmr = 1), 0.0) AS taps_level1,
       min(rank_priorite) AS best_rank
FROM gold GROUP BY zdatown
