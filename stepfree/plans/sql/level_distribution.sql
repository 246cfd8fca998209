-- needs: clean_inputs gold_ctes
-- Stations and traffic per worst level, with shares of all ranked stations.
SELECT score_pmr, count(*) AS n_stations, sum(total_validations) AS taps,
       CASE WHEN (SELECT sum(total_validations) FROM gold) <> 0
            THEN sum(total_validations) / (SELECT sum(total_validations) FROM gold) END AS tap_share,
       count(*) / (SELECT count(*) FROM gold) AS station_share
FROM gold GROUP BY score_pmr
