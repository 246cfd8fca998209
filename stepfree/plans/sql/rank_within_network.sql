-- needs: clean_inputs gold_ctes
-- Priority ranking restarted within each station's main network.
, code_counts AS (
  SELECT ID_ZDC, CODE_STIF_RES, count(*) AS n FROM clean_taps WHERE CODE_STIF_RES IS NOT NULL
  GROUP BY ID_ZDC, CODE_STIF_RES
),
network AS (
  SELECT ID_ZDC, CODE_STIF_RES AS network FROM code_counts
  QUALIFY row_number() OVER (PARTITION BY ID_ZDC ORDER BY n DESC, CODE_STIF_RES) = 1
)
SELECT n.network,
       CAST(row_number() OVER (PARTITION BY n.network ORDER BY g.score_pmr, g.total_validations DESC, g.ID_ZDC) AS BIGINT) AS network_rank,
       g.ID_ZDC, g.score_pmr, g.total_validations, g.rank_priorite
FROM gold g LEFT JOIN network n ON g.ID_ZDC = n.ID_ZDC
