-- needs: clean_inputs gold_ctes
-- Rank of each station in the first half (files '2024_S1') and the second (files '2024_T').
, halves AS (
  SELECT '1' AS half, * FROM clean_taps WHERE contains(src_file, '2024_S1')
  UNION ALL
  SELECT '2' AS half, * FROM clean_taps WHERE contains(src_file, '2024_T')
),
hfirsts AS (
  SELECT half, ID_ZDC, NB_VALD FROM halves
  QUALIFY row_number() OVER (PARTITION BY half, ID_ZDC, JOUR, CATEGORIE_TITRE ORDER BY src_file, src_row) = 1
),
htotals AS (SELECT half, ID_ZDC, coalesce(sum(NB_VALD), 0.0) AS total FROM hfirsts GROUP BY half, ID_ZDC),
hranked AS (
  SELECT h.half, w.ID_ZDC, w.score_pmr, h.total,
         CAST(row_number() OVER (PARTITION BY h.half ORDER BY w.score_pmr, h.total DESC, w.ID_ZDC) AS BIGINT) AS rnk
  FROM worst w JOIN htotals h ON w.ID_ZDC = h.ID_ZDC
)
SELECT a.ID_ZDC, a.score_pmr, a.total AS total_first, b.total AS total_second,
       a.rnk AS rank_first, b.rnk AS rank_second, a.rnk - b.rnk AS shift
FROM hranked a JOIN hranked b ON a.ID_ZDC = b.ID_ZDC AND a.half = '1' AND b.half = '2'
