-- needs: clean_inputs gold_ctes
-- Rank and total of each ranked station under the first-row rule and when every tap row counts.
, rows_once AS (
  SELECT ID_ZDC, src_file, src_row, max(NB_VALD) AS NB_VALD FROM clean_taps GROUP BY ID_ZDC, src_file, src_row
),
complete AS (SELECT ID_ZDC, coalesce(sum(NB_VALD), 0.0) AS total FROM rows_once GROUP BY ID_ZDC),
ranked_all AS (
  SELECT w.ID_ZDC, c.total,
         CAST(row_number() OVER (ORDER BY w.score_pmr, c.total DESC, w.ID_ZDC) AS BIGINT) AS rnk
  FROM worst w JOIN complete c ON w.ID_ZDC = c.ID_ZDC
)
SELECT g.ID_ZDC, g.score_pmr, g.total_validations AS total_first_rows, a.total AS total_all_rows,
       a.total - g.total_validations AS uncounted_taps,
       g.rank_priorite AS rank_first_rows, a.rnk AS rank_all_rows, g.rank_priorite - a.rnk AS rank_change
FROM gold g JOIN ranked_all a ON g.ID_ZDC = a.ID_ZDC
