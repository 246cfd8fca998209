-- needs: clean_inputs gold_ctes
-- Gold where each station's total counts every distinct tap row once.
, rows_once AS (
  SELECT ID_ZDC, src_file, src_row, max(NB_VALD) AS NB_VALD FROM clean_taps GROUP BY ID_ZDC, src_file, src_row
),
complete AS (
  SELECT ID_ZDC, coalesce(sum(NB_VALD), 0.0) AS total_validations FROM rows_once GROUP BY ID_ZDC
)
SELECT w.ID_ZDC, w.score_pmr, w.score_pmr_label, w.zdaname, w.zdatown, w.zdatype, c.total_validations,
       CAST(row_number() OVER (ORDER BY w.score_pmr, c.total_validations DESC, w.ID_ZDC) AS BIGINT) AS rank_priorite
FROM worst w JOIN complete c ON w.ID_ZDC = c.ID_ZDC
