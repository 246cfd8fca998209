-- Worst rated level and first-row totals per station, ranked (shared by the Gold reports).
, bridge AS (
  SELECT a.zdaid, a.zdcid, a.zdaname, a.zdatown, a.zdatype,
         r.accessibility_level_id AS lvl, r.accessibility_level_name AS lbl
  FROM clean_areas a JOIN clean_ratings r ON a.zdaid = r.stop_point_id
  WHERE a.zdcid IS NOT NULL
),
worst AS (
  SELECT zdcid AS ID_ZDC, lvl AS score_pmr, lbl AS score_pmr_label, zdaname, zdatown, zdatype
  FROM bridge WHERE lvl IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY zdcid ORDER BY lvl, zdaid, lbl NULLS FIRST,
          zdaname NULLS FIRST, zdatown NULLS FIRST, zdatype NULLS FIRST) = 1
),
firsts AS (
  SELECT ID_ZDC, NB_VALD FROM clean_taps
  QUALIFY row_number() OVER (PARTITION BY ID_ZDC, JOUR, CATEGORIE_TITRE ORDER BY src_file, src_row) = 1
),
totals AS (
  SELECT ID_ZDC, coalesce(sum(NB_VALD), 0.0) AS total_validations FROM firsts GROUP BY ID_ZDC
),
gold AS (
SELECT w.ID_ZDC, w.score_pmr, w.score_pmr_label, w.zdaname, w.zdatown, w.zdatype,
       t.total_validations,
       CAST(row_number() OVER (ORDER BY w.score_pmr, t.total_validations DESC, w.ID_ZDC) AS BIGINT) AS rank_priorite
FROM worst w JOIN totals t ON w.ID_ZDC = t.ID_ZDC
)
