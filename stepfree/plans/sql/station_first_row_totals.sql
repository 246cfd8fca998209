-- needs: clean_inputs
-- Per station: sum over the first row (by source position) of each (day, category), and the key count.
, firsts AS (
  SELECT ID_ZDC, NB_VALD FROM clean_taps
  QUALIFY row_number() OVER (PARTITION BY ID_ZDC, JOUR, CATEGORIE_TITRE ORDER BY src_file, src_row) = 1
)
SELECT ID_ZDC, coalesce(sum(NB_VALD), 0.0) AS total_validations, count(*) AS n_keys FROM firsts GROUP BY ID_ZDC
