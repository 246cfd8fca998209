-- needs: clean_inputs
-- Share of each normalised ticket category in each station's taps.
, counted AS (
  SELECT *, CASE WHEN regexp_full_match(JOUR, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(JOUR AS DATE) WHEN regexp_full_match(JOUR, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(JOUR, '%d/%m/%Y') AS DATE) END AS day FROM clean_taps
  WHERE (CASE WHEN regexp_full_match(JOUR, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(JOUR AS DATE) WHEN regexp_full_match(JOUR, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(JOUR, '%d/%m/%Y') AS DATE) END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ID_ZDC, CODE_STIF_ARRET, CATEGORIE_TITRE, CASE WHEN regexp_full_match(JOUR, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(JOUR AS DATE) WHEN regexp_full_match(JOUR, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(JOUR, '%d/%m/%Y') AS DATE) END
                             ORDER BY src_file DESC, src_row DESC) = 1
),
daily AS (
  SELECT ID_ZDC, day, coalesce(sum(NB_VALD), 0.0) AS taps, count(*) AS n_rows, count_if(NB_VALD IS NULL) AS n_missing
  FROM counted GROUP BY ID_ZDC, day
)
, per_cat AS (
  SELECT ID_ZDC, upper(regexp_replace(CATEGORIE_TITRE, '^\s+|\s+$', '', 'g')) AS category,
         coalesce(sum(NB_VALD), 0.0) AS taps
  FROM counted GROUP BY ALL
)
SELECT ID_ZDC, category, taps,
       CASE WHEN sum(taps) OVER (PARTITION BY ID_ZDC) <> 0 THEN taps / sum(taps) OVER (PARTITION BY ID_ZDC) END AS share
FROM per_cat
