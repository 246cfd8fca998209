-- needs: clean_inputs
-- Average taps per ISO weekday for each station.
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
SELECT ID_ZDC, CAST(isodow(day) AS BIGINT) AS weekday, count(*) AS n_days, sum(taps) AS taps,
       sum(taps) / count(*) AS avg_taps
FROM daily GROUP BY ID_ZDC, isodow(day)
