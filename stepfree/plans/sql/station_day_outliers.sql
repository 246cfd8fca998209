-- needs: clean_inputs
-- Days outside the station's own 1.5 IQR fences of daily taps.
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
, q AS (SELECT ID_ZDC, quantile_cont(taps, 0.25) AS q1, quantile_cont(taps, 0.75) AS q3 FROM daily GROUP BY ID_ZDC),
f AS (SELECT d.ID_ZDC, d.day, d.taps, q.q1 - 1.5 * (q.q3 - q.q1) AS low_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS high_fence
      FROM daily d JOIN q ON d.ID_ZDC = q.ID_ZDC)
SELECT ID_ZDC, day, taps, low_fence, high_fence, CASE WHEN taps < low_fence THEN 'low' ELSE 'high' END AS direction
FROM f WHERE taps < low_fence OR taps > high_fence
