-- Tap rows whose day lies outside the period their file is named for.
WITH d AS (
  SELECT src_file, src_row, JOUR, CASE WHEN regexp_full_match(JOUR, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(JOUR AS DATE) WHEN regexp_full_match(JOUR, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(JOUR, '%d/%m/%Y') AS DATE) END AS day, ID_ZDC, NB_VALD,
         CASE WHEN regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 1) <> '' THEN make_date(CAST(regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 1) AS INTEGER),
  CASE regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 2) WHEN 'S1' THEN 1 WHEN 'S2' THEN 7 WHEN 'T1' THEN 1 WHEN 'T2' THEN 4 WHEN 'T3' THEN 7 WHEN 'T4' THEN 10 END, 1) END AS ps, CASE WHEN starts_with(regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 2), 'S') THEN 6 ELSE 3 END AS months
  FROM tap_counts
)
SELECT src_file, src_row, JOUR, day, ID_ZDC, NB_VALD FROM d
WHERE ps IS NOT NULL AND day IS NOT NULL
  AND (day < ps OR day > CAST(ps + to_months(months) - INTERVAL 1 DAY AS DATE))
