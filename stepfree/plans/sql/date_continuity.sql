-- Per tap file with a named period: covered, missing and outside days.
WITH d AS (
  SELECT src_file, CASE WHEN regexp_full_match(JOUR, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(JOUR AS DATE) WHEN regexp_full_match(JOUR, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(JOUR, '%d/%m/%Y') AS DATE) END AS day, CASE WHEN regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 1) <> '' THEN make_date(CAST(regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 1) AS INTEGER),
  CASE regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 2) WHEN 'S1' THEN 1 WHEN 'S2' THEN 7 WHEN 'T1' THEN 1 WHEN 'T2' THEN 4 WHEN 'T3' THEN 7 WHEN 'T4' THEN 10 END, 1) END AS ps, CASE WHEN starts_with(regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 2), 'S') THEN 6 ELSE 3 END AS months FROM tap_counts
),
e AS (SELECT src_file, day, ps AS period_start, CAST(ps + to_months(months) - INTERVAL 1 DAY AS DATE) AS period_end
      FROM d WHERE ps IS NOT NULL)
SELECT src_file, CAST(period_start AS DATE) AS period_start, period_end, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) FILTER (WHERE day BETWEEN period_start AND period_end) AS n_days,
       CAST(date_diff('day', period_start, period_end) + 1
            - count(DISTINCT day) FILTER (WHERE day BETWEEN period_start AND period_end) AS BIGINT) AS n_missing,
       count(DISTINCT day) FILTER (WHERE NOT (day BETWEEN period_start AND period_end)) AS n_outside
FROM e GROUP BY src_file, period_start, period_end
