-- Per tap file and station seen in it: days of the file's period with no row of the station.
WITH r0 AS (
  SELECT src_file, CAST(ID_ZDC AS BIGINT) AS ID_ZDC,
         CASE WHEN regexp_full_match(JOUR, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(JOUR AS DATE)
              WHEN regexp_full_match(JOUR, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(JOUR, '%d/%m/%Y') AS DATE) END AS day,
         regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 1) AS yr,
         regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 2) AS part
  FROM tap_counts WHERE ID_ZDC IS NOT NULL AND NOT isnan(ID_ZDC)
),
r AS (
  SELECT src_file, ID_ZDC, day,
         make_date(CAST(yr AS INTEGER),
                   CASE part WHEN 'S1' THEN 1 WHEN 'S2' THEN 7 WHEN 'T1' THEN 1 WHEN 'T2' THEN 4
                             WHEN 'T3' THEN 7 WHEN 'T4' THEN 10 END, 1) AS ps,
         CASE WHEN starts_with(part, 'S') THEN 6 ELSE 3 END AS months
  FROM r0 WHERE yr <> ''
),
b AS (SELECT src_file, ID_ZDC, day, ps, CAST(ps + to_months(months) - INTERVAL 1 DAY AS DATE) AS pe FROM r),
stations AS (SELECT DISTINCT src_file, ID_ZDC, ps, pe FROM b),
present AS (SELECT DISTINCT src_file, ID_ZDC, day FROM b WHERE day BETWEEN ps AND pe),
cal AS (
  SELECT src_file, ID_ZDC, CAST(unnest(generate_series(ps, pe, INTERVAL 1 DAY)) AS DATE) AS day FROM stations
),
missing AS (
  SELECT c.src_file, c.ID_ZDC, count(*) AS n_missing, min(c.day) AS first_missing
  FROM cal c WHERE NOT EXISTS (
    SELECT 1 FROM present p WHERE p.src_file = c.src_file AND p.ID_ZDC = c.ID_ZDC AND p.day = c.day)
  GROUP BY c.src_file, c.ID_ZDC
),
seen AS (SELECT src_file, ID_ZDC, count(*) AS n_present FROM present GROUP BY src_file, ID_ZDC)
SELECT s.src_file, s.ID_ZDC, coalesce(p.n_present, 0) AS n_days_present,
       coalesce(m.n_missing, 0) AS n_days_missing, m.first_missing
FROM (SELECT DISTINCT src_file, ID_ZDC FROM stations) s
LEFT JOIN seen p ON s.src_file = p.src_file AND s.ID_ZDC = p.ID_ZDC
LEFT JOIN missing m ON s.src_file = m.src_file AND s.ID_ZDC = m.ID_ZDC
