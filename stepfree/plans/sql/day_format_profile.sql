-- Day texts per tap file counted by format.
WITH d AS (
  SELECT src_file, JOUR,
         CASE WHEN JOUR IS NULL THEN 'null'
              WHEN regexp_full_match(JOUR, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(JOUR AS DATE) IS NOT NULL THEN 'iso'
              WHEN regexp_full_match(JOUR, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(JOUR, '%d/%m/%Y') IS NOT NULL THEN 'dmy'
              ELSE 'other' END AS fmt
  FROM tap_counts
)
SELECT src_file, count(*) AS n_rows, count_if(fmt = 'iso') AS n_iso, count_if(fmt = 'dmy') AS n_dmy,
       count_if(fmt = 'other') AS n_other, count_if(fmt = 'null') AS n_null
FROM d GROUP BY src_file
