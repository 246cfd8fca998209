-- needs: clean_inputs gold_ctes
-- Ranking per half-year found in the tap file names (rows of every file with a readable period).
, all_taps AS (
  SELECT src_file, src_row, JOUR, CAST(ID_ZDC AS BIGINT) AS ID_ZDC, CATEGORIE_TITRE,
         CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS NB_VALD,
         regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 1) AS yr,
         regexp_extract(src_file, '([0-9]{4})_(S[12]|T[1-4])_NB_FER', 2) AS part
  FROM tap_counts WHERE ID_ZDC IS NOT NULL AND NOT isnan(ID_ZDC)
),
periods AS (
  SELECT *, yr || '-' || CASE WHEN part IN ('S1', 'T1', 'T2') THEN 'H1' ELSE 'H2' END AS period
  FROM all_taps WHERE yr <> ''
),
pfirsts AS (
  SELECT period, ID_ZDC, NB_VALD FROM periods
  QUALIFY row_number() OVER (PARTITION BY period, ID_ZDC, JOUR, CATEGORIE_TITRE ORDER BY src_file, src_row) = 1
),
ptotals AS (SELECT period, ID_ZDC, coalesce(sum(NB_VALD), 0.0) AS total_validations FROM pfirsts GROUP BY period, ID_ZDC)
SELECT p.period, p.ID_ZDC, w.score_pmr, p.total_validations,
       CAST(row_number() OVER (PARTITION BY p.period ORDER BY w.score_pmr, p.total_validations DESC, p.ID_ZDC) AS BIGINT) AS rank_priorite
FROM ptotals p JOIN worst w ON p.ID_ZDC = w.ID_ZDC
