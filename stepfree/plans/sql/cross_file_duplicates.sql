-- needs: clean_inputs
-- Counts for one station, stop code, category and day sent in several files.
, d AS (SELECT *, CASE WHEN regexp_full_match(JOUR, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(JOUR AS DATE) WHEN regexp_full_match(JOUR, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(JOUR, '%d/%m/%Y') AS DATE) END AS day FROM clean_taps)
SELECT ID_ZDC, CODE_STIF_ARRET, CATEGORIE_TITRE, day, count(DISTINCT src_file) AS n_files, count(*) AS n_rows,
       min(NB_VALD) AS min_measure, max(NB_VALD) AS max_measure
FROM d WHERE day IS NOT NULL
GROUP BY ID_ZDC, CODE_STIF_ARRET, CATEGORIE_TITRE, day
HAVING count(DISTINCT src_file) >= 2
