-- Frequency of each (day, station, stop code, category, measure) combination of period rows.
SELECT JOUR, ID_ZDC, CODE_STIF_ARRET, CATEGORIE_TITRE, NB_VALD, count(*) AS n
FROM tap_counts
WHERE contains(src_file, '2024') AND JOUR IS NOT NULL AND ID_ZDC IS NOT NULL AND CODE_STIF_ARRET IS NOT NULL
  AND CATEGORIE_TITRE IS NOT NULL AND NB_VALD IS NOT NULL
GROUP BY ALL
