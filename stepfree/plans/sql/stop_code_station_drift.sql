-- Stop codes whose period rows point to more than one station id.
SELECT CODE_STIF_ARRET, count(DISTINCT ID_ZDC) AS n_stations, count_if(ID_ZDC IS NULL) AS n_null_station,
       count(*) AS n_rows
FROM tap_counts WHERE contains(src_file, '2024') AND CODE_STIF_ARRET IS NOT NULL
GROUP BY CODE_STIF_ARRET HAVING count(DISTINCT ID_ZDC) >= 2
