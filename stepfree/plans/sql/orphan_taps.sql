-- Period tap rows whose station id is null or unknown to all stop areas.
WITH known AS (SELECT DISTINCT CASE WHEN regexp_full_match(trim(zdcid, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(zdcid, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS s FROM stop_areas)
SELECT src_file, src_row, JOUR, ID_ZDC, CODE_STIF_ARRET, NB_VALD
FROM tap_counts t
WHERE contains(src_file, '2024') AND (ID_ZDC IS NULL OR NOT EXISTS (SELECT 1 FROM known WHERE known.s = t.ID_ZDC))
