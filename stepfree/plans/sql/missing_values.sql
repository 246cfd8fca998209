-- Missing values (null, or NaN in double columns) per column of the three inputs.
SELECT 'tap_counts' AS table_name, 'src_file' AS column_name, count_if(src_file IS NULL) AS n_missing, count(*) AS n_rows FROM (SELECT * FROM tap_counts WHERE contains(src_file, '2024'))
UNION ALL
SELECT 'tap_counts' AS table_name, 'src_row' AS column_name, count_if(src_row IS NULL) AS n_missing, count(*) AS n_rows FROM (SELECT * FROM tap_counts WHERE contains(src_file, '2024'))
UNION ALL
SELECT 'tap_counts' AS table_name, 'JOUR' AS column_name, count_if(JOUR IS NULL) AS n_missing, count(*) AS n_rows FROM (SELECT * FROM tap_counts WHERE contains(src_file, '2024'))
UNION ALL
SELECT 'tap_counts' AS table_name, 'CODE_STIF_TRNS' AS column_name, count_if(CODE_STIF_TRNS IS NULL) AS n_missing, count(*) AS n_rows FROM (SELECT * FROM tap_counts WHERE contains(src_file, '2024'))
UNION ALL
SELECT 'tap_counts' AS table_name, 'CODE_STIF_RES' AS column_name, count_if(CODE_STIF_RES IS NULL) AS n_missing, count(*) AS n_rows FROM (SELECT * FROM tap_counts WHERE contains(src_file, '2024'))
UNION ALL
SELECT 'tap_counts' AS table_name, 'CODE_STIF_ARRET' AS column_name, count_if(CODE_STIF_ARRET IS NULL) AS n_missing, count(*) AS n_rows FROM (SELECT * FROM tap_counts WHERE contains(src_file, '2024'))
UNION ALL
SELECT 'tap_counts' AS table_name, 'LIBELLE_ARRET' AS column_name, count_if(LIBELLE_ARRET IS NULL) AS n_missing, count(*) AS n_rows FROM (SELECT * FROM tap_counts WHERE contains(src_file, '2024'))
UNION ALL
SELECT 'tap_counts' AS table_name, 'ID_ZDC' AS column_name, count_if(ID_ZDC IS NULL OR isnan(ID_ZDC)) AS n_missing, count(*) AS n_rows FROM (SELECT * FROM tap_counts WHERE contains(src_file, '2024'))
UNION ALL
SELECT 'tap_counts' AS table_name, 'CATEGORIE_TITRE' AS column_name, count_if(CATEGORIE_TITRE IS NULL) AS n_missing, count(*) AS n_rows FROM (SELECT * FROM tap_counts WHERE contains(src_file, '2024'))
UNION ALL
SELECT 'tap_counts' AS table_name, 'NB_VALD' AS column_name, count_if(NB_VALD IS NULL) AS n_missing, count(*) AS n_rows FROM (SELECT * FROM tap_counts WHERE contains(src_file, '2024'))
UNION ALL
SELECT 'stop_areas' AS table_name, 'zdaid' AS column_name, count_if(zdaid IS NULL) AS n_missing, count(*) AS n_rows FROM stop_areas
UNION ALL
SELECT 'stop_areas' AS table_name, 'zdaversion' AS column_name, count_if(zdaversion IS NULL) AS n_missing, count(*) AS n_rows FROM stop_areas
UNION ALL
SELECT 'stop_areas' AS table_name, 'zdaname' AS column_name, count_if(zdaname IS NULL) AS n_missing, count(*) AS n_rows FROM stop_areas
UNION ALL
SELECT 'stop_areas' AS table_name, 'zdatown' AS column_name, count_if(zdatown IS NULL) AS n_missing, count(*) AS n_rows FROM stop_areas
UNION ALL
SELECT 'stop_areas' AS table_name, 'zdapostalregion' AS column_name, count_if(zdapostalregion IS NULL) AS n_missing, count(*) AS n_rows FROM stop_areas
UNION ALL
SELECT 'stop_areas' AS table_name, 'zdatype' AS column_name, count_if(zdatype IS NULL) AS n_missing, count(*) AS n_rows FROM stop_areas
UNION ALL
SELECT 'stop_areas' AS table_name, 'zdcid' AS column_name, count_if(zdcid IS NULL) AS n_missing, count(*) AS n_rows FROM stop_areas
UNION ALL
SELECT 'stop_areas' AS table_name, 'zdaxepsg2154' AS column_name, count_if(zdaxepsg2154 IS NULL OR isnan(zdaxepsg2154)) AS n_missing, count(*) AS n_rows FROM stop_areas
UNION ALL
SELECT 'stop_areas' AS table_name, 'zdayepsg2154' AS column_name, count_if(zdayepsg2154 IS NULL OR isnan(zdayepsg2154)) AS n_missing, count(*) AS n_rows FROM stop_areas
UNION ALL
SELECT 'stop_areas' AS table_name, 'zdachanged' AS column_name, count_if(zdachanged IS NULL) AS n_missing, count(*) AS n_rows FROM stop_areas
UNION ALL
SELECT 'access_ratings' AS table_name, 'stop_point_id' AS column_name, count_if(stop_point_id IS NULL) AS n_missing, count(*) AS n_rows FROM access_ratings
UNION ALL
SELECT 'access_ratings' AS table_name, 'stop_point_name' AS column_name, count_if(stop_point_name IS NULL) AS n_missing, count(*) AS n_rows FROM access_ratings
UNION ALL
SELECT 'access_ratings' AS table_name, 'accessibility_level_id' AS column_name, count_if(accessibility_level_id IS NULL) AS n_missing, count(*) AS n_rows FROM access_ratings
UNION ALL
SELECT 'access_ratings' AS table_name, 'accessibility_level_name' AS column_name, count_if(accessibility_level_name IS NULL) AS n_missing, count(*) AS n_rows FROM access_ratings
UNION ALL
SELECT 'access_ratings' AS table_name, 'record_timestamp' AS column_name, count_if(record_timestamp IS NULL) AS n_missing, count(*) AS n_rows FROM access_ratings
