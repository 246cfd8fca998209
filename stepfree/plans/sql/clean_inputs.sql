-- Shared cleaning steps, as DuckDB views over tap_counts, stop_areas and
-- access_ratings: period tap rows with a station id and a leniently parsed
-- measure, wanted-type areas with an integer station id, ratings keyed by
-- the last ':' token of the stop point id.
WITH clean_taps AS (
  SELECT src_file, src_row, JOUR, CODE_STIF_TRNS, CODE_STIF_RES, CODE_STIF_ARRET, LIBELLE_ARRET,
         CAST(ID_ZDC AS BIGINT) AS ID_ZDC, CATEGORIE_TITRE,
         CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS NB_VALD
  FROM tap_counts
  WHERE contains(src_file, '2024') AND ID_ZDC IS NOT NULL AND NOT isnan(ID_ZDC)
),
clean_areas AS (
  SELECT zdaid,
         CASE WHEN regexp_full_match(zdcid, '[0-9]+(\.0+)?')
              THEN CAST(regexp_extract(zdcid, '^([0-9]+)', 1) AS BIGINT) END AS zdcid,
         zdaname, zdatown, zdatype
  FROM stop_areas
  WHERE zdatype IN ('metroStation', 'railStation', 'liftStation')
),
clean_ratings AS (
  SELECT string_split(stop_point_id, ':')[-1] AS stop_point_id,
         CAST(accessibility_level_id AS BIGINT) AS accessibility_level_id,
         accessibility_level_name
  FROM access_ratings
)
