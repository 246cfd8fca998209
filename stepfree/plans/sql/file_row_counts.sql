-- Lineage per tap file: rows, rows without station, bad measures, parsed total.
SELECT src_file, count(*) AS n_rows, count_if(ID_ZDC IS NULL) AS n_no_station,
       count_if(NB_VALD IS NOT NULL AND (CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END) IS NULL) AS n_bad_measure,
       coalesce(sum(CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END), 0.0) AS total
FROM tap_counts GROUP BY src_file
