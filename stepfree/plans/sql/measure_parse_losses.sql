-- Measures lost by lenient numeric parsing of the period rows.
WITH p AS (SELECT NB_VALD, CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS v FROM tap_counts WHERE contains(src_file, '2024'))
SELECT count(*) AS n_rows, count_if(NB_VALD IS NULL) AS n_null_before, count_if(v IS NULL) AS n_null_after,
       count_if(v IS NULL) - count_if(NB_VALD IS NULL) AS n_lost
FROM p
