-- How every distinct raw measure text parses, with its row count.
SELECT NB_VALD, CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS value, count(*) AS n_rows FROM tap_counts GROUP BY NB_VALD
