-- Sum and share of the parsed measure on period rows with no station id.
WITH p AS (SELECT ID_ZDC, CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS v FROM tap_counts WHERE contains(src_file, '2024')),
s AS (SELECT coalesce(sum(v) FILTER (WHERE ID_ZDC IS NULL), 0.0) AS null_key_taps, coalesce(sum(v), 0.0) AS all_taps FROM p)
SELECT null_key_taps, all_taps, CASE WHEN all_taps <> 0 THEN 100.0 * null_key_taps / all_taps END AS pct FROM s
