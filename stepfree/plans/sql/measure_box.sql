-- Box-plot numbers of the parsed measure: quartiles, fences, whiskers and outliers.
WITH p AS (SELECT CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS v FROM tap_counts WHERE contains(src_file, '2024')), vals AS (SELECT v FROM p WHERE v IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM vals),
f AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q)
SELECT f.q1, f.q3, f.iqr, f.low_fence, f.high_fence,
       (SELECT min(v) FROM vals WHERE v >= f.low_fence) AS whisker_low,
       (SELECT max(v) FROM vals WHERE v <= f.high_fence) AS whisker_high,
       (SELECT count(*) FROM vals WHERE v < f.low_fence) AS n_low,
       (SELECT count(*) FROM vals WHERE v > f.high_fence) AS n_high
FROM f
