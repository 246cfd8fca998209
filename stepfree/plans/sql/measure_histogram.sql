-- Counts of the parsed measure in 49 logarithmic bins from 1 to 100,000.
WITH p AS (SELECT CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS v FROM tap_counts WHERE contains(src_file, '2024')), vals AS (SELECT v FROM p WHERE v IS NOT NULL),
bins AS (SELECT CAST(i AS BIGINT) AS bin, pow(10.0, (i - 1) * 5.0 / 49) AS lower, pow(10.0, i * 5.0 / 49) AS upper
         FROM range(1, 50) t(i)),
hits AS (
  SELECT b.bin FROM vals JOIN bins b
    ON vals.v >= b.lower AND (vals.v < b.upper OR (b.bin = 49 AND vals.v <= 100000))
  WHERE vals.v >= 1 AND vals.v <= 100000
)
SELECT b.bin, b.lower, b.upper, CAST(count(h.bin) AS BIGINT) AS n
FROM bins b LEFT JOIN hits h ON b.bin = h.bin GROUP BY b.bin, b.lower, b.upper
