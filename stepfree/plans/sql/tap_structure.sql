-- Column types, row count and column count of the period tap rows.
SELECT column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS BIGINT) AS ordinal,
       (SELECT count(*) FROM tap_counts WHERE contains(src_file, '2024')) AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'tap_counts') AS n_columns
FROM information_schema.columns WHERE table_name = 'tap_counts'
