-- Tap files of the period with their row counts.
SELECT src_file, count(*) AS n_rows FROM tap_counts WHERE contains(src_file, '2024') GROUP BY src_file
