-- One tap row per distinct (src_file, src_row); rows sharing the pair are copies.
SELECT * FROM tap_counts
QUALIFY row_number() OVER (PARTITION BY src_file, src_row) = 1
