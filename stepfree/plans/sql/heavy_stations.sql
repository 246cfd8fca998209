-- needs: clean_inputs
-- Stations carrying at least 1% of the clean period tap rows (exact counts).
, c AS (SELECT ID_ZDC, count(*) AS n_rows FROM clean_taps GROUP BY ID_ZDC)
SELECT ID_ZDC, n_rows, n_rows / (SELECT sum(n_rows) FROM c) AS share FROM c
WHERE n_rows >= 0.01 * (SELECT sum(n_rows) FROM c)
