-- needs: clean_inputs gold_ctes
-- Stations ranked by worst rated area level, then by period taps counting the
-- first row (by source position) of each (station, day, category).
SELECT * FROM gold
