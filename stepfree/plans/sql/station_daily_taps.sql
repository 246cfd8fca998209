-- needs: clean_inputs daily_ctes
-- Daily tap totals per station.
SELECT * FROM daily
