-- needs: clean_inputs
-- Period tap rows with a station id, measure and id typed.
SELECT * FROM clean_taps
