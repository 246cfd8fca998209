-- needs: clean_inputs
-- Wanted-type stop areas with an integer station id.
SELECT * FROM clean_areas
