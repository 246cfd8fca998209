-- needs: clean_inputs
-- Ratings keyed by the last ':' token of the stop point id.
SELECT * FROM clean_ratings
