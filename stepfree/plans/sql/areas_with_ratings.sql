-- needs: clean_inputs
-- Wanted-type areas joined to their rating rows on the extracted area id.
SELECT a.zdaid, a.zdcid, a.zdaname, a.zdatown, a.zdatype, r.accessibility_level_id, r.accessibility_level_name
FROM clean_areas a JOIN clean_ratings r ON a.zdaid = r.stop_point_id
