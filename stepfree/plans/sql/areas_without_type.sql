-- Stop areas whose type is missing.
SELECT zdaid, zdaversion, zdaname, zdatown, zdatype, zdcid FROM stop_areas WHERE zdatype IS NULL
