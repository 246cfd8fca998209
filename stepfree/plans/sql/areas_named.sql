-- Stop areas named exactly 'Carrefour-Vireloup'.
SELECT zdaid, zdaversion, zdaname, zdatown, zdatype, zdcid FROM stop_areas WHERE zdaname = 'Carrefour-Vireloup'
