-- Verdict per period tap row: first failing check, or none.
WITH v AS (
  SELECT src_file, src_row,
         CASE WHEN ID_ZDC IS NULL OR isnan(ID_ZDC) OR ID_ZDC <> floor(ID_ZDC) THEN 'no_station'
              WHEN (CASE WHEN regexp_full_match(JOUR, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(JOUR AS DATE) WHEN regexp_full_match(JOUR, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(JOUR, '%d/%m/%Y') AS DATE) END) IS NULL THEN 'bad_day'
              WHEN NB_VALD IS NOT NULL AND (CASE WHEN regexp_full_match(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NB_VALD, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END) IS NULL THEN 'bad_measure' END AS reason
  FROM tap_counts WHERE contains(src_file, '2024')
)
SELECT src_file, src_row, reason IS NULL AS valid, reason FROM v
