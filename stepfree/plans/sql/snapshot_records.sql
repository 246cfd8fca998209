-- One row per record of each JSON snapshot array, with its 0-based position.
WITH objs AS (
  SELECT path, CAST(decode(content) AS JSON) AS doc FROM landed_files
  WHERE suffix(path, '.json') AND contains(path, 'snapshot-')
),
recs AS (
  SELECT path, CAST(i AS BIGINT) AS record_index, json_extract(doc, '$[' || i || ']') AS r
  FROM objs, range(CAST(json_array_length(doc) AS BIGINT)) t(i)
)
SELECT path, record_index,
       json_extract_string(r, '$.zdaid') AS zdaid,
       json_extract_string(r, '$.zdcid') AS zdcid,
       json_extract_string(r, '$.zdaname') AS zdaname,
       json_extract_string(r, '$.zdatown') AS zdatown,
       json_extract_string(r, '$.zdatype') AS zdatype,
       json_extract_string(r, '$.stop_point_id') AS stop_point_id,
       CAST(json_extract(r, '$.accessibility_level_id') AS BIGINT) AS accessibility_level_id,
       json_extract_string(r, '$.accessibility_level_name') AS accessibility_level_name
FROM recs
