-- Records and record keys of the area and rating snapshot datasets.
WITH objs AS (
  SELECT CASE WHEN contains(path, 'snapshot-zones') THEN 'areas' ELSE 'ratings' END AS dataset,
         CAST(decode(content) AS JSON) AS doc
  FROM landed_files
  WHERE suffix(path, '.json') AND (contains(path, 'snapshot-zones') OR contains(path, 'snapshot-accessibilite'))
),
recs AS (
  SELECT dataset, json_extract(doc, '$[' || i || ']') AS r
  FROM objs, range(CAST(json_array_length(doc) AS BIGINT)) t(i)
),
keys AS (SELECT DISTINCT dataset, unnest(json_keys(r)) AS k FROM recs)
SELECT r.dataset, count(*) AS n_rows,
       (SELECT count(*) FROM keys WHERE keys.dataset = r.dataset) AS n_columns
FROM recs r GROUP BY r.dataset
