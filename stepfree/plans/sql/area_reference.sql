-- One record per stop area from its newest version; whole numbers order versions, other text is older.
WITH filed AS (
  SELECT *,
         CASE WHEN regexp_full_match(zdaversion, '[0-9]+') THEN CAST(zdaversion AS HUGEINT) END AS number,
         CASE WHEN regexp_full_match(zdcid, '[0-9]+(\.0+)?') THEN CAST(regexp_extract(zdcid, '^([0-9]+)', 1) AS BIGINT) END AS station
  FROM stop_areas
),
newest AS (
  SELECT * FROM filed
  QUALIFY row_number() OVER (PARTITION BY zdaid ORDER BY number DESC NULLS LAST, zdaversion DESC NULLS LAST) = 1
),
versions AS (
  SELECT zdaid, count(DISTINCT coalesce('v' || zdaversion, '')) AS n_versions FROM filed GROUP BY zdaid
),
formers AS (
  SELECT f.zdaid, list(DISTINCT f.station ORDER BY f.station) AS ids
  FROM filed f JOIN newest n USING (zdaid)
  WHERE f.station IS NOT NULL AND f.station IS DISTINCT FROM n.station
  GROUP BY f.zdaid
)
SELECT n.zdaid, n.station AS zdcid, nullif(trim(nfc_normalize(n.zdaname)), '') AS zdaname,
       nullif(trim(nfc_normalize(n.zdatown)), '') AS zdatown, n.zdapostalregion, n.zdatype,
       n.zdaxepsg2154, n.zdayepsg2154, n.zdachanged, v.n_versions, coalesce(f.ids, []) AS former_zdcids
FROM newest n JOIN versions v USING (zdaid) LEFT JOIN formers f USING (zdaid)
