-- Every distinct raw station id text of the areas against the strict integer rule.
SELECT zdcid,
       CASE WHEN regexp_full_match(zdcid, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(zdcid, '^([0-9]+)', 1) AS BIGINT) END AS station_id,
       regexp_full_match(zdcid, '[0-9]+(\.0+)?') AND TRY_CAST(regexp_extract(zdcid, '^([0-9]+)', 1) AS BIGINT) IS NOT NULL AS valid,
       count(*) AS n_rows
FROM stop_areas WHERE zdcid IS NOT NULL GROUP BY zdcid
