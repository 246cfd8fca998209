-- Per area, each accessibility level with the run of consecutive snapshots that gave it.
WITH snapshots AS (
  SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS place, lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
  FROM (SELECT DISTINCT snapshot_at FROM rating_snapshots)
),
levels AS (
  SELECT string_split(stop_point_id, ':')[-1] AS zdaid, snapshot_at, min(accessibility_level_id) AS level
  FROM rating_snapshots WHERE accessibility_level_id IS NOT NULL GROUP BY ALL
),
marked AS (
  -- a run starts where the snapshot before gave the area another level or none
  SELECT *, coalesce(lag(place) OVER w <> place - 1 OR lag(level) OVER w <> level, true) AS starts
  FROM levels JOIN snapshots USING (snapshot_at) WHERE zdaid <> ''
  WINDOW w AS (PARTITION BY zdaid ORDER BY place)
),
runs AS (SELECT *, sum(starts::int) OVER (PARTITION BY zdaid ORDER BY place) AS run FROM marked)
SELECT zdaid, any_value(level)::BIGINT AS level, min(snapshot_at) AS valid_from,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS valid_to, count(*) AS n_snapshots
FROM runs GROUP BY zdaid, run
