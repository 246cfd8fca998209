-- needs: clean_inputs daily_ctes
-- Monthly taps by the accessibility level in force at the station on the day.
, dated AS (
  SELECT *, (SELECT max(snapshot_at) FROM rating_snapshots s WHERE CAST(s.snapshot_at AS DATE) <= d.day) AS snapshot_at FROM daily d
),
levels AS (
  SELECT s.snapshot_at, a.zdcid AS ID_ZDC, min(s.accessibility_level_id) AS level
  FROM rating_snapshots s JOIN clean_areas a ON a.zdaid = string_split(s.stop_point_id, ':')[-1]
  GROUP BY ALL
),
months AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, level, count(DISTINCT ID_ZDC) AS n_stations, sum(taps) AS taps
  FROM dated LEFT JOIN levels USING (snapshot_at, ID_ZDC) GROUP BY ALL
)
SELECT month, level, n_stations, taps, CASE WHEN sum(taps) OVER w <> 0 THEN taps / sum(taps) OVER w END AS share
FROM months WINDOW w AS (PARTITION BY month)
