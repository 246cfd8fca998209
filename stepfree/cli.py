"""Command line: run one job or report over a data folder.

    python -m stepfree build_gold /data/transit
    python -m stepfree station_daily_taps /data/transit --output /data/out/daily
    python -m stepfree --list

Jobs that write layers (build_gold, build_silver, ingest_archives, ...) write
them under the lake root as usual; any job's resulting table is printed, or
written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stepfree.plans import (
    accounting,
    approx,
    areas,
    dashboard,
    evolution,
    forecast,
    gold,
    ingest,
    landing,
    profiles,
    publishing,
    quality,
    reports,
    silver,
    traffic,
    upkeep,
)
from stepfree.session import build_session
from stepfree.streaming import landing as stream_landing
from stepfree.streaming import taps as stream_taps

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "build_gold": gold.build_gold,
    "build_silver": silver.build_silver,
    "register_gold_table": gold.register_gold_table,
    "priority_ranking": gold.priority_ranking,
    "priority_ranking_complete": gold.priority_ranking_complete,
    "rank_sensitivity": gold.rank_sensitivity,
    "station_rank_history": gold.station_rank_history,
    "rank_shift_between_periods": gold.rank_shift_between_periods,
    "rank_within_network": gold.rank_within_network,
    "top_stations_per_town": gold.top_stations_per_town,
    "town_accessibility_summary": gold.town_accessibility_summary,
    "level_distribution": gold.level_distribution,
    "unrated_busy_stations": gold.unrated_busy_stations,
    "station_worst_level": gold.station_worst_level,
    "ingest_archives": ingest.ingest_archives,
    "ingest_snapshots": ingest.ingest_snapshots,
    "refresh_all_layers": ingest.refresh_all_layers,
    "upsert_member_partitions": ingest.upsert_member_partitions,
    "schema_drift_report": landing.schema_drift_report,
    "profile_nulls": profiles.missing_values,
    "join_coverage": profiles.join_coverage,
    "describe_numeric": profiles.measure_summary,
    "box_stats": profiles.measure_box,
    "log_histogram": profiles.measure_histogram,
    "validate_tap_rows": quality.validate_tap_rows,
    "file_row_counts": quality.file_row_counts,
    "date_continuity": quality.date_continuity,
    "cross_file_duplicates": quality.cross_file_duplicates,
    "station_rating_coverage": quality.station_rating_coverage,
    "station_day_gaps": quality.station_day_gaps,
    "rating_freshness": upkeep.rating_freshness,
    "renovation_worklist": upkeep.renovation_worklist,
    "manifest_landing_gaps": upkeep.manifest_landing_gaps,
    "nearest_better_station": dashboard.nearest_better_station,
    "build_dashboard_table": dashboard.build_dashboard_table,
    "build_rating_history": evolution.build_rating_history,
    "monthly_taps_by_level": evolution.monthly_taps_by_level,
    "run_quality_report": reports.run_quality_report,
    "build_tap_summaries": reports.build_tap_summaries,
    "account_for_tap_rows": accounting.account_for_tap_rows,
    "recover_station_ids": accounting.recover_station_ids,
    "build_area_reference": areas.build_area_reference,
    "forecast_station_taps": forecast.forecast_station_taps,
    "publish_checked_ranking": publishing.publish_checked_ranking,
    "record_run_lineage": publishing.record_run_lineage,
    "station_daily_taps": traffic.station_daily_taps,
    "station_monthly_taps": traffic.station_monthly_taps,
    "weekday_profile": traffic.weekday_profile,
    "station_day_outliers": traffic.station_day_outliers,
    "category_mix": traffic.category_mix,
    "approx_distinct_stop_codes": approx.approx_distinct_stop_codes,
    "heavy_stations": approx.heavy_stations,
    "area_name_clusters": areas.area_name_clusters,
    "stream_ingest_landed_files": stream_landing.stream_ingest_landed_files,
    "stream_station_totals": stream_taps.stream_station_totals,
    "stream_daily_taps": stream_taps.stream_daily_taps,
    "stream_priority_ranking": stream_taps.stream_priority_ranking,
    "stream_quarantine_taps": stream_taps.stream_quarantine_taps,
    "stream_dedup_rows": stream_taps.stream_dedup_rows,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="stepfree", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job or report to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(name)
        return 0
    if args.job not in JOBS or not args.data_dir:
        print(f"unknown job or missing data folder: {args.job}", file=sys.stderr)
        return 2
    spark = build_session(f"stepfree-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
