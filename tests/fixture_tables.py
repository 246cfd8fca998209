"""A hand-made set of the three inputs, small enough to check by hand.

All rows are made up for the tests. They plant a fan-out (two rated areas
for one station), a second stop code on the same day and category, a missing
measure that comes first, a tie in traffic, a null station id, an unknown
station, an unrated station, an excluded area type, a rating written without
prefix and a rating whose area does not exist.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

TAP_SCHEMA = (
    "src_file string, src_row bigint, JOUR string, CODE_STIF_TRNS string, CODE_STIF_RES string, "
    "CODE_STIF_ARRET string, LIBELLE_ARRET string, ID_ZDC double, CATEGORIE_TITRE string, NB_VALD string"
)
AREA_SCHEMA = (
    "zdaid string, zdaversion string, zdaname string, zdatown string, zdapostalregion string, "
    "zdatype string, zdcid string, zdaxepsg2154 double, zdayepsg2154 double, zdachanged timestamp"
)
RATING_SCHEMA = (
    "stop_point_id string, stop_point_name string, accessibility_level_id bigint, "
    "accessibility_level_name string, record_timestamp timestamp"
)

FILE = "y2024/lot001/2024_S1_NB_FER.txt"

# (src_row, day, stop code, station, category, measure)
TAPS = [
    (1, "2024-01-01", "a", 10.0, "PASS", "100"),
    (2, "2024-01-01", "b", 10.0, "PASS", "40"),
    (3, "2024-01-02", "a", 10.0, "PASS", "50"),
    (4, "2024-01-01", "c", 20.0, "PASS", "500"),
    (5, "2024-07-01", "d", 30.0, "PASS", "n.d."),
    (6, "2024-07-01", "e", 30.0, "PASS", "7"),
    (7, "2024-07-01", "f", 40.0, "TICKET", "150"),
    (8, "2024-10-01", "g", None, "PASS", "9"),
    (9, "2024-10-01", "h", 99.0, "PASS", "11"),
    (10, "2024-10-01", "i", 50.0, "PASS", "900"),
    (11, "2024-10-01", "j", 60.0, "PASS", "800"),
]

# (zdaid, zdcid, name, town, type)
AREAS = [
    ("101", "10", "Alpha N", "Aville", "railStation"),
    ("102", "10", "Alpha S", "Aville", "railStation"),
    ("201", "20", "Beta", "Bville", "railStation"),
    ("301", "30", "Gamma", "Cville", "liftStation"),
    ("401", "40", "Delta E", "Dville", "railStation"),
    ("402", "40", "Delta W", "Dville", "railStation"),
    ("501", "50", "Beta", "Bville", "metroStation"),
    ("601", "60", "Zeta", "Eville", "otherStop"),
    ("701", "70", "Eta", "Fville", None),
]

# (stop point id, level)
RATINGS = [
    ("s:n:p:101", 3),
    ("s:n:p:102", 1),
    ("s:n:p:201", 4),
    ("s:n:p:301", 1),
    ("s:n:p:401", 1),
    ("402", 1),
    ("s:n:p:601", 1),
    ("s:n:p:999", 2),
]


def write_fixture(spark: SparkSession, folder: str) -> str:
    """Write the three tables as Parquet into ``folder``; returns the folder."""
    taps = [(FILE, r, day, "100", "1", code, f"STOP {code.upper()}", sid, cat, m) for r, day, code, sid, cat, m in TAPS]
    when = dt.datetime(2025, 1, 1)
    areas = [(a, "1", n, t, "75000", ty, s, 600000.0, 6800000.0, when) for a, s, n, t, ty in AREAS]
    ratings = [(p, f"point {p}", lvl, f"level {lvl}", when) for p, lvl in RATINGS]
    spark.createDataFrame(taps, TAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/tap_counts.parquet")
    spark.createDataFrame(areas, AREA_SCHEMA).coalesce(1).write.parquet(f"{folder}/stop_areas.parquet")
    spark.createDataFrame(ratings, RATING_SCHEMA).coalesce(1).write.parquet(f"{folder}/access_ratings.parquet")
    return folder
