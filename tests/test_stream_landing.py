"""Archives landing as a stream, the newest object arriving first.

The archives are made up for the test.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from stepfree.sources import archives
from stepfree.streaming import landing as stream_landing
from stepfree.streaming.common import MAX_FILES_CONF

from .test_archives import LINES, T1, T2, landed, make_zip, member_bytes


def write_objects(folder: str, name: str, objects, stamp: int) -> None:
    """Write landed objects as ``landed_files-<name>.parquet`` (``landed_files.parquet`` for an empty name)."""
    table = pa.table({
        "path": [p for p, _, _ in objects],
        "modificationTime": pa.array([t for _, t, _ in objects], pa.timestamp("us")),
        "length": [len(c) for _, _, c in objects],
        "content": pa.array([c for _, _, c in objects], pa.binary()),
    })
    path = f"{folder}/landed_files-{name}.parquet" if name else f"{folder}/landed_files.parquet"
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def test_latest_object_wins_even_when_it_lands_first(spark, scratch):
    old = make_zip({"2024_S1_NB_FER.txt": member_bytes("utf-8", lines=LINES[:1]),
                    "2024_T3_NB_FER.txt": member_bytes("latin-1", lines=LINES[:2])})
    new = make_zip({"2024_S1_NB_FER.txt": member_bytes("utf-16", "\r\n", lines=LINES)})
    write_objects(scratch, "a", [("landing/b.zip", T2, new)], 1_700_000_000)
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        stream_landing.stream_ingest_landed_files(spark, scratch)
        write_objects(scratch, "b", [("landing/a.zip", T1, old)], 1_700_000_100)
        final = stream_landing.stream_ingest_landed_files(spark, scratch)
    finally:
        spark.conf.unset(MAX_FILES_CONF)
    objs = landed(spark, [("landing/b.zip", T2, new), ("landing/a.zip", T1, old)])
    one_shot = archives.bronze_rows(objs).select(*final.columns)
    assert Counter(final.collect()) == Counter(one_shot.collect())
    counts = Counter(r.src_file for r in final.collect())
    assert counts == {"2024_S1_NB_FER.parquet": 3, "2024_T3_NB_FER.parquet": 2}


def test_objects_listed_in_a_folder_of_part_files(spark, scratch):
    os.mkdir(f"{scratch}/landed_files.parquet")
    objects = [("landing/a.zip", T1, make_zip({"2024_S1_NB_FER.txt": member_bytes("utf-8", lines=LINES)}))]
    write_objects(f"{scratch}/landed_files.parquet", "a", objects, 1_700_000_000)
    final = stream_landing.stream_ingest_landed_files(spark, scratch)
    assert Counter(final.collect()) == Counter(archives.bronze_rows(landed(spark, objects)).select(*final.columns).collect())
