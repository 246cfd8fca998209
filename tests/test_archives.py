"""Landed archives built by the tests: member choice, encodings, drift, winners, reruns.

All archive contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from stepfree.plans import ingest
from stepfree.sources import archives, snapshots
from stepfree.sources.tables import TAP_FIELDS

HEADER = "\t".join(TAP_FIELDS)
LINES = [
    "2024-01-01\t100\t110\t1001\tPRÉ-SAINT-ÉLOIR\t58302.0\tPASS_MOIS\t12",
    "02/01/2024\t100\t110\t1002\tCLOS\t\tETUDIANT\tn.d.",
    "2024-01-03\t100\t110\t1003\tROCHE\t71410\tNA\t 7 ",
]
LANDED_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def member_bytes(encoding: str, newline: str = "\n", header: str = HEADER, lines=LINES) -> bytes:
    text = newline.join([header, *lines]) + newline
    if encoding == "utf-16":
        return b"\xff\xfe" + text.encode("utf-16-le")
    if encoding == "utf-8-bom":
        return b"\xef\xbb\xbf" + text.encode("utf-8")
    return text.encode(encoding)


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def landed(spark, objects):
    rows = [(p, t, len(c), bytearray(c)) for p, t, c in objects]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


T1 = dt.datetime(2025, 1, 5, 3, 0)
T2 = dt.datetime(2025, 2, 5, 3, 0)


def test_member_selection_keeps_folders(spark):
    archive = make_zip({
        "y2024/2024_S1_NB_FER.txt": member_bytes("utf-8"),
        "2024_S1_OTHER.txt": member_bytes("utf-8"),
        "2024_NB_FER.csv": member_bytes("utf-8"),
    })
    objs = landed(spark, [("landing/a.zip", T1, archive), ("landing/notes.json", T1, b"[]")])
    members = archives.scan_zip_members(objs).collect()
    assert [m.member for m in members] == ["y2024/2024_S1_NB_FER.txt"]
    assert members[0].size == len(member_bytes("utf-8"))


@pytest.mark.parametrize("encoding,newline", [
    ("utf-16", "\r\n"), ("utf-8", "\n"), ("utf-8-bom", "\r\n"), ("latin-1", "\n"),
])
def test_every_encoding_gives_the_same_rows(spark, encoding, newline):
    objs = landed(spark, [("landing/a.zip", T1, make_zip({"2024_S1_NB_FER.txt": member_bytes(encoding, newline)}))])
    texts = archives.decode_members(objs).first()
    expected_label = {"utf-8-bom": "utf-8"}.get(encoding, encoding)
    assert texts.encoding == expected_label
    assert texts.text.startswith("JOUR\t")
    got = archives.scan_tap_rows(objs).orderBy("src_row").collect()
    assert [r.src_row for r in got] == [1, 2, 3]
    assert got[0].LIBELLE_ARRET == "PRÉ-SAINT-ÉLOIR"
    assert got[0].NB_VALD == "12"
    assert got[1].ID_ZDC is None and got[1].NB_VALD == "n.d."
    assert got[2].CATEGORIE_TITRE is None and got[2].NB_VALD == " 7 "


def test_drifting_headers_match_by_name(spark):
    reordered = ["JOUR", "CODE_STIF_ARRET", "CODE_STIF_TRNS", "CODE_STIF_RES", "ID_ZDC", "CATEGORIE_TITRE", "NB_VALD", "EXTRA"]
    line = "2024-01-01\t1001\t100\t110\t58302\tPASS\t5\tzzz"
    objs = landed(spark, [("landing/a.zip", T1, make_zip({"2024_S1_NB_FER.txt": member_bytes("utf-8", "\n", "\t".join(reordered), [line])}))])
    row = archives.scan_tap_rows(objs).first()
    assert (row.CODE_STIF_ARRET, row.CODE_STIF_TRNS, row.LIBELLE_ARRET, row.NB_VALD) == ("1001", "100", None, "5")
    headers = archives.member_headers(objs).first()
    assert headers.header == reordered


@pytest.mark.parametrize("block_chars", [1, 7, 100, 1 << 20])
def test_lines_and_their_numbers_in_blocks_of_any_size(spark, block_chars):
    lines = [LINES[0], "", "2024-01-02\tshort", "\r", *LINES * 5]
    data = member_bytes("utf-8", "\r\n", lines=lines).rstrip()  # the last line has no end
    objs = landed(spark, [("landing/a.zip", T1, make_zip({"a_NB_FER.txt": data, "b_NB_FER.txt": b"", "c_NB_FER.txt": HEADER.encode()}))])
    got = {r.src_row: r for r in archives.scan_tap_rows(objs, block_chars=block_chars).collect()}
    assert sorted(got) == [1, 3, 4, *range(5, 20)]
    assert (got[3].CODE_STIF_TRNS, got[3].NB_VALD) == ("short", None)
    assert [got[k].CODE_STIF_ARRET for k in range(5, 8)] == ["1001", "1002", "1003"]


def test_members_of_one_archive_are_parsed_by_many_tasks(spark):
    archive = make_zip({f"{k}_NB_FER.txt": member_bytes("utf-8") for k in range(50)})
    objs = landed(spark, [("landing/a.zip", T1, archive)]).coalesce(1)
    rows = archives.bronze_rows(objs)
    assert rows.count() == 150
    assert rows.select(F.spark_partition_id()).distinct().count() > 1
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = archives.bronze_rows(objs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_object_wins_each_member(spark, scratch):
    old = make_zip({"2024_S1_NB_FER.txt": member_bytes("utf-8", lines=LINES[:1]),
                    "2024_T3_NB_FER.txt": member_bytes("utf-8", lines=LINES[:2])})
    new = make_zip({"2024_S1_NB_FER.txt": member_bytes("utf-8", lines=LINES)})
    objs = landed(spark, [("landing/b.zip", T2, new), ("landing/a.zip", T1, old)])
    bronze = archives.bronze_rows(objs)
    counts = {r.src_file: r.n for r in bronze.groupBy("src_file").agg(F.count("*").alias("n")).collect()}
    assert counts == {"2024_S1_NB_FER.parquet": 3, "2024_T3_NB_FER.parquet": 2}


def test_delivery_replaces_only_its_members(spark, scratch):
    old = make_zip({"2024_S1_NB_FER.txt": member_bytes("utf-8", lines=LINES[:1]),
                    "2024_T3_NB_FER.txt": member_bytes("utf-8", lines=LINES[:2])})
    new = make_zip({"2024_S1_NB_FER.txt": member_bytes("utf-8", lines=LINES)})
    objs = landed(spark, [("landing/a.zip", T1, old), ("landing/b.zip", T2, new)])
    path = f"{scratch}/bronze"
    ingest.write_bronze(archives.bronze_rows(objs.where(F.col("modificationTime") <= T1)), path)
    final = ingest.apply_delivery(spark, objs, path, T1)
    counts = {r.src_file: r.n for r in final.groupBy("src_file").agg(F.count("*").alias("n")).collect()}
    assert counts == {"2024_S1_NB_FER.parquet": 3, "2024_T3_NB_FER.parquet": 2}
    one_shot = archives.bronze_rows(objs)
    assert final.exceptAll(one_shot.select(*final.columns)).count() == 0
    assert one_shot.select(*final.columns).exceptAll(final).count() == 0


def test_resume_after_partial_write(spark, scratch):
    archive = make_zip({"2024_S1_NB_FER.txt": member_bytes("utf-8"),
                        "2024_T3_NB_FER.txt": member_bytes("latin-1")})
    objs = landed(spark, [("landing/a.zip", T1, archive)])
    bronze_path, log_path = f"{scratch}/bronze", f"{scratch}/_log"
    _, todo = ingest.pending_members(spark, objs, log_path)
    ingest.commit_members(spark, objs, todo.where(F.col("src_file") == "2024_S1_NB_FER.parquet"), bronze_path, log_path)
    partial = archives.bronze_rows(objs).where((F.col("src_file") == "2024_T3_NB_FER.parquet") & (F.col("src_row") == 1))
    ingest.replace_members(partial, partial.select("src_file"), bronze_path)
    run = ingest.resume_archive_ingest(spark, objs, bronze_path, log_path)
    assert (run.written, run.skipped) == (1, 1)
    assert run.bronze.count() == 6
    assert run.bronze.select("src_file", "src_row").distinct().count() == 6
    again = ingest.resume_archive_ingest(spark, objs, bronze_path, log_path)
    assert (again.written, again.skipped) == (0, 2)
    assert again.bronze.count() == 6


def test_snapshot_records(spark):
    zones = b'[{"zdaid": "1", "zdcid": "10", "zdaname": "A", "zdatown": "T", "zdatype": "railStation"}, {"zdaid": "2"}]'
    access = b'\xef\xbb\xbf[{"stop_point_id": "s:p:1", "accessibility_level_id": 2, "accessibility_level_name": "x"}]'
    objs = landed(spark, [("landing/snapshot-zones.json", T1, zones), ("landing/snapshot-accessibilite.json", T1, access),
                          ("landing/other.zip", T1, make_zip({}))])
    recs = snapshots.scan_json_records(objs).orderBy("path", "record_index").collect()
    assert [(r.path.split("/")[-1], r.record_index) for r in recs] == [
        ("snapshot-accessibilite.json", 0), ("snapshot-zones.json", 0), ("snapshot-zones.json", 1)]
    assert recs[0].accessibility_level_id == 2 and recs[2].zdcid is None


def test_manifest_urls(spark):
    manifest = spark.createDataFrame(
        [("2015", "S1", None), ("2016", "S1", ("u1", "f1", 1)), ("2016", "S2", (None, "f2", 2))],
        "annee string, semestre string, reseau_ferre struct<url string, filename string, size bigint>",
    )
    got = sorted((r.annee, r.semestre, r.url) for r in snapshots.scan_manifest_urls(manifest).collect())
    assert got == [("2016", "S1", "u1"), ("2016", "S2", None)]
