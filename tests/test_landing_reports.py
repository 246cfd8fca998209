"""Reports over a landing folder built by the test (all objects are made up)."""

from __future__ import annotations

from collections import Counter

import pytest

from stepfree.plans import ingest, landing

from .test_archives import LINES, T1, T2, make_zip, member_bytes
from .test_stream_landing import write_objects

DRIFTED = ["CODE_STIF_ARRET", "JOUR", "CODE_STIF_TRNS", "CODE_STIF_RES", "ID_ZDC", "CATEGORIE_TITRE", "NB_VALD", "REMARK"]
DRIFTED_LINE = "1001\t2024-07-01\t100\t110\t58302.0\tPASS\t3\tnone"


@pytest.fixture()
def landing_dir(scratch):
    archive_2024 = make_zip({
        "data/2024_S1_NB_FER.txt": member_bytes("utf-16", "\r\n"),
        "2024_T3_NB_FER.txt": member_bytes("utf-8", "\n", "\t".join(DRIFTED), [DRIFTED_LINE]),
        "2024_S1_PROFIL_FER.txt": member_bytes("utf-8"),
    })
    archive_2023 = make_zip({"2023_S2_NB_FER.txt": member_bytes("latin-1", lines=LINES[:1])})
    zones = (
        b'[{"zdaid": "1", "zdcid": "58302", "zdaname": "A", "zdatown": "T", "zdatype": "railStation"},'
        b' {"zdaid": "2", "zdcid": "20.0", "zdaname": "B", "zdatown": "T", "zdatype": "metroStation", "zdaversion": "2"}]'
    )
    access = b'[{"stop_point_id": "s:p:1", "accessibility_level_id": 1, "accessibility_level_name": "non"}]'
    write_objects(scratch, "", [
        ("landing/lot1/archive-2024.zip", T2, archive_2024),
        ("landing/lot0/archive-2023.zip", T1, archive_2023),
        ("landing/lot1/snapshot-zones.json", T2, zones),
        ("landing/lot1/snapshot-accessibilite.json", T2, access),
    ], 1_700_000_000)
    return scratch


def test_schema_drift_report(spark, landing_dir):
    rows = {r.member: r for r in landing.schema_drift_report(spark, landing_dir).collect()}
    assert set(rows) == {"data/2024_S1_NB_FER.txt", "2024_T3_NB_FER.txt", "2023_S2_NB_FER.txt"}
    drifted = rows["2024_T3_NB_FER.txt"]
    assert drifted.missing == ["LIBELLE_ARRET"]
    assert drifted.extra == ["REMARK"]
    assert drifted.reordered is True
    clean = rows["data/2024_S1_NB_FER.txt"]
    assert (clean.encoding, clean.missing, clean.extra, clean.reordered) == ("utf-16", [], [], False)


def test_bronze_keys_and_period_rows(spark, landing_dir):
    keys = {r.member: (r.bronze_key, r.in_period) for r in landing.member_bronze_keys(spark, landing_dir).collect()}
    assert keys == {
        "data/2024_S1_NB_FER.txt": ("data/2024_S1_NB_FER.parquet", True),
        "2024_T3_NB_FER.txt": ("2024_T3_NB_FER.parquet", True),
        "2023_S2_NB_FER.txt": ("2023_S2_NB_FER.parquet", False),
    }
    period = landing.period_member_rows(spark, landing_dir).collect()
    assert Counter(r.src_file for r in period) == {
        "landing/lot1/archive-2024.zip!data/2024_S1_NB_FER.txt": 3,
        "landing/lot1/archive-2024.zip!2024_T3_NB_FER.txt": 1,
    }
    drifted = [r for r in period if r.src_file.endswith("2024_T3_NB_FER.txt")][0]
    assert (drifted.JOUR, drifted.CODE_STIF_ARRET, drifted.LIBELLE_ARRET) == ("2024-07-01", "1001", None)


def test_decoded_texts_keep_line_ends(spark, landing_dir):
    texts = {r.member: r for r in landing.member_texts(spark, landing_dir).collect()}
    assert texts["data/2024_S1_NB_FER.txt"].text.count("\r\n") == 4
    assert texts["2023_S2_NB_FER.txt"].encoding == "latin-1"


def test_snapshot_ingest_counts_keys(spark, landing_dir):
    report = {r.dataset: (r.n_rows, r.n_columns) for r in ingest.ingest_snapshots(spark, landing_dir).collect()}
    assert report == {"areas": (2, 6), "ratings": (1, 3)}


def test_refresh_ranks_from_landed_objects(spark, landing_dir):
    ranking = ingest.refresh_all_layers(spark, landing_dir).collect()
    assert [(r.ID_ZDC, r.score_pmr, r.total_validations, r.rank_priorite) for r in ranking] == [(58302, 1, 15.0, 1)]


def test_refresh_twice_gives_the_same_rows(spark, landing_dir):
    first = Counter(ingest.refresh_all_layers(spark, landing_dir).collect())
    second = Counter(ingest.refresh_all_layers(spark, landing_dir).collect())
    assert first == second


def test_upsert_replaces_only_redelivered_members(spark, scratch):
    # made-up deliveries: the second one re-sends one member with more rows
    first = make_zip({"2024_S1_NB_FER.txt": member_bytes("utf-8", lines=LINES[:1]),
                      "2024_T3_NB_FER.txt": member_bytes("utf-8", lines=LINES[:2])})
    second = make_zip({"2024_S1_NB_FER.txt": member_bytes("latin-1", lines=LINES)})
    write_objects(scratch, "", [("landing/lot1/a.zip", T1, first), ("landing/lot2/b.zip", T2, second)], 1_700_000_000)
    final = ingest.upsert_member_partitions(spark, scratch, cutoff=T1)
    counts = Counter(r.src_file for r in final.collect())
    assert counts == {"2024_S1_NB_FER.parquet": 3, "2024_T3_NB_FER.parquet": 2}
    one_shot = ingest.ingest_archives(spark, scratch)
    assert Counter(final.collect()) == Counter(one_shot.collect())
