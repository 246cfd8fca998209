"""Archive jobs on the sample landing data against a plain-Python reading of the same bytes."""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stepfree.plans import ingest, landing
from stepfree.sources.tables import TAP_FIELDS

MISSING = {"", "NA", "N/A", "n/a", "#N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None"}


def decode(data: bytes) -> tuple[str, str]:
    if data.startswith(b"\xff\xfe"):
        return "utf-16", data[2:].decode("utf-16-le")
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "latin-1", data.decode("latin-1")
    return "utf-8", text.removeprefix("\ufeff")


def members(folder: str):
    table = pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()
    for obj in table:
        if not obj["path"].endswith(".zip"):
            continue
        with zipfile.ZipFile(io.BytesIO(obj["content"])) as archive:
            for name in archive.namelist():
                if "NB_FER.txt" in name:
                    yield obj, name, archive.read(name)


def expected_rows(folder: str):
    out = []
    for obj, name, data in members(folder):
        _, text = decode(data)
        lines = [line.removesuffix("\r") for line in text.split("\n")]
        header = lines[0].split("\t")
        for number, line in enumerate(lines[1:], start=1):
            if line == "":
                continue
            fields = dict(zip(header, line.split("\t")))
            values = [fields.get(c) for c in TAP_FIELDS]
            values = [None if v is None or v in MISSING else v for v in values]
            out.append((obj["path"], name, number, *values))
    return out


@pytest.fixture(scope="module")
def folder(sf_medium):
    return sf_medium


def test_member_rows_match_plain_reading(spark, folder):
    got = Counter(tuple(r) for r in landing.member_rows(spark, folder).collect())
    assert got == Counter(expected_rows(folder))


def test_decoded_texts_match(spark, folder):
    got = {(r.path, r.member): (r.encoding, r.text) for r in landing.member_texts(spark, folder).collect()}
    want = {(obj["path"], name): decode(data) for obj, name, data in members(folder)}
    assert got == want


def test_ingest_writes_every_member_row_once(spark, folder):
    bronze = ingest.ingest_archives(spark, folder).collect()
    want = Counter((name.replace(".txt", ".parquet"), row[2], *row[3:]) for row in expected_rows(folder) for name in [row[1]])
    got = Counter((r.src_file, r.src_row, *[r[c] for c in TAP_FIELDS]) for r in bronze)
    assert got == want


def test_drift_report_matches_headers(spark, folder):
    got = {(r.path, r.member): (r.header, r.missing, r.extra) for r in landing.schema_drift_report(spark, folder).collect()}
    for obj, name, data in members(folder):
        header = decode(data)[1].split("\n")[0].removesuffix("\r").split("\t")
        missing = [c for c in TAP_FIELDS if c not in header]
        extra = [c for c in header if c not in TAP_FIELDS]
        assert got[(obj["path"], name)] == (header, missing, extra)
