"""Audits of the panel on small rows made up for the tests, with results worked out by hand."""

import datetime as dt
import io
import json
import zipfile

import pytest
from pricepanel.sources import archives

WIDE = "state string, commodity string, date date, margin_pct double"
RAW = ("seq long, date string, state string, market string, commodity string, price string, unit string, note string, "
       "source_dataset_id long, source_file_sha256 string, ingested_at timestamp")


def _raw(spark, rows):
    """Rows of (seq, date, state, market, price, dataset id)."""
    now = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(s, d, st, m, "Rice", p, "kg", None, i, "a" * 64, now) for s, d, st, m, p, i in rows], RAW)


def _rows(df, key):
    return {tuple(r[k] for k in key): tuple(v for c, v in r.asDict().items() if c not in key) for r in df.collect()}


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([(1, "Rice"), (2, "Wheat"), (3, "Maize")], "dataset_id long, commodity string")


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return out.getvalue()


def test_damaged_and_odd_archives(spark, registry):
    """Archives made up for the test: good, damaged, wrongly encoded, with a long field and a blank line."""
    head = "date,state,market,commodity,price,unit,note\n"
    row = "01-01-2020,A,Retail,Rice,5,kg,"
    good = _zip({"metadata.csv": "x", "d.csv": f"{head}{row}{'n' * 200_000}\n\n{row}\n"})
    damaged = bytearray(_zip({"d.csv": head + row}))
    damaged[damaged.index(b"Retail")] ^= 1  # the checksum no longer fits
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    frame = spark.createDataFrame([
        ("1_1.zip", t1, b"no zip"), ("1_1.zip", t2, good), ("2_1.zip", t1, bytes(damaged)), ("2_2.zip", t1, _zip({"d.csv": b"\xff\xfe"})),
        ("none.zip", t1, good), ("7_1.zip", t1, good)], "archive_name string, received_at timestamp, content binary")
    assert _rows(archives.delivery_status(frame, registry), ["dataset_id"]) == {
        (1,): (1, 1, "delivered"), (2,): (2, 0, "rejected"), (3,): (0, 0, "missing"), (7,): (1, 1, "unregistered"), (None,): (1, 1, "unregistered")}
    assert {r["reason"] for r in archives.rejected_archives(frame).collect()} == {"not a zip", "damaged data member", "not UTF-8"}
    lines = archives.provenance_tag(frame, registry, t1).collect()
    assert sorted((r["archive_name"], r["line_no"], len(r["note"] or "")) for r in lines) == [("1_1.zip", 1, 200_000), ("1_1.zip", 2, 0)]
