"""Ingest, refresh and warehouse jobs over archives made up for the tests, and over the smallest data folder."""

import csv
import datetime as dt
import hashlib
import io
import os
import zipfile

import pytest

from pricepanel.functions.text import MISSING_TOKENS
from pricepanel.plans import transform
from pricepanel.session import new_run_dir
from pricepanel.sources import archives, tables

HEAD = "date,state,market,commodity,price,unit,note"
DAY = dt.datetime(2026, 1, 1)


def zipped(*lines, **members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("metadata.csv", "made up")
        for name, text in (members or {"data": "\n".join([HEAD, *lines])}).items():
            archive.writestr(f"{name}.csv", text)
    return out.getvalue()


def delivered(spark, *rows):
    return spark.createDataFrame(list(rows), "archive_name string, received_at timestamp, content binary")


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([(1, "Rice"), (2, "Wheat")], "dataset_id long, commodity string")


GOOD = "01-02-2026,Goa,Retail,Rice,12,kg,"
OTHER = "01-02-2026,Goa,Wholesale,Rice,1000,kg,"


def test_long_archive_is_read_in_chunks(spark):
    lines = [f'{n:02},"Goa, ""North""",Retail,Rice,NA,kg,{"n" * (n % 7000 == 0) * 300_000}' for n in range(25_000)]
    found = archives.zip_csv_scan(delivered(spark, ("1_1.zip", DAY, zipped(*lines)), ("1_2.zip", DAY, zipped(HEAD)))).collect()
    assert [(r.line_no, r.date) for r in found if r.archive_name == "1_1.zip"] == [(n + 1, f"{n:02}") for n in range(25_000)]
    assert {(r.state, r.price) for r in found if r.archive_name == "1_1.zip"} == {('Goa, "North"', None)}
    assert sum(len(r.note or "") for r in found) == 4 * 300_000 + len("note")


# ---------------------------------------------------------------- given archives, read with plain Python

def delivered_prices(folder, spark):
    """Valid rows of the latest deliveries, in load order: (date, state, commodity, market, price)."""
    known = {r.dataset_id for r in tables.source_registry(spark, folder).collect()}
    latest = {}
    for r in tables.read_table(spark, folder, "source_archives").collect():
        order = (r.received_at, hashlib.sha256(r.content).hexdigest())
        latest[r.archive_name] = max(latest.get(r.archive_name, (order, b"")), (order, bytes(r.content)))
    rows = []
    for name, ((received, _), content) in latest.items():
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                members = [m for m in archive.namelist() if m.endswith(".csv") and m != "metadata.csv"]
                lines = list(csv.DictReader(io.StringIO(archive.read(*members).decode(), newline=""))) if len(members) == 1 else []
        except zipfile.BadZipFile:
            continue
        dataset = int(name.split("_")[0])
        rows += [((dataset, received, name, n), line) for n, line in enumerate(lines) if dataset in known]
    for _, line in sorted(rows, key=lambda r: r[0]):
        line = {k: None if v in MISSING_TOKENS or v == "" else v for k, v in line.items()}
        try:
            date, price = dt.datetime.strptime(line["date"], "%d-%m-%Y").date(), line["price"]
            valid = len(line["date"]) == 10 and line["state"] and line["commodity"] and line["unit"] and line["market"] in ("Retail", "Wholesale")
            if valid and (price is None or price.replace(".", "", 1).isdigit()):
                yield date, line["state"], line["commodity"], line["market"], price and float(price)
        except (TypeError, ValueError):
            continue


def panel(prices):
    first = {}
    for *key, price in prices:
        first.setdefault(tuple(key), price)
    wide = {}
    for (date, state, commodity, market), price in first.items():
        if price is not None:
            wide.setdefault((date, state, commodity), {})[market] = price / (100 if market == "Wholesale" else 1)
    return {key: (sides.get("Retail"), sides.get("Wholesale")) for key, sides in wide.items()}


def test_refreshed_panel_of_the_given_tables(spark, data_dir):
    folder, out = os.path.join(data_dir, "sf0.001"), new_run_dir(spark, "refresh")
    typed = transform.Panel.from_folder(spark, folder).cleaned.typed.orderBy("seq").collect()
    landed = [(r.date, r.state, r.commodity, r.market, r.price) for r in typed]
    store = transform.refreshed_panel(spark, folder, out)
    found = {(r.date, r.state, r.commodity): (r.retail_price, r.wholesale_price) for r in store.wide().collect()}
    assert found == panel([*landed, *delivered_prices(folder, spark)])
    files = store.wide().inputFiles()
    assert transform.refreshed_panel(spark, folder, out).wide().inputFiles() == files
