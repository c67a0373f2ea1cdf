"""Reports on one small panel made up for the tests, with every figure worked out by hand."""

import datetime as dt
import hashlib
import json

import pytest

from pricepanel.operators import cleaning, star
from pricepanel.plans import transform
from pricepanel.session import new_run_dir
from pricepanel.sources import archives

WIDE = "state string, commodity string, date date, retail_price double, wholesale_price double, margin_pct double"
LONG = ("date date, state string, market string, commodity string, price double, unit string, source_dataset_id long, source_file_sha256 string, "
        "ingested_at timestamp, price_missing boolean, price_outlier boolean, price_normalized double")


def day(n, month=1):
    return dt.date(2020, month, n)


def long_row(date, market, price, outlier=False):
    return (date, "A", market, "Rice", price, "kg", 1, "a" * 64, dt.datetime(2020, 1, 1), price is None, outlier, price)


@pytest.fixture(scope="module")
def wide(spark):
    return spark.createDataFrame([
        ("A", "Rice", day(1), 12.0, 10.0, 0.2), ("A", "Rice", day(2), 15.0, 10.0, 0.5), ("A", "Wheat", day(1), 22.0, 20.0, 0.1),
        ("B", "Rice", day(1), 14.0, 10.0, 0.4), ("B", "Rice", day(3), None, 30.0, None), ("C", "Wheat", day(1, 2), 5.0, None, None)], WIDE).cache()


def near(*values):
    return tuple(pytest.approx(v) if isinstance(v, float) else v for v in values)


def test_star_schema(wide):
    states, commodities, dates = star.dim_state(wide), star.dim_commodity(wide), star.dim_date(wide)
    assert {tuple(r) for r in states.collect()} == {(1, "A"), (2, "B"), (3, "C")}
    assert {tuple(r) for r in commodities.collect()} == {(1, "Rice"), (2, "Wheat")}
    assert {tuple(r) for r in dates.collect()} == {(day(n), 2020, 1, "2020-01") for n in (1, 2, 3)} | {(day(1, 2), 2020, 2, "2020-02")}
    facts = star.fact_price(wide, states, commodities)
    assert tuple(facts.where("state_id = 3").first()) == (day(1, 2), 3, 2, 5.0, None, None)
    assert {tuple(r) for r in star.table_counts({"states": states, "facts": facts}).collect()} == {("states", 3), ("facts", 6)}
    assert tuple(star.filter_options(states, commodities, dates).first()) == (["A", "B", "C"], ["Rice", "Wheat"], day(1), day(1, 2))
    chosen = star.filter_fact(wide, ["A", "B"], ["Rice"], "2020-01-02", "2020-01-03")
    assert {(r["state"], r["date"]) for r in chosen.collect()} == {("A", day(2)), ("B", day(3))}


def test_dates_and_prices_set_aside(spark):
    dates, prices = ["01-02-2020", "30-02-2020", "2020-02-01", None, "01-02-2020\n"], ["5.5", "NA", None, "", "5\n", "1,200"]
    parsed, odd = cleaning.parse_dates(spark.createDataFrame(list(enumerate(dates)), "seq long, date string"))
    assert [r["date"] for r in parsed.collect()] == [day(1, 2)] and odd.count() == 4
    coerced, odd = cleaning.coerce_price(spark.createDataFrame(list(enumerate(prices)), "seq long, price string"))
    assert {r["seq"]: r["price"] for r in coerced.collect()} == {0: 5.5, 1: None, 2: None, 3: None}
    assert {r["price_text"] for r in odd.collect()} == {"5\n", "1,200"}


def test_csv_export_keeps_names_as_they_are(spark):
    pairs = spark.createDataFrame([("Rice / Fine", "Delhi", "Goa", 0.1, 3.0, 0.5, 0.5, False), ("Rice / Fine", "Delhi ", "Goa", 0.2, 4.0, 0.5, 0.5, False)],
                                  "commodity string, state_a string, state_b string, median_diff double, U_statistic double, p_value double, p_value_bh double, significant_bh boolean")
    back = transform.export_posthoc_csv(pairs, new_run_dir(spark, "posthoc"))
    assert {(r["slug"], r["state_a"], r["U_statistic"]) for r in back.collect()} == {("rice_-_fine", "Delhi", 3.0), ("rice_-_fine", "Delhi ", 4.0)}
    assert all("posthoc_rice_-_fine" in f for f in back.inputFiles())


def test_fingerprint(spark):
    frame = spark.createDataFrame([("1.zip", dt.datetime(2020, 1, 1), b"abc")], "archive_name string, received_at timestamp, content binary")
    assert archives.fingerprint(frame).first()["sha256"] == hashlib.sha256(b"abc").hexdigest()
