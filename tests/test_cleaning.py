"""Cleaning rules on small hand-built raw rows, including odd ones."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pricepanel.operators import cleaning, contracts, reshape
from pricepanel.plans.panel import Panel

SHA = "a" * 64
TS = dt.datetime(2020, 1, 2, 3, 4, 5)
RAW_SCHEMA = ("seq long, date string, state string, market string, commodity string, price string, "
              "unit string, note string, source_dataset_id long, source_file_sha256 string, ingested_at timestamp")


def raw_row(seq, date="01-02-2020", state="Delhi", market="Wholesale", commodity="Onion", price="2000",
            unit="kg", note=None, ds=1, sha=SHA):
    return (seq, date, state, market, commodity, price, unit, note, ds, sha, TS)


@pytest.fixture()
def registry(spark):
    return spark.createDataFrame([(1, "Onion", dt.date(2020, 1, 1))], "dataset_id long, commodity string, listed_on date")


def test_first_loaded_row_wins_even_without_price(spark, registry):
    rows = [raw_row(1, price=None), raw_row(2, price="2500", note="revised figure"),
            raw_row(2, price="2500", note="revised figure"),  # exact replay
            raw_row(3, market="Retail", price="25")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    result = cleaning.clean_long(raw, registry)
    long_rows = {r["market"]: r for r in result.long.collect()}
    assert long_rows["Wholesale"]["price"] is None
    assert long_rows["Wholesale"]["price_missing"] is True
    assert long_rows["Retail"]["price_normalized"] == 25.0
    assert "note" not in result.long.columns
    assert result.dedup_report().collect()[0]["rows_removed"] == 2


def test_quarantine_lists_every_broken_rule(spark, registry):
    # made-up dirty rows: wrong market spelling, ISO date, impossible day, junk price, unknown source
    rows = [raw_row(1, market="Retial"), raw_row(2, date="2020-02-01"), raw_row(3, date="30-02-2017"),
            raw_row(4, price="1,200"), raw_row(5, ds=99), raw_row(6, price="NA"), raw_row(7, sha="A" * 64)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    q = {r["seq"]: r["failed_checks"] for r in contracts.raw_quarantine(raw, registry).collect()}
    assert q == {1: ["market.allowed"], 2: ["date.pattern"], 3: ["date.parse"], 4: ["price.pattern"],
                 5: ["source_dataset_id.registered"], 7: ["source_file_sha256.pattern"]}
    report = {(r["column"], r["check"]): r["failing_rows"] for r in contracts.validate_raw(raw, registry).collect()}
    assert len(report) == 11
    assert report[("market", "allowed")] == 1 and report[("price", "pattern")] == 1
    with pytest.raises(contracts.ContractViolation):
        contracts.raise_on_failures(contracts.validate_raw(raw, registry), "raw")


def test_outlier_fences_flag_only_the_extreme(spark, registry):
    prices = ["100", "102", "98", "101", "99", "100", "103", "97", "100", "100000"]
    rows = [raw_row(i, date=f"{i + 1:02d}-01-2020", price=p) for i, p in enumerate(prices)]
    long_df = cleaning.clean_long(spark.createDataFrame(rows, RAW_SCHEMA), registry).long
    flagged = [r["price"] for r in long_df.where("price_outlier").collect()]
    assert flagged == [100000.0]
    fences = cleaning.outlier_fences(long_df).collect()[0]
    assert fences["q1"] == pytest.approx(99.25) and fences["q3"] == pytest.approx(101.75)


def test_pivot_keeps_one_sided_rows_and_drops_empty_keys(spark, registry):
    rows = [raw_row(1, state="Delhi", market="Wholesale", price="2000"),
            raw_row(2, state="Delhi", market="Retail", price="25"),
            raw_row(3, state="Kerala", market="Wholesale", price="3000"),
            raw_row(4, state="Punjab", market="Wholesale", price=None),
            raw_row(5, state="Assam", market="Wholesale", price="0"),
            raw_row(6, state="Assam", market="Retail", price="10")]
    wide = {r["state"]: r for r in reshape.pivot_wide(
        cleaning.clean_long(spark.createDataFrame(rows, RAW_SCHEMA), registry).long).collect()}
    assert wide["Delhi"]["margin_pct"] == pytest.approx(0.25)
    assert wide["Kerala"]["wholesale_price"] == 30.0 and wide["Kerala"]["retail_price"] is None
    assert wide["Kerala"]["margin_pct"] is None
    assert "Punjab" not in wide
    assert wide["Assam"]["margin_pct"] is None


def test_schema_conformance_flags_extra_and_missing(spark):
    df = spark.createDataFrame([(1, "x")], "seq long, extra string")
    status = {r["column"]: r["status"] for r in contracts.schema_conformance(df).collect()}
    assert status["seq"] == "ok" and status["extra"] == "extra" and status["date"] == "missing"
    with pytest.raises(contracts.ContractViolation):
        contracts.require_schema(df)


def test_dedup_treats_null_keys_as_equal(spark):
    rows = [raw_row(2, state=None), raw_row(1, state=None, price="1")]
    out = cleaning.dedup_keep_first(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(out) == 1 and out[0]["seq"] == 1
    assert F is not None


def test_one_test_of_a_row_agrees_with_the_list_of_checks(spark, registry):
    # made-up dirty values for every field that has a rule
    odd = {"date": [None, "", "NA", "2020-02-01", "30-02-2017", "29-02-2020", "01-02-2020\n"], "state": [None, "", "nan", " "], "market": [None, "NA", "retail", "Retail"],
           "commodity": [None, "None"], "price": [None, "", "N/A", "NaN", "1,2", "1.", "-1", "1.5"], "unit": [None, "null"], "ds": [None, 1, 99],
           "sha": [None, "NA", "a" * 63, "a" * 65, "A" * 64, "g" * 64, "é" * 32, "0f" * 32]}
    rows = [raw_row(i, **{field: value}) for i, (field, value) in enumerate((f, v) for f, values in odd.items() for v in values)]
    raw = spark.createDataFrame([*rows, (*raw_row(len(rows))[:-1], None)], RAW_SCHEMA)
    prepared = contracts.prepared_raw(raw, registry)
    listed = {r["seq"] for r in prepared.where(F.size(contracts.failed_checks_column(prepared)) > 0).collect()}
    result = cleaning.clean_long(raw, registry)
    assert {r["seq"] for r in result.quarantine.collect()} == listed and len(listed) == 26
    assert {r["seq"] for r in result.typed.collect()} == set(range(len(rows) + 1)) - listed


def test_cleaning_compiles_to_methods_that_the_jvm_optimises(spark, registry, tmp_path):
    """Methods beyond 8,000 bytes of code are interpreted, which is several times slower."""
    spark.createDataFrame([raw_row(1)], RAW_SCHEMA).write.parquet(f"{tmp_path}/raw")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the code of an adaptive plan is only known after its run
    try:
        typed = cleaning.clean_long(spark.read.parquet(f"{tmp_path}/raw"), registry).typed
        code = typed._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_long_table_is_planned_without_a_job(spark, registry):
    raw = spark.createDataFrame([raw_row(1), raw_row(2, market="Retail", price="25")], RAW_SCHEMA)
    spark.sparkContext.setJobGroup("plan-long", "only the columns are needed")
    assert cleaning.clean_long(raw, registry).long.columns == cleaning.LONG_COLUMNS
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan-long")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_price_rows_equal_the_long_table_without_its_other_columns(spark, registry):
    rows = [raw_row(1, price=None), raw_row(2, price="2500"), raw_row(None, date="02-02-2020", price="1"), raw_row(0, date="02-02-2020"),
            raw_row(3, market="Retail", price="25"), raw_row(3, market="Retail", price="25"), raw_row(4, state="Goa", market="Retail", price="x")]
    rows += [raw_row(10 + i, state="Goa", date=f"{i + 1:02d}-03-2020", price=str(100 + i)) for i in range(9)] + [raw_row(30, state="Goa", price="9999")]
    panel = Panel(spark.createDataFrame(rows, RAW_SCHEMA), registry)
    columns = [*cleaning.KEY, "price", "price_missing", "price_outlier"]
    assert set(panel.flagged_prices.columns) == set(columns)
    found, expected = (sorted(map(str, df.select(*columns).collect())) for df in (panel.flagged_prices, panel.long))
    assert found == expected and len(found) == 13
