"""Declared contracts for the raw, long and wide tables.

A check is a boolean Column that is true on a violating row.  All checks of a
table run in one aggregation (one scan, partial aggregation on the map side)
and come back as a small report ``(column, check, failing_rows, example)``,
one row per check in declaration order, also when nothing fails.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel.functions.text import (
    DATE_PATTERN, MARKETS, PRICE_PATTERN, is_missing, is_sha256, null_if_missing, parse_day_first,
)


@dataclass(frozen=True)
class Check:
    column: str
    check: str
    violation: Column          # true on a failing row, never NULL
    example: Column | None     # the value shown for a failing row


class ContractViolation(Exception):
    """Raised when a validated table has failing rows."""


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def run_checks(df: DataFrame, checks: list[Check], with_example: bool = True) -> DataFrame:
    """Count failing rows of every check in one pass; one report row per check."""
    aggs = []
    for i, ch in enumerate(checks):
        aggs.append(F.count_if(ch.violation).alias(f"_n{i}"))
        if with_example:
            ex = ch.example if ch.example is not None else F.lit(None).cast("string")
            aggs.append(F.min(F.when(ch.violation, ex.cast("string"))).alias(f"_e{i}"))
    agg = df.agg(*aggs)
    structs = []
    for i, ch in enumerate(checks):
        fields = [F.lit(ch.column).alias("column"), F.lit(ch.check).alias("check"),
                  F.col(f"_n{i}").cast("long").alias("failing_rows")]
        if with_example:
            fields.append(F.col(f"_e{i}").alias("example"))
        structs.append(F.struct(*fields))
    return agg.select(F.inline(F.array(*structs)))


def raise_on_failures(report: DataFrame, table: str) -> None:
    """Raise ContractViolation if any check of a (small) report failed."""
    bad = report.where(F.col("failing_rows") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['column']}.{r['check']}={r['failing_rows']}" for r in bad)
        raise ContractViolation(f"{table} failed its contract: {detail}")


# ------------------------------------------------------------------ raw table

def with_missing_as_null(raw: DataFrame) -> DataFrame:
    """Every text field that is empty or a missing token becomes NULL."""
    out = raw
    for f in raw.schema.fields:
        if isinstance(f.dataType, T.StringType):
            out = out.withColumn(f.name, null_if_missing(f.name))
    return out


def with_registered(df: DataFrame, registry: DataFrame, flag: str = "_registered") -> DataFrame:
    """Add a boolean: is source_dataset_id a registered dataset id?

    The registry holds one row per registered source (a handful of rows), so it
    is broadcast; the big side is never shuffled for this check.
    """
    ids = registry.select(F.col("dataset_id").alias("_reg_id")).where(F.col("_reg_id").isNotNull()).distinct()
    joined = df.join(F.broadcast(ids), df["source_dataset_id"] == F.col("_reg_id"), "left")
    return joined.withColumn(flag, F.col("_reg_id").isNotNull()).drop("_reg_id")


def raw_checks(df: DataFrame | None, registered_flag: str = "_registered") -> list[Check]:
    """Checks of the raw contract, in report order.  ``df`` has missing tokens as NULL."""
    c = F.col
    return [
        Check("date", "not_null", c("date").isNull(), None),
        Check("date", "pattern", _flag(~c("date").rlike(DATE_PATTERN)), c("date")),
        Check("state", "not_null", c("state").isNull(), None),
        Check("market", "not_null", c("market").isNull(), None),
        Check("market", "allowed", _flag(~c("market").isin(MARKETS)), c("market")),
        Check("commodity", "not_null", c("commodity").isNull(), None),
        Check("price", "pattern", _flag(~c("price").rlike(PRICE_PATTERN)), c("price")),
        Check("unit", "not_null", c("unit").isNull(), None),
        Check("source_dataset_id", "registered",
              c("source_dataset_id").isNotNull() & ~c(registered_flag), c("source_dataset_id")),
        Check("source_file_sha256", "pattern",
              _flag(~is_sha256("source_file_sha256")), c("source_file_sha256")),
        Check("ingested_at", "not_null", c("ingested_at").isNull(), None),
    ]


def prepared_raw(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw rows with missing tokens as NULL and the registration flag."""
    return with_registered(with_missing_as_null(raw), registry)


def validate_raw(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Report of the raw contract over all rows (replays included)."""
    prepared = prepared_raw(raw, registry)
    return run_checks(prepared, raw_checks(prepared))


def _impossible_day() -> Column:
    return _flag(F.col("date").rlike(DATE_PATTERN) & parse_day_first("date").isNull())


def failed_checks_column(df: DataFrame) -> Column:
    """Array of 'column.check' names a prepared raw row breaks, in report order,
    followed by 'date.parse' when the date has the right shape but is no real day.

    Built only for rows already known to fail (see ``raw_is_valid``)."""
    names = [F.when(ch.violation, F.lit(f"{ch.column}.{ch.check}")) for ch in raw_checks(df)]
    names.append(F.when(_impossible_day(), F.lit("date.parse")))
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def raw_is_valid_expr(include_date_parse: bool = True) -> Column:
    """True when a raw row breaks no check (and, by default, its date is a real day); never NULL.

    It takes the text as delivered and tests each field once, so it is much cheaper than
    the list of checks, whose result it equals.
    """
    c = F.col
    date = parse_day_first("date").isNotNull() if include_date_parse else _flag(c("date").rlike(DATE_PATTERN))
    tests = [c("ingested_at").isNotNull(), _flag(c("market").isin(MARKETS)), c("source_dataset_id").isNull() | c("_registered"),
             *[~is_missing(name) for name in ("state", "commodity", "unit")],
             is_missing("price") | c("price").rlike(PRICE_PATTERN),
             date, is_sha256("source_file_sha256") | is_missing("source_file_sha256")]
    return reduce(Column.__and__, tests)


RAW_QUARANTINE_COLUMNS = ["seq", "date", "state", "market", "commodity", "price", "source_dataset_id"]


def raw_quarantine(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw rows set aside by cleaning, each with the list of rules it breaks.

    Values are shown as delivered (missing tokens are not rewritten here)."""
    delivered = raw.withColumn("_orig", F.struct(*[F.col(c) for c in RAW_QUARANTINE_COLUMNS]))
    failing = with_missing_as_null(with_registered(delivered, registry).where(~raw_is_valid_expr()))
    return failing.select(*[F.col(f"_orig.{c}").alias(c) for c in RAW_QUARANTINE_COLUMNS],
                          failed_checks_column(failing).alias("failed_checks"))


# ---------------------------------------------------------- long and wide tables

LONG_NOT_NULL = ["date", "state", "market", "commodity", "unit", "source_dataset_id",
                 "source_file_sha256", "ingested_at", "price_missing", "price_outlier"]


def validate_long(long_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Report of the typed long-table contract."""
    df = with_registered(long_df, registry)
    c = F.col
    checks = [Check(col, "not_null", c(col).isNull(), None) for col in LONG_NOT_NULL]
    checks += [
        Check("market", "allowed", _flag(~c("market").isin(MARKETS)), c("market")),
        Check("price", "non_negative", _flag(c("price") < 0), c("price")),
        Check("price_normalized", "non_negative", _flag(c("price_normalized") < 0), c("price_normalized")),
        Check("source_dataset_id", "registered",
              c("source_dataset_id").isNotNull() & ~c("_registered"), c("source_dataset_id")),
        Check("source_file_sha256", "pattern",
              _flag(~is_sha256("source_file_sha256")), c("source_file_sha256")),
    ]
    return run_checks(df, checks)


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """Key values occurring in more than one row (NULLs equal), with their count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def validate_wide(wide: DataFrame) -> DataFrame:
    """Report of the wide-panel contract, including key uniqueness."""
    c = F.col
    checks = [
        Check("state", "not_null", c("state").isNull(), None),
        Check("commodity", "not_null", c("commodity").isNull(), None),
        Check("date", "not_null", c("date").isNull(), None),
        Check("retail_price", "non_negative", _flag(c("retail_price") < 0), None),
        Check("wholesale_price", "non_negative", _flag(c("wholesale_price") < 0), None),
    ]
    row_checks = run_checks(wide, checks, with_example=False)
    dup_rows = (duplicate_keys(wide, ["state", "commodity", "date"])
                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failing_rows"))
                .select(F.lit("state+commodity+date").alias("column"), F.lit("unique").alias("check"),
                        "failing_rows"))
    return row_checks.unionByName(dup_rows)


# ------------------------------------------------------------ schema conformance

RAW_SCHEMA = [
    ("seq", "bigint"), ("date", "string"), ("state", "string"), ("market", "string"),
    ("commodity", "string"), ("price", "string"), ("unit", "string"), ("note", "string"),
    ("source_dataset_id", "bigint"), ("source_file_sha256", "string"), ("ingested_at", "timestamp"),
]
WIDE_SCHEMA = [("state", "string"), ("commodity", "string"), ("date", "date"), ("retail_price", "double"), ("wholesale_price", "double"),
               ("margin_pct", "double")]


def schema_conformance(df: DataFrame, declared: list[tuple[str, str]] = RAW_SCHEMA) -> DataFrame:
    """Compare a table's column names and types with a declaration.

    Only the schema is read (no job runs): one row per column name in either,
    status ok, missing, extra or type_mismatch.
    """
    spark = df.sparkSession
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    actual_map = dict(actual)
    declared_map = dict(declared)
    names = [n for n, _ in declared] + [n for n, _ in actual if n not in declared_map]
    rows = []
    for name in names:
        exp, act = declared_map.get(name), actual_map.get(name)
        if act is None:
            status = "missing"
        elif exp is None:
            status = "extra"
        elif exp == act:
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((name, exp, act, status))
    schema = "column string, expected_type string, actual_type string, status string"
    return spark.createDataFrame(rows, schema)


def require_schema(df: DataFrame, declared: list[tuple[str, str]] = RAW_SCHEMA, table: str = "raw") -> None:
    """Stop before reading any row when the schema does not conform."""
    bad = [r for r in schema_conformance(df, declared).collect() if r["status"] != "ok"]
    if bad:
        detail = ", ".join(f"{r['column']}:{r['status']}" for r in bad)
        raise ContractViolation(f"{table} schema does not conform: {detail}")
