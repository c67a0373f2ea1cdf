"""Cleaning of raw price rows into the typed long table.

Plan shape of the long table (one scan of the raw rows):

* missing tokens -> NULL, contract checks (registry broadcast), quarantine split;
* hash-repartition on (state, commodity, date) and keep the smallest ``seq``
  per (date, state, commodity, market).  The window's clustering is satisfied
  by that partitioning, and so is a later pivot of the long table;
* Tukey fences per (commodity, market) from exact quartiles (see
  ``quantiles``), joined back as a small broadcast table.

The wide panel alone needs neither flags nor the other columns, so it is aggregated from
the typed rows directly.  Jobs that need both tables make both from the kept first rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.text import (
    MARKET_DIVISORS, PRICE_PATTERN, is_missing, null_if_missing, parse_day_first,
)
from pricepanel.operators import contracts, quantiles, reshape
from pricepanel.operators.joins import broadcast_if_small
from pricepanel.session import persist_for_plan

KEY = ["date", "state", "commodity", "market"]
PANEL_PARTITIONING = ["state", "commodity", "date"]
LONG_COLUMNS = ["date", "state", "market", "commodity", "price", "unit", "source_dataset_id",
                "source_file_sha256", "ingested_at", "price_missing", "price_outlier", "price_normalized"]


def keep_first(df: DataFrame, key: list[str] = KEY, order: str = "seq",
               cluster: list[str] | None = None) -> DataFrame:
    """One row per key: the one with the smallest ``order`` (NULL keys equal).

    ``cluster`` (a subset of ``key``) chooses the shuffle partitioning so that
    a later grouping on the same columns needs no second shuffle.
    """
    src = df.repartition(*cluster) if cluster else df
    w = Window.partitionBy(*key).orderBy(F.col(order).asc())
    return src.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """First loaded raw row per (date, state, commodity, market), text as delivered."""
    return keep_first(raw, cluster=PANEL_PARTITIONING)


def dedup_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_in, rows_kept, rows_removed."""
    a = before.agg(F.count(F.lit(1)).alias("rows_in"))
    b = after.agg(F.count(F.lit(1)).alias("rows_kept"))
    return a.crossJoin(b).withColumn("rows_removed", F.col("rows_in") - F.col("rows_kept"))


def parse_dates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, set_aside): rows whose date text is dd-MM-yyyy and a real day, and the rest."""
    with_date = raw.select("seq", F.col("date").alias("date_text"),
                           parse_day_first("date").alias("date"))
    return with_date.where(F.col("date").isNotNull()), with_date.where(F.col("date").isNull())


def coerce_price(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(coerced, set_aside): missing or well-formed price text as a double, and junk."""
    t = F.col("price")
    missing = is_missing(t)
    ok = missing | t.rlike(PRICE_PATTERN)
    base = raw.select("seq", t.alias("price_text"),
                      F.when(~missing & t.rlike(PRICE_PATTERN), t.cast("double")).alias("price"),
                      ok.alias("_ok"))
    return base.where("_ok").drop("_ok"), base.where(~F.col("_ok")).drop("_ok")


def flag_missing(long_df: DataFrame) -> DataFrame:
    return long_df.withColumn("price_missing", F.col("price").isNull())


def outlier_fences(df: DataFrame, by: list[str] | None = None, value: str = "price",
                   k: float = 3.0) -> DataFrame:
    """Exact q1 and q3 per group and the Tukey fences ``[q1 - k*iqr, q3 + k*iqr]``.

    Prices have two decimals, so a group has few distinct ones however many rows it has,
    and their counts fit into one aggregation.
    """
    groups = by or ["commodity", "market"]
    quartiles = F.percentile(value, [0.25, 0.75], F.col("_c")).alias("q")
    q = quantiles.value_counts(df, groups, value).groupBy(*groups).agg(quartiles).withColumns({"q1": F.col("q")[0], "q3": F.col("q")[1]})
    iqr = F.col("q3") - F.col("q1")
    return q.select(*groups, "q1", "q3",
                    (F.col("q1") - k * iqr).alias("lower_fence"),
                    (F.col("q3") + k * iqr).alias("upper_fence"))


def flag_outliers(long_df: DataFrame, k: float = 3.0, by: list[str] | None = None,
                  keep_quartiles: bool = False) -> DataFrame:
    """price_outlier: price strictly outside the group's fences; false for NULL prices
    and for groups without prices.

    The default groups are few, so their fences are planned as a broadcast without being
    counted first: who only needs the columns of the result starts no job.
    """
    groups = by or ["commodity", "market"]
    fences = outlier_fences(long_df, groups, "price", k)
    fences = broadcast_if_small(fences) if by else F.broadcast(persist_for_plan(fences))
    joined = long_df.join(fences, groups, "left")
    out = joined.withColumn(
        "price_outlier",
        F.coalesce((F.col("price") < F.col("lower_fence")) | (F.col("price") > F.col("upper_fence")),
                   F.lit(False)))
    drop = ["lower_fence", "upper_fence"] + ([] if keep_quartiles else ["q1", "q3"])
    return out.drop(*drop)


def normalize_units(long_df: DataFrame) -> DataFrame:
    """price_normalized = price / divisor of its market; other markets give NULL."""
    divisor = F.try_element_at(
        F.create_map(*[x for m, d in MARKET_DIVISORS.items() for x in (F.lit(m), F.lit(d))]),
        F.col("market"))
    return long_df.withColumn("price_normalized", F.col("price") / divisor)


@dataclass
class CleanResult:
    """The cleaned rows of a raw table.  Each part is planned when it is first read, so
    that only readers of the outlier flags pay for the fences."""
    delivered: DataFrame
    quarantine: DataFrame
    valid_rows: DataFrame
    typed: DataFrame
    outlier_k: float

    @cached_property
    def deduped(self) -> DataFrame:
        """Typed rows, the first loaded per key, with normalised prices but no outlier flags."""
        return normalize_units(flag_missing(keep_first(self.typed, cluster=PANEL_PARTITIONING).drop("seq")))

    @cached_property
    def long(self) -> DataFrame:
        # The rows feed both the fence aggregation and the flagged table; persisting
        # them (memory, spilling to disk) computes them once.
        return flag_outliers(persist_for_plan(self.deduped), self.outlier_k).select(*LONG_COLUMNS)

    @cached_property
    def prices(self) -> DataFrame:
        """Key, price and missing flag of the long table's rows.

        For readers of prices alone: no other column is shuffled, and the prices of both
        markets are kept side by side.
        """
        return flag_missing(reshape.market_rows(persist_for_plan(reshape.first_by_market(self.typed))))

    @cached_property
    def tables(self) -> tuple[DataFrame, DataFrame]:
        """The long table and the wide panel, for jobs that need both.

        The panel is pivoted from the rows persisted for the long table, so the raw rows are
        read and shuffled once.
        """
        return self.long, persist_for_plan(reshape.pivot_wide(self.deduped))

    @cached_property
    def wide(self) -> DataFrame:
        """The wide panel straight from the typed rows: one aggregation with a map-side combine."""
        return persist_for_plan(reshape.first_prices(self.typed))

    def dedup_report(self) -> DataFrame:
        return dedup_report(self.valid_rows, self.deduped)


def clean_long(raw: DataFrame, registry: DataFrame, k: float = 3.0) -> CleanResult:
    """Raw text rows -> typed long table.

    Rows breaking a raw check (or with an impossible day) go to the quarantine;
    the rest keep the smallest ``seq`` per key, get typed, and are flagged for
    missing and outlying prices.  Text is never trimmed or case-folded.
    """
    delivered = contracts.with_registered(raw, registry)
    failing = contracts.with_missing_as_null(delivered.where(~contracts.raw_is_valid_expr()))
    quarantine = failing.withColumn("failed_checks", contracts.failed_checks_column(failing))
    valid = delivered.where(contracts.raw_is_valid_expr()).drop("_registered", "note")
    # On valid rows the date text is exactly dd-MM-yyyy, so text and parsed date
    # identify the same key; parsing first lets the dedup shuffle partition on
    # the typed wide key that the pivot groups by.
    typed = valid.select(
        "seq", parse_day_first("date").alias("date"), "state", "market", "commodity",
        null_if_missing("price").cast("double").alias("price"), "unit", "source_dataset_id",
        null_if_missing("source_file_sha256").alias("source_file_sha256"), "ingested_at")
    return CleanResult(delivered, quarantine, valid, typed, k)
