"""Long-to-wide pivot and the retail margin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.text import MARKET_DIVISORS, MARKETS

WIDE_KEY = ["state", "commodity", "date"]
WIDE_COLUMNS = ["state", "commodity", "date", "retail_price", "wholesale_price", "margin_pct"]


def margin_expr(retail: Column, wholesale: Column) -> Column:
    """(retail - wholesale) / wholesale; NULL when a side is NULL or wholesale is 0."""
    return F.try_divide(retail - wholesale, wholesale)


def pivot_wide(long_df: DataFrame, value: str = "price_normalized", keep_unpriced: bool = False) -> DataFrame:
    """One row per (state, commodity, date) with at least one non-NULL price, or per key if ``keep_unpriced``.

    Conditional aggregates instead of ``pivot`` keep it to one grouping; when
    the long table is already hash-partitioned on the wide key (as
    ``clean_long`` leaves it) the grouping needs no shuffle.
    """
    v = F.col(value)
    present = long_df if keep_unpriced else long_df.where(v.isNotNull())
    wide = present.groupBy(*WIDE_KEY).agg(
        F.max(F.when(F.col("market") == "Retail", v)).alias("retail_price"),
        F.max(F.when(F.col("market") == "Wholesale", v)).alias("wholesale_price"))
    return wide.withColumn("margin_pct", margin_expr(F.col("retail_price"), F.col("wholesale_price")))


def _first_price(market: str) -> Column:
    """Price of the market's row with the smallest ``seq``, also when it has none; rows without a number come first."""
    order = F.coalesce("seq", F.lit(-2**63))
    return F.min_by("price", F.when(F.col("market") == market, order))


def first_prices(typed: DataFrame) -> DataFrame:
    """The wide panel from typed rows (``seq``, key, ``price``) that may repeat a key.

    Per market the row with the smallest ``seq`` counts, also when it has no price;
    the result equals ``pivot_wide`` of the deduplicated, normalised long table.
    """
    sides = [(_first_price(m) / MARKET_DIVISORS[m]).alias(f"{m.lower()}_price") for m in MARKETS]
    return _with_margin(typed.groupBy(*WIDE_KEY).agg(*sides))


def first_by_market(typed: DataFrame) -> DataFrame:
    """One row per (state, commodity, date): for each market its first loaded price, and whether it has a row at all."""
    sides = [c for m in MARKETS for c in (_first_price(m).alias(m), (F.count_if(F.col("market") == m) > 0).alias(f"has_{m}"))]
    return typed.groupBy(*WIDE_KEY).agg(*sides)


def market_rows(by_market: DataFrame) -> DataFrame:
    """The long rows (key, market, price) that ``first_by_market`` has put side by side."""
    rows = F.array(*[F.struct(F.col(f"has_{m}").alias("_has"), F.lit(m).alias("market"), F.col(m).alias("price")) for m in MARKETS])
    return by_market.select(*WIDE_KEY, F.inline(rows)).where("_has").drop("_has")


def _with_margin(wide: DataFrame) -> DataFrame:
    priced = wide.where(F.col("retail_price").isNotNull() | F.col("wholesale_price").isNotNull())
    return priced.withColumn("margin_pct", margin_expr(F.col("retail_price"), F.col("wholesale_price")))


def margins(wide: DataFrame) -> DataFrame:
    """Non-NULL margins of the wide panel."""
    return wide.where(F.col("margin_pct").isNotNull())
