"""Star schema over the wide panel: dimensions, fact table, reporting view.

Dimensions are small (one row per state, commodity or observed day), so the
fact joins broadcast them after a size check and the wide panel is never
shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators import quantiles
from pricepanel.operators.joins import broadcast_if_small

MEASURES = ["retail_price", "wholesale_price", "margin_pct"]
DIMENSION_KEYS = {"dim_date": "date", "dim_state": "state_id", "dim_commodity": "commodity_id"}
VIEW_COLUMNS = ["date", "year", "month", "year_month", "state", "commodity", *MEASURES]


def dim_state(wide: DataFrame) -> DataFrame:
    """States grow with the data, so they are numbered range by range."""
    return quantiles.global_position(wide.select("state").distinct(), ["state"], "state_id").select("state_id", "state")


def dim_commodity(wide: DataFrame) -> DataFrame:
    """Commodities are a short list, numbered in one ordered window."""
    names = wide.select("commodity").distinct()
    return names.select(F.row_number().over(Window.orderBy("commodity")).cast("long").alias("commodity_id"), "commodity")


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date").cast("long"), "month": F.month("date").cast("long"),
                           "year_month": F.date_format("date", "yyyy-MM")})


def dim_date(wide: DataFrame) -> DataFrame:
    return with_calendar(wide.select("date").distinct())


def fact_price(wide: DataFrame, states: DataFrame, commodities: DataFrame) -> DataFrame:
    f = (wide.join(broadcast_if_small(states), "state", "inner")
         .join(broadcast_if_small(commodities), "commodity", "inner"))
    return f.select("date", "state_id", "commodity_id", *MEASURES)


def fact_price_view_sql(names: dict[str, str]) -> str:
    """Text of the stored reporting view: every dimension joined to the facts by its key."""
    joins = " ".join(f"JOIN {names[dimension]} USING ({key})" for dimension, key in DIMENSION_KEYS.items())
    return f"SELECT {', '.join(VIEW_COLUMNS)} FROM {names['fact_price']} {joins}"


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_options(states: DataFrame, commodities: DataFrame, dates: DataFrame) -> DataFrame:
    """Sorted state and commodity choices and the date bounds (one row)."""
    s = states.agg(F.sort_array(F.collect_list("state")).alias("states"))
    c = commodities.agg(F.sort_array(F.collect_list("commodity")).alias("commodities"))
    d = dates.agg(F.min("date").alias("date_min"), F.max("date").alias("date_max"))
    return s.crossJoin(c).crossJoin(d)


def filter_fact(view: DataFrame, states: list[str] | DataFrame, commodities: list[str],
                date_start: str, date_end: str) -> DataFrame:
    """View rows in the chosen states and commodities within an inclusive date range."""
    cond = (F.col("commodity").isin(commodities)
            & (F.col("date") >= F.lit(date_start).cast("date"))
            & (F.col("date") <= F.lit(date_end).cast("date")))
    rows = view.where(cond)
    if isinstance(states, DataFrame):
        rows = rows.join(F.broadcast(states.select("state").distinct()), "state", "left_semi")
    else:
        rows = rows.where(F.col("state").isin(states))
    return rows.select("state", "commodity", "date", *MEASURES)


def busiest_states(view: DataFrame, n: int = 3) -> DataFrame:
    """The n states with the most view rows (ties by name); a top-n report."""
    return (view.groupBy("state").agg(F.count(F.lit(1)).alias("_rows"))
            .orderBy(F.col("_rows").desc(), F.col("state").asc()).limit(n).select("state"))


def answer_requests(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Every saved filter request joined to its matching view rows.

    Requests are exploded to (request, state, commodity, range) and equi-joined
    on (state, commodity) with the date range as a join condition; the
    exploded request side is broadcast when a size check allows it.
    """
    wanted = (requests
              .select("request_id", "date_start", "date_end",
                      F.explode(F.array_distinct("states")).alias("state"), "commodities")
              .select("request_id", "date_start", "date_end", "state",
                      F.explode(F.array_distinct("commodities")).alias("commodity"))
              .where(F.col("date_start") <= F.col("date_end")))
    w = broadcast_if_small(wanted)
    v = view.alias("v")
    joined = v.join(w.alias("r"),
                    (F.col("v.state") == F.col("r.state"))
                    & (F.col("v.commodity") == F.col("r.commodity"))
                    & (F.col("v.date") >= F.col("r.date_start"))
                    & (F.col("v.date") <= F.col("r.date_end")),
                    "inner")
    return joined.select("r.request_id", "v.state", "v.commodity", "v.date",
                         *[F.col(f"v.{m}") for m in MEASURES])


def answer_requests_streaming(requests: DataFrame, view: DataFrame) -> DataFrame:
    """``answer_requests`` for a stream of requests joined to a static view."""
    wanted = (requests
              .select("request_id", "date_start", "date_end", F.explode(F.array_distinct("states")).alias("state"),
                      "commodities")
              .select("request_id", "date_start", "date_end", "state",
                      F.explode(F.array_distinct("commodities")).alias("commodity"))
              .where(F.col("date_start") <= F.col("date_end")))
    v = view.alias("v")
    joined = wanted.alias("r").join(v, (F.col("v.state") == F.col("r.state"))
                                    & (F.col("v.commodity") == F.col("r.commodity"))
                                    & (F.col("v.date") >= F.col("r.date_start"))
                                    & (F.col("v.date") <= F.col("r.date_end")), "inner")
    return joined.select("r.request_id", "v.state", "v.commodity", "v.date",
                         *[F.col(f"v.{m}") for m in MEASURES])
