"""Exact order statistics without sending a whole group to one task.

Exact medians, quartiles, mid-ranks and rank sums all need, for each value,
the number of smaller values in its group.  A window ``partitionBy(group)``
would sort every group inside a single task, which fails when one group (one
commodity, one state) holds a large share of the rows.  Instead:

1. rows are reduced to value counts ``(group, value, count)`` with a map-side
   combine;
2. the value counts are range-partitioned on ``(group, value)``, so a large
   group is spread over many consecutive partitions;
3. per-partition totals (a table of at most groups + partitions rows) give
   each partition's offset inside its group;
4. a window over ``(group, partition)`` adds the running count inside each
   partition slice.

The range-partitioned value counts are checkpointed with their partition id,
so steps 3 and 4 read one consistent assignment.

Quantiles are then read off the cumulative counts with linear interpolation
at position ``(n - 1) * q`` (the definition used by NumPy, pandas, DuckDB's
``quantile_cont`` and Spark's ``percentile``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.session import shared_dir

_PART = "_qpart"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on keys with NULL matching NULL; keeps one copy of each key column."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, "inner")
    return out.drop(*[f"_r_{k}" for k in keys])


def in_ranges(df: DataFrame, by: Sequence[str], order: str, partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``(by, order)``, with the number of their partition in ``_qpart``.

    The partition id is written with the rows (a reliable checkpoint in the shared
    folder): figures per partition and the rows they are combined with must see the same
    assignment, which a recomputed range shuffle (re-sampled bounds, or a lost executor)
    does not guarantee.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    staged = (df.repartitionByRange(n_parts, *_cols(by), F.col(order))
              .withColumn(_PART, F.spark_partition_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    # persisted first so that writing the checkpoint does not recompute it
    ranged = staged.checkpoint(eager=True)
    staged.unpersist()
    return ranged


def running_totals(df: DataFrame, by: Sequence[str], order: str,
                   weights: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``<w>_before`` (sum of w over earlier rows of the group, by ``order``)
    and ``<w>_total`` (group total) for each weight column.

    Rows should be unique per ``(by, order)``, as value-count tables are.  Rows that tie
    share a partition (``_qpart``) and are counted one after the other, in any order.
    """
    ranged = in_ranges(df, by, order, partitions)
    per_part = ranged.groupBy(*by, _PART).agg(*[F.sum(w).alias(f"_pp_{w}") for w in weights])
    w_prev = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by)
    offsets = per_part.select(
        *by, _PART,
        *[F.coalesce(F.sum(f"_pp_{w}").over(w_prev), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_pp_{w}").over(w_all).alias(f"{w}_total") for w in weights],
    )
    joined = _null_safe_join(ranged, offsets, [*by, _PART])
    w_local = Window.partitionBy(*by, _PART).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for w in weights:
        out = out.withColumn(f"{w}_before",
                             F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(w_local), F.lit(0)))
    return out.drop(*[f"_off_{w}" for w in weights])


def value_counts(df: DataFrame, by: Sequence[str], value: str, count_col: str = "_c") -> DataFrame:
    """``(by..., value, count)`` over non-NULL values."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, value).agg(F.count(F.lit(1)).alias(count_col)))


def ranked_values(df: DataFrame, by: Sequence[str], value: str,
                  partitions: int | None = None) -> DataFrame:
    """Value counts with ``_c_before`` (values strictly below) and ``_c_total`` (n)."""
    vc = value_counts(df, by, value)
    return running_totals(vc, by, value, ["_c"], partitions)


def quantiles_from_ranked(ranked: DataFrame, by: Sequence[str], value: str,
                          probs: Mapping[str, float]) -> DataFrame:
    """Interpolated quantiles per group from a ``ranked_values`` table.

    Returns ``by..., n, <name>...``.
    """
    n = F.col("_c_total")
    before = F.col("_c_before")
    upto = before + F.col("_c")
    aggs = [F.max(n).alias("n")]
    for name, p in probs.items():
        pos = (n - 1).cast("double") * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((before <= lo) & (lo < upto), F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when((before <= hi) & (hi < upto), F.col(value))).alias(f"_hi_{name}"))
    grouped = ranked.groupBy(*by).agg(*aggs)
    out_cols = [*_cols(by), F.col("n")]
    for name, p in probs.items():
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        out_cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return grouped.select(*out_cols)


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    probs: Mapping[str, float], partitions: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group (NULLs ignored).

    One row per group with at least one value: ``by..., n, <name>...``.
    """
    return quantiles_from_ranked(ranked_values(df, by, value, partitions), by, value, probs)


def exact_median(df: DataFrame, by: Sequence[str], value: str, name: str = "median") -> DataFrame:
    return exact_quantiles(df, by, value, {name: 0.5})


def mid_rank_table(df: DataFrame, by: Sequence[str], value: str,
                   partitions: int | None = None) -> DataFrame:
    """Per distinct value: ``by..., value, _c (ties), mid_rank, _c_total``.

    Tied values share the mean of the ranks they span (1 = smallest).
    """
    ranked = ranked_values(df, by, value, partitions)
    return ranked.select(*by, value, "_c", "_c_total",
                         (F.col("_c_before") + (F.col("_c") + 1) / 2.0).alias("mid_rank"))


def global_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1.. by ``order`` (a unique key) without a single-task window:
    a range-partitioned running count over the whole table."""
    key = "_okey"
    keyed = df.withColumn("_one", F.lit(1).cast("long")).withColumn(key, F.struct(*_cols(order)))
    ranked = running_totals(keyed, [], key, ["_one"])
    return ranked.withColumn(name, (F.col("_one_before") + 1).cast("long")).drop(
        "_one", "_one_before", "_one_total", key, _PART)
