"""Exact quantiles and running totals against NumPy on the same values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricepanel.operators import quantiles


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, x double")


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_quantiles_match_numpy_under_any_partitioning(spark, parts):
    rng = np.random.default_rng(7)
    rows = []
    # one hot group with many values and heavy ties, several small groups, one single value
    hot = np.round(rng.exponential(1.0, 5000), 2)
    rows += [("hot", float(v)) for v in hot]
    for g in range(5):
        vals = rng.normal(g, 1.0, 11 + g)
        rows += [(f"g{g}", float(v)) for v in vals]
    rows += [("one", 3.5), ("nulls", None), ("nulls", 2.0)]
    df = _frame(spark, rows).repartition(parts)
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "p95": 0.95}
    got = {r["g"]: r for r in quantiles.exact_quantiles(df, ["g"], "x", probs, partitions=5).collect()}
    by_group = {}
    for g, x in rows:
        if x is not None:
            by_group.setdefault(g, []).append(x)
    assert set(got) == set(by_group)
    for g, vals in by_group.items():
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)


def test_global_quantile_and_empty_input(spark):
    df = _frame(spark, [("a", float(v)) for v in [5, 1, 4, 2, 3, 6]])
    row = quantiles.exact_quantiles(df, [], "x", {"m": 0.5}).collect()[0]
    assert row["m"] == 3.5 and row["n"] == 6
    empty = df.where(F.lit(False))
    assert quantiles.exact_quantiles(empty, ["g"], "x", {"m": 0.5}).count() == 0


def test_mid_ranks_sum_and_ties(spark):
    df = _frame(spark, [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 3.0), ("b", 7.0)])
    table = {(r["g"], r["x"]): r["mid_rank"] for r in quantiles.mid_rank_table(df, ["g"], "x").collect()}
    assert table[("a", 1.0)] == 1.0
    assert table[("a", 2.0)] == 2.5
    assert table[("a", 3.0)] == 4.0
    assert table[("b", 7.0)] == 1.0
