"""Mix documents of overlapping sources to target amounts of words.

Documents are aggregated by membership pattern, the set of sources they belong to.  A
minimum-cost flow sends each pattern's words to the targets of its sources: the first
use of a word is cheap, a second one dearer, so documents repeat only where a target
cannot be met otherwise.  Within each pattern, documents are then chosen in the order of
a seeded hash until the routed words are reached.

Only sums per pattern and per source reach the driver; both are few.

Results for odd input: null and empty texts have size 0 and add nothing; a null source
is a source of its own and comes last; an empty table gives an empty mix; rows with
equal doc_id and source share their place in the order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.words import blocks, split_words
from pricepanel.session import ensure_workers_import, new_run_dir

WEIGHTS, SHARE, MAX_USES = (5, 2, 1), 1.5, 2
_BUCKETS = 1 << 12
# Tables with a row for each pattern are sent to all tasks up to this number of patterns; beyond, Spark joins by shuffle.
BROADCAST_PATTERNS = 100_000


def target_words(sizes: dict[str | None, int], weights=WEIGHTS, share: float = SHARE, most: float = MAX_USES) -> dict[str | None, float]:
    """Words per source: ``share`` of all words by weight, at most ``most`` times a source's own; what is over goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        for s in full:
            out[s] = float(most * sizes[s])
            left -= out[s]
        open_ -= full
    return out


def route_words(patterns: dict[str, tuple[list, int]], targets: dict, uses: int = MAX_USES) -> dict[str, int]:
    """Words each pattern gives, by successive cheapest paths; ``patterns`` maps a name to its sources and words.

    The n-th use of a word costs 2n - 1, so costs are convex in the number of uses.
    """
    arcs: list[list] = []  # to, room, cost; arc i ^ 1 is the way back
    out: dict[object, list[int]] = {}

    def arc(a, b, room: int, cost: int) -> None:
        for start, end, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(start, []).append(len(arcs))
            arcs.append([end, r, c])

    for name, (sources, words) in patterns.items():
        for n in range(1, uses + 1):
            arc("from", ("pattern", name), words, 2 * n - 1)
        for source in sources:
            arc(("pattern", name), ("source", source), uses * words, 0)
    for source, words in targets.items():
        arc(("source", source), "to", int(words), 0)
    while True:
        cost, via, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for i in out.get(node, []):
                end, room, price = arcs[i]
                if room > 0 and cost[node] + price < cost.get(end, float("inf")):
                    cost[end], via[end] = cost[node] + price, i
                    queue.append(end)
        if "to" not in via:
            break
        path, node = [], "to"
        while node != "from":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    return {name: sum(arcs[i][1] for i in out[("pattern", name)] if arcs[i][0] == "from") for name in patterns}


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        counts = np.diff(split_words(block.column("text")).first).astype(np.int64)
        yield pa.record_batch([block.column("doc_id"), block.column("sources"), pa.array(counts)], ["doc_id", "sources", "size"])


def mix_sources(docs: DataFrame, seed: int = 1, weights=WEIGHTS, share: float = SHARE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, sources): doc_id, size, source_size, target and taken, all in words.

    ``sources`` is an array of the sources a document belongs to.  source_size and
    target are sums over these.  ``taken`` is a whole multiple of size.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)
    path = new_run_dir(spark, "source-mix")
    rows = docs.select("doc_id", "text", F.array_sort(F.array_distinct("sources")).alias("sources"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(_sizes, f"doc_id {kind}, sources array<string>, size bigint").write.parquet(path)
    sized = spark.read.parquet(path).withColumn("pattern", F.to_json("sources"))

    found = sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")).collect()
    patterns = {r["pattern"]: (list(r["sources"] or []), r["words"]) for r in found}
    sizes: dict[str | None, int] = {}
    for sources, words in patterns.values():
        for s in sources:
            sizes[s] = sizes.get(s, 0) + words
    targets = target_words(sizes, weights, share)
    routed = route_words(patterns, targets)
    plan = spark.createDataFrame(
        [(p, sum(sizes[s] for s in sources), float(sum(targets[s] for s in sources)), routed[p] // max(words, 1), routed[p] % max(words, 1))
         for p, (sources, words) in patterns.items()], "pattern string, source_size long, target double, uses long, more long")

    def per_pattern(rows: DataFrame) -> DataFrame:
        """Spares the documents of a large source from meeting in one task."""
        return F.broadcast(rows) if len(patterns) <= BROADCAST_PATTERNS else rows

    # Documents used once more: in hash order, as long as their words fit into ``more``.  Sums per bucket show
    # in which bucket that ends, so only this bucket's documents need an order among themselves.
    place = F.xxhash64("doc_id", F.lit(seed))
    ranked = sized.join(per_pattern(plan), F.coalesce(sized["pattern"], F.lit("")) == F.coalesce(plan["pattern"], F.lit(""))).drop(plan["pattern"]).withColumn(
        "place", place).withColumn("bucket", F.pmod("place", F.lit(_BUCKETS)))
    sums = ranked.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"), F.first("more").alias("more"))
    before = F.sum("words").over(Window.partitionBy("pattern").orderBy("bucket")) - F.col("words")
    border = sums.withColumn("before", before).where("before <= more AND before + words > more").select(
        F.coalesce("pattern", F.lit("")).alias("name"), F.col("bucket").alias("last"), "before")
    ranked = ranked.join(per_pattern(border), F.coalesce("pattern", F.lit("")) == F.col("name"), "left")
    inside = ranked.where("bucket = last").withColumn(
        "up_to", F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("place", "doc_id")))
    others = ranked.where("last IS NULL OR bucket <> last").withColumn("up_to", F.when(F.col("bucket") < F.col("last"), F.lit(0)))
    chosen = inside.unionByName(others).withColumn("again", F.coalesce(F.col("up_to") <= F.col("more"), F.lit(False)))
    # One more document fills most of what is left.
    left = chosen.groupBy("name").agg((F.first("more") - F.sum(F.when(F.col("again"), F.col("size")).otherwise(0))).alias("left"))
    filler = chosen.where("NOT again").join(per_pattern(left), "name").where("size > 0 AND size <= left").groupBy("name").agg(
        F.max(F.struct("size", "place")).alias("filler")).select("name", F.col("filler.place").alias("filler"))
    chosen = chosen.join(per_pattern(filler), "name", "left")
    again = F.col("again") | F.coalesce(F.col("place") == F.col("filler"), F.lit(False))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("uses") + again.cast("long"))).alias("taken"))
