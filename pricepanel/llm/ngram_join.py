"""Similarity join of texts on their sets of word n-grams, exact at the threshold.

Two texts link when their sets of five-word shingles have a Jaccard similarity of 0.75
or more.  The search has three parts:

* Equal sets become one class, of which the smallest doc_id stands for all.
* Classes that could link meet in *cells*.  `BANDS` keys of `ROWS` min-hashes each
  bring two sets at the threshold together with all but 1 in 10^9 certainty, whatever
  their size; sets that are unlike rarely share a key.
* In a cell, shingles are hashed into groups and each set's group counts are a point
  in an R-tree.  The sum over groups of the smaller count bounds the overlap from
  above, for points and for whole nodes, so most pairs are never looked at.  The
  surviving pairs are verified on the full sets.  First, sets that stand side by side in
  the order of a min-hash are compared, for several of them; this connects nearly all
  near copies.  The tree is searched only for sets outside the largest component, so
  thousands of near copies cost in proportion to their number.

Cells are filled twice: first around the smallest member of each key, then, for the
keys whose members are still in different components, with all of these members.  Cells
above a size are split into blocks that each hold a part of the members against all
that they must meet, so no member pair is lost and no task holds a whole large group.

Results for odd input: a null, empty or blank text has an empty set and links with
nothing; rows with the same doc_id count as one document with several texts; rows
without doc_id are returned with null component_id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.components import connected_components
from pricepanel.llm.words import blocks, mix, shingle_hashes, split_words, word_hashes
from pricepanel.session import ensure_workers_import, new_run_dir

BANDS, ROWS = 40, 3
# Shingles that a block of a cell holds at most, beside one document.
CELL_SHINGLES = 2_000_000
_FAN = 16
_ORDERS = 12  # min-hash orders in which neighbours are compared before the tree is searched
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_TIMES = (_SEEDS[:BANDS * ROWS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_PLUS = (_SEEDS[BANDS * ROWS:] >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sets of shingle hashes, each sorted, in one array, and the offsets of each text's set."""
    words = split_words(texts)
    hashes, offsets = shingle_hashes(word_hashes(words, lower=True), words.first, size)
    fresh = np.ones(len(hashes), bool)
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start > 1:
            hashes[start:end].sort()
            fresh[start + 1:end] = hashes[start + 1:end] != hashes[start:end - 1]
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]


def band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The keys of each set, one row per set; all sets have an element."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for i in range(BANDS * ROWS):
        low = np.minimum.reduceat((short ^ _PLUS[i]) * _TIMES[i], starts)
        keys[:, i // ROWS] = mix(keys[:, i // ROWS] * np.uint64(0x9E3779B97F4A7C15) + low + np.uint64(i + 1))
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes, offsets = shingle_sets(block.column("text"))
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        total, other = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
        keys = np.zeros((0, BANDS), np.int64)
        if len(full):
            total[full] = np.add.reduceat(hashes, offsets[full])
            other[full] = np.bitwise_xor.reduceat(mix(hashes), offsets[full])
            keys = band_keys(hashes, offsets[full])
        yield pa.record_batch({
            "doc_id": block.column("doc_id"), "n_shingles": sizes.astype(np.int64), "sum": total.view(np.int64), "other": other.view(np.int64),
            "keys": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]), pa.int32()), keys.ravel())})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes, offsets = shingle_sets(block.column("text"))
        yield pa.record_batch({"doc_id": block.column("doc_id"),
                               "shingles": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hashes.view(np.int64))})


class CountTree:
    """An R-tree over the group counts of sets.

    A node keeps the largest count of each group and the smallest set size below it.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.levels = [(counts, sizes)]
        while len(sizes) > _FAN:
            starts = np.arange(0, len(sizes), _FAN)
            counts, sizes = np.maximum.reduceat(counts, starts), np.minimum.reduceat(sizes, starts)
            self.levels.append((counts, sizes))

    def search(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the sets whose overlap with the given one could reach the threshold."""
        nodes = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            nodes = nodes[nodes < len(least)]
            bound = np.minimum(most[nodes], counts).sum(axis=1)
            nodes = nodes[7 * bound >= 3 * (size + least[nodes])]  # similarity 3/4: overlap of 3/7 of both sizes
            if depth:
                nodes = (nodes[:, None] * _FAN + np.arange(_FAN)).ravel()
        return nodes


def link_sets(ids: list[int], components: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets of a cell that reach one another, without those inside a given component."""
    sizes, above, links = np.array([len(s) for s in sets]), {}, []

    def root(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    def compare(i: int, j: int) -> None:
        one, two = root(components[i]), root(components[j])
        if one != two and 4 * min(sizes[i], sizes[j]) >= 3 * max(sizes[i], sizes[j]):
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= 75 * (sizes[i] + sizes[j] - both):
                above[max(one, two)] = min(one, two)
                links.append((ids[i], ids[j]))

    values, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    for seed in _SEEDS[:_ORDERS]:
        order = np.lexsort((sizes, np.minimum.reduceat((values.view(np.uint64) ^ seed) * (seed | np.uint64(1)), starts)))
        for i, j in zip(order[1:].tolist(), order[:-1].tolist()):
            compare(i, j)

    roots = [root(c) for c in components]
    largest, members = Counter(roots).most_common(1)[0]
    if members == len(ids):
        return links
    order = np.lexsort((sizes, np.minimum.reduceat(values, starts)))  # like sets often share their smallest element
    groups = np.int64(min(1024, max(16, 1 << int(sizes.max() // 4).bit_length())))
    counts = np.stack([np.bincount(sets[i] & (groups - 1), minlength=groups).astype(np.int32) for i in order])
    tree = CountTree(counts, sizes[order])
    for place, i in enumerate(order.tolist()):
        if roots[i] != largest:
            for j in order[tree.search(counts[place], int(sizes[i]))].tolist():
                compare(i, j)
    return links


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by cell; a cell can go on in the next batch."""
    cell, ids, components, sets = None, [], [], []

    def done() -> pa.RecordBatch:
        links = link_sets(ids, components, sets) if len(ids) > 1 else []
        return pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    for batch in batches:
        lists = batch.column("shingles")
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        for i, (name, one, component) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("cell", "doc_id", "component")))):
            if name != cell:
                if len(ids) > 1:
                    yield done()
                cell, ids, components, sets = name, [], [], []
            ids.append(one)
            components.append(component)
            sets.append(values[offsets[i]:offsets[i + 1]].copy())
    yield done()


def _search(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Verified links among the members of each cell; ``cells`` has cell, doc_id and component."""
    members = cells.join(sets, "doc_id").select("cell", "doc_id", "component", "shingles")
    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells, "a bigint, b bigint")


def _blocks(total):
    return F.ceil(total / CELL_SHINGLES).cast("int")


def link_components(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Signatures and the sets of texts with possible partners are written to the shared folder.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)
    work = new_run_dir(spark, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    signed = stored(docs.mapInArrow(_signatures, "doc_id bigint, n_shingles bigint, sum bigint, other bigint, keys array<bigint>"), "signatures")
    same = ["n_shingles", "sum", "other"]
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("doc_id"))
    keyed = classes.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("final")).where("first < final")
    keyed = stored(keyed.join(shared.select("key", "first"), "key"), "keys")
    possible = keyed.select("doc_id").distinct()
    sets = stored(docs.join(possible, "doc_id").mapInArrow(_sets, "doc_id bigint, shingles array<bigint>"), "sets")

    around = keyed.select("first", "doc_id", "n_shingles").distinct()
    sizes = around.groupBy("first").agg(_blocks(F.sum("n_shingles")).alias("parts"))
    around = around.join(sizes, "first")
    part = F.when(F.col("doc_id") == F.col("first"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), "parts").cast("int")))
    cells = around.select("first", F.explode(part).alias("part"), "doc_id").select(
        F.concat_ws(".", "first", "part").alias("cell"), "doc_id", F.col("doc_id").alias("component"))
    links = stored(_search(cells, sets), "links")
    found = connected_components(links)

    # Keys whose members are still apart: all members meet, in blocks.
    joined = keyed.join(found, keyed["doc_id"] == found["node"], "left").select(
        "key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    apart = joined.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("main"),
                                      _blocks(F.sum("n_shingles")).alias("columns")).where("low < high")
    left = joined.join(apart, "key").withColumn("rest", F.col("component") != F.col("main"))
    rows = left.where("rest").groupBy("key").agg(_blocks(F.sum("n_shingles")).alias("rows"))
    left = left.join(rows, "key")
    row, column = F.pmod(F.xxhash64("doc_id"), "rows").cast("int"), F.pmod(F.xxhash64("doc_id"), "columns").cast("int")
    in_column = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.concat_ws(".", "key", r, column))
    in_row = F.when(F.col("rest"), F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.concat_ws(".", "key", row, c)))
    cells = left.select(F.explode(F.array_union(in_column, F.coalesce(in_row, F.array().cast("array<string>")))).alias("cell"), "doc_id", "component")
    # Members that meet in many keys need to do so once.
    alike = cells.groupBy("cell").agg(F.sum(F.xxhash64("doc_id") % 1_000_000_007).alias("members"),
                                      F.bit_xor(F.xxhash64("doc_id")).alias("others"), F.count("*").alias("n"))
    once = alike.groupBy("members", "others", "n").agg(F.min("cell").alias("cell")).select("cell")
    more = stored(_search(cells.join(once, "cell"), sets), "more-links")
    # What is known to be connected goes in as links to its smallest member, which settles in few rounds.
    found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    first = classes.select(*same, F.col("doc_id").alias("node")).join(found, "node", "left").select(
        *same, F.coalesce("component", "node").alias("class_component"))
    return signed.join(first, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id")).alias("component_id"))
