"""How far conversations share their first turns: a prefix trie over all of them.

Every distinct sequence of first turns is a node; conversations that start with it are its
members.  Turns become digests, and sorting conversations by them puts the members of a
node next to each other.  The sorted rows are cut into shards of like size wherever the
cuts fall, so a first turn that a third of all conversations share is spread over many
tasks.  A task writes the trie of its shard as balanced parentheses: the closing one ends a
subtree, counts of leaf pairs before both ends give its leaves, and running sums over nodes
its savings.

Nodes over a cut lie on the last path of one shard and the first path of the next.  How
many turns two neighbouring shards share is one number per cut; with these, each shard
counts only what no earlier shard has counted, and the parts of a node are added up.

Results for odd input: null roles and texts are empty; turns without a number come first,
and turns with equal numbers are ordered by role and text; a conversation without turns is
a member of the root only; without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.parentheses import Parentheses
from pricepanel.operators.joins import broadcast_if_small
from pricepanel.session import ensure_workers_import, persist_for_plan, shared_dir

DIGEST_BYTES = 16
_WORD = r"[^\x20\x09-\x0D]+"
_PART_SCHEMA = ("shard int, owner int, depth bigint, shared boolean, conv_id bigint, parent_owner int, parent_conv_id bigint, "
                "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>")
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def gather_turns(turns: DataFrame, *keep: str) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and text: its turns in order, as (role, text).

    ``keep`` names columns that have one value per conversation.
    """
    rows = turns.select("conv_id", *keep, F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    return rows.groupBy("conv_id", *keep).agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _shards(conversations: DataFrame) -> DataFrame:
    """Conversations as paths of digests, sorted, with the number of their shard; kept in the shared folder."""
    shared_dir(conversations.sparkSession)
    # The length of the role tells role and text apart.
    digests = F.transform("turns", lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    paths = conversations.select(
        "conv_id", F.unhex(F.array_join(digests, "")).alias("path"),
        F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(_WORD)).cast("long")).alias("words"))
    return (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .withColumn("shard", F.spark_partition_id()).checkpoint())


class Cut(NamedTuple):
    """The start of a shard."""
    shard: int
    before: int  # turns that the shard's first path shares with the last path before it; -1 for the first shard
    within: int  # turns that all paths of the shard share


def _shared_turns(one: str, other: str) -> Column:
    both = (F.least(F.length(one), F.length(other)) / DIGEST_BYTES).cast("int")

    def turn(path: str, i: Column) -> Column:
        return F.substring(F.col(path), i * DIGEST_BYTES + 1, F.lit(DIGEST_BYTES))

    differ = F.array_position(F.transform(F.sequence(F.lit(0), both - 1), lambda i: turn(one, i) == turn(other, i)), False)
    return F.when(both == 0, 0).when(differ == 0, both).otherwise(differ - 1).cast("int")


def _cuts(shards: DataFrame) -> list[Cut]:
    """The starts of all shards that have rows: three numbers for each."""
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    rows = ends.withColumn("earlier", F.lag("last").over(Window.orderBy("shard")))
    before = F.when(F.col("earlier").isNull(), -1).otherwise(_shared_turns("first", "earlier"))
    return [Cut(*row) for row in rows.select("shard", before, _shared_turns("first", "last")).orderBy("shard").collect()]


def _common_turns(digests: np.ndarray, first: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """For every path, how many first turns it shares with the path before it; -1 for the first path."""
    both = np.minimum(depth, np.append(0, depth[:-1]))
    path = np.repeat(np.arange(len(depth)), both)
    turn = np.arange(len(path)) - np.repeat(np.cumsum(both) - both, both)
    differ = np.flatnonzero(np.any(digests[first[path] + turn] != digests[first[path - 1] + turn], axis=1))[::-1]
    common = both.copy()
    common[path[differ]] = turn[differ]  # the first difference of a path is written last
    common[:1] = -1
    return common


def _owners(cuts: list[Cut], place: int) -> list[int]:
    """By depth, the first shard that has the node which the shard at ``place`` shares with the one before it."""
    found, at = [], place - 1
    for depth in range(cuts[place].before, -1, -1):
        while min(cuts[at].before, cuts[at].within) >= depth:
            at -= 1
        found.append(cuts[at].shard)
    return found[::-1]


def shard_nodes(table: pa.Table, cuts: list[Cut]) -> pa.RecordBatch:
    """The nodes of one shard, with what they add to their totals (see ``_PART_SCHEMA``)."""
    table = table.combine_chunks()
    paths = table["path"].cast(pa.large_binary()).combine_chunks()
    ids, words = table["conv_id"].to_numpy(), table["words"].combine_chunks().flatten().to_numpy()
    depth = np.diff(np.frombuffer(paths.buffers()[1], np.int64)[paths.offset:paths.offset + len(paths) + 1]) // DIGEST_BYTES
    first = np.cumsum(depth) - depth
    raw = b"".join(paths.to_pylist())
    digests = np.frombuffer(raw, np.uint64).reshape(-1, DIGEST_BYTES // 8)
    shard = table["shard"][0].as_py()
    place = [cut.shard for cut in cuts].index(shard)
    shared_before = cuts[place].before
    shared_after = cuts[place + 1].before if place + 1 < len(cuts) else -1

    # Between two paths, nodes close down to their common turns, and the rest of the second opens.
    common = _common_turns(digests, first, depth)
    opened = depth - common
    closed = np.append(0, depth[:-1] - common[1:])
    steps = np.append(np.stack([closed, opened], axis=1).ravel(), depth[-1] + 1)
    tree = Parentheses(np.repeat(np.arange(len(steps)) % 2 == 1, steps))
    opens = np.flatnonzero(tree.opens)
    n = len(opens)
    node = np.arange(n)
    end = np.cumsum(tree.opens)[tree.find_close(opens)]  # the first node behind the subtree
    level = np.arange(n) - np.repeat(np.cumsum(opened) - opened, opened) + np.repeat(common, opened) + 1
    turn = np.repeat(first, opened) + level - 1
    weight = np.where(level > 0, np.append(words, 0)[turn], 0)

    by_level = np.argsort(level, kind="stable")
    parent = by_level[np.maximum(np.searchsorted(level[by_level] * n + by_level, (level - 1) * n + node) - 1, 0)]
    counted_before = node <= shared_before  # the first path opens the first nodes
    goes_on = (end == n) & (level <= shared_after)
    leaf = ~tree.opens[opens + 1] & ~goes_on
    ends_at = np.cumsum(opened) - 1
    ends = np.searchsorted(ends_at, np.arange(n + 1))

    def in_subtree(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[end] - sums[node]

    n_convs = in_subtree(np.diff(ends))
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, ends_at, ids)
    levels = np.searchsorted(level[by_level], np.arange(level.max() + 2))
    for low, high in zip(levels[-2:0:-1].tolist(), levels[:1:-1].tolist()):  # from the deepest level up
        np.minimum.at(smallest, parent[by_level[low:high]], smallest[by_level[low:high]])

    owners = np.full(n, shard)
    owners[:shared_before + 1] = _owners(cuts, place)
    shared = counted_before | goes_on
    has_parent = level > 0
    parent_shared = shared[parent] & has_parent
    columns = {
        "shard": pa.array(np.full(n, shard), pa.int32()), "owner": pa.array(owners, pa.int32()), "depth": pa.array(level, pa.int64()),
        "shared": pa.array(shared), "conv_id": pa.array(smallest, pa.int64()),
        "parent_owner": pa.array(owners[parent], pa.int32(), mask=~parent_shared),
        "parent_conv_id": pa.array(smallest[parent], pa.int64(), mask=parent_shared | ~has_parent),
        "n_convs": pa.array(n_convs), "n_children": pa.array(np.bincount(parent[has_parent & ~counted_before], minlength=n)),
        "n_leaves": pa.array(in_subtree(leaf)), "saved_tokens": pa.array(in_subtree(n_convs * weight - np.where(counted_before, 0, weight))),
        "ends": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int64())),
    }
    return pa.record_batch(columns)


def node_parts(conversations: DataFrame) -> DataFrame:
    """The trie in parts: a row per node and shard, with the ids of conversations that end there.

    ``conversations`` has conv_id (an integer, no value twice) and turns, an array of (role, text)
    without nulls.  Only nodes with ``shared`` have several parts; these have owner and depth in common.
    """
    ensure_workers_import(conversations.sparkSession)
    shards = _shards(conversations)
    cuts = _cuts(shards)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            nodes = shard_nodes(pa.Table.from_batches(rows), cuts)
            yield from (nodes.slice(at, 100_000) for at in range(0, nodes.num_rows, 100_000))

    return persist_for_plan(shards.mapInArrow(build, _PART_SCHEMA))


def _with_parents(parts: DataFrame, spines: DataFrame) -> DataFrame:
    """Fill in parent_conv_id where the parent lies in several shards."""
    known = spines.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("found"))
    return parts.join(known, ["parent_owner", "depth"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found")).drop("found")


def _digest_ends(parts: DataFrame) -> DataFrame:
    """SHA-256 over the ids that end at each node with parts in several shards, read part by part."""
    ensure_workers_import(parts.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, found = None, None, []
        for batch in batches:
            for owner, depth, text in zip(*(batch.column(c).to_pylist() for c in ("owner", "depth", "text"))):
                if (owner, depth) == key:
                    state.update(b",")
                else:
                    found += [(*key, state.hexdigest())] if key else []
                    key, state = (owner, depth), hashlib.sha256()
                state.update(text.encode())
        found += [(*key, state.hexdigest())] if key else []
        owner, depth, ends = zip(*found) if found else ((), (), ())
        yield pa.record_batch({"owner": pa.array(owner, pa.int32()), "depth": pa.array(depth, pa.int64()), "ends_sha256": pa.array(ends, pa.string())})

    texts = parts.where(F.size("ends") > 0).select("owner", "depth", "shard", F.array_join(F.col("ends").cast("array<string>"), ",").alias("text"))
    return texts.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "shard").mapInArrow(digest, "owner int, depth bigint, ends_sha256 string")


def nodes(parts: DataFrame) -> DataFrame:
    """One row per node from its parts.

    Columns: conv_id (the smallest member; with depth, the key of a node), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words that need not be
    processed again if the subtree's turns are processed once each) and ends_sha256, a
    digest of the ids of conversations that end at the node.
    """
    over_cuts = parts.where("shared")
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = broadcast_if_small(over_cuts.groupBy("owner", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_owner").alias("parent_owner"), F.lit(None).cast("long").alias("parent_conv_id"), *totals))
    whole = parts.where(~F.col("shared")).withColumn("ends_sha256", F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256))
    merged = spines.join(_digest_ends(over_cuts), ["owner", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    columns = [*NODE_COLUMNS, "parent_owner", "ends_sha256"]
    return _with_parents(whole.select(*columns).unionByName(merged.select(*columns)), spines).select(*NODE_COLUMNS, "ends_sha256")
