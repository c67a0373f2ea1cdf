"""Passages of 50 words or more that repeat, exactly or nearly, in other documents.

An accepted passage has edits in at most a seventh of its five-word shingles, so some 20
words in a row are unedited.  Of every 20 words in a row, the run of 12 words with the
smallest hash is a *seed*.  Two documents that share a passage therefore share a seed.

Each document is compared with the first document of each of its seeds, on full texts.
Where a shared seed lies in no common passage, all later documents with this seed meet:
the texts around the seed show which of them share a passage, and these are compared
too.  So a passage is found whatever other variants of it come before.  A repeated passage is reported for every document but the one with the
smallest doc_id.

Results for odd input: null texts and texts below 50 words hold no passages; repetition
inside one document does not count; rows with the same doc_id count as one document
with several texts; rows without doc_id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.decontaminate import best_match
from pricepanel.llm.selection import rows_with_ids
from pricepanel.llm.words import blocks, mix, shingle_hashes, split_words, word_hashes
from pricepanel.session import ensure_workers_import, new_run_dir, shuffle_partitions

WORDS, SHINGLE = 50, 5
WIDTH = WORDS - SHINGLE + 1  # shingles in the shortest passage
# Words in a row that any accepted passage has unedited, and words of a seed among them.  The least is reached by
# 60 words with two words left out: 8 of 56 shingles differ, and 20 words stand on either side of each gap.
UNEDITED, SEED = 20, 12
# An edited word changes five shingles; two neighbours change six.
GAP = 6
# Documents compared with the same first document in one task.
FOLLOWERS = 2_000
# Shingles on either side of a seed that decide whether two documents share a passage there.
AROUND = 2 * WIDTH
# Texts around one seed that meet in one task; more are dealt to blocks that meet in pairs.
MEMBERS = 10_000


def longer_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` neighbouring values, in order."""
    size = 1
    while size < width:
        step = min(size, width - size)
        hashes = mix(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        size += step
    return hashes


def seeds(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' seeds in order: key, number of the text, and first shingle; one of equal neighbours."""
    length = UNEDITED - SHINGLE + 1
    places = np.arange(max(0, len(hashes) - length + 1))
    owner = np.searchsorted(offsets, places, "right") - 1
    inside = (places + length <= offsets[owner + 1]) & (np.diff(offsets)[owner] >= WIDTH)
    places, owner = places[inside], owner[inside]
    runs, first = longer_runs(hashes, SEED - SHINGLE + 1), places.copy()
    for step in range(1, UNEDITED - SEED + 1):
        first = np.where(runs[places + step] < runs[first], places + step, first)
    keys = runs[first]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], owner[new], first[new]


def merged(firsts: np.ndarray, lasts: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping stretches as one; ``firsts`` ascend."""
    if not len(firsts):
        return []
    ends = np.maximum.accumulate(lasts)
    new = np.flatnonzero(firsts[1:] > ends[:-1]) + 1
    return list(zip(firsts[np.concatenate([[0], new])].tolist(), ends[np.concatenate([new - 1, [-1]])].tolist()))


def ordered_parts(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Parts of a repetitive stretch that ``other`` holds in the same order: all of it, also with edits, or its verbatim parts."""
    same = np.flatnonzero(np.isin(longer_runs(own, WIDTH), longer_runs(other, WIDTH)))
    parts, whole = merged(same, same + WIDTH - 1), [(0, len(own) - 1)]
    return whole if parts == whole or 7 * best_match(own.tolist(), other.tolist())[0] <= len(own) else parts


def like_stretches(hit: np.ndarray) -> list[tuple[int, int]]:
    """Stretches, as (first, last), in which the shingles at the places ``hit`` make a similarity of 3/4 or more."""
    found: list[tuple[int, int]] = []
    for part in np.split(hit, np.flatnonzero(np.diff(hit) > GAP + 1) + 1):
        if not len(part) or part[-1] - part[0] + 1 < WIDTH:
            continue
        # hits / (both stretches - hits) >= 3/4, both of the same length: 7 hits >= 6 lengths.  From each hit, the last one up to which this holds.
        at = np.arange(len(part))
        best = np.maximum.accumulate((7 * (at + 1) - 6 * (part + 1))[::-1])[::-1]
        last = part[np.searchsorted(-best, 6 * part - 7 * at, "right") - 1]
        long = last - part + 1 >= WIDTH
        found += merged(part[long], last[long])
    return found


def common_passages(own: np.ndarray, other: np.ndarray, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Stretches of ``own`` shingles, as (first, last), that ``other`` holds with a similarity of 3/4 or more.

    ``known`` are the distinct shingles of ``other``, sorted.
    """
    known = np.unique(other) if known is None else known
    if len(own) < WIDTH or not len(known):
        return []
    hit = np.flatnonzero(known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own)
    found: list[tuple[int, int]] = []
    for a, b in like_stretches(hit):
        hits = own[hit[(hit >= a) & (hit <= b)]]
        # Shingles that come again and again can be a phrase that the other text holds once.
        if 7 * len(np.unique(hits)) >= 6 * len(hits):
            found.append((a, b))
        else:
            found.extend((a + c, a + d) for c, d in ordered_parts(own[a:b + 1], other))
    return found


def _text_seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles and their offsets, then keys and first shingles of seeds and their offsets."""
    words = split_words(texts)
    hashes, offsets = shingle_hashes(word_hashes(words, lower=True), words.first, SHINGLE)
    keys, owner, first = seeds(hashes, offsets)
    return hashes, offsets, keys, first, np.searchsorted(owner, np.arange(len(texts) + 1))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        _, _, keys, _, at = _text_seeds(block.column("text"))
        yield pa.record_batch({"key": keys.view(np.int64), "doc_id": block.column("doc_id").take(pa.array(np.repeat(np.arange(block.num_rows), np.diff(at))))})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by cell, the first document of a cell before those compared with it.

    ``open`` lists the seeds that both have, but in no common passage.
    """
    cell, first_id, other, known, known_seeds = None, None, np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for block in blocks(batches):
        words = split_words(block.column("text"))
        hashes, offsets, keys, places, at = _text_seeds(block.column("text"))
        chars = np.concatenate([[0], np.cumsum((words.raw & 0xC0) != 0x80)])
        rows, unsettled = [], []
        for i, (name, one, follows) in enumerate(zip(*(block.column(c).to_pylist() for c in ("cell", "doc_id", "follows")))):
            own, own_seeds = hashes[offsets[i]:offsets[i + 1]], keys[at[i]:at[i + 1]]
            if not follows:
                # several texts of the first document count as one
                other, known_seeds = (np.concatenate([other, own]), np.concatenate([known_seeds, own_seeds])) if name == cell else (own, own_seeds)
                cell, first_id, known = name, one, np.unique(other)
                continue
            spans, begin = common_passages(own, other, known), chars[words.offsets[i]]
            left = np.isin(own_seeds, known_seeds)
            place = places[at[i]:at[i + 1]] - offsets[i]
            for a, b in spans:
                start, end = words.first[i] + a, words.first[i] + b + SHINGLE - 1
                rows.append((one, first_id, chars[words.starts[start]] - begin, chars[words.ends[end]] - begin, end - start + 1))
                left &= (place < a) | (place + SEED - SHINGLE > b)
            if left.any():
                rows.append((one, first_id, 0, 0, 0))
            unsettled += [[]] * (len(rows) - len(unsettled))
            if left.any():
                unsettled[-1] = np.unique(own_seeds[left]).view(np.int64)
        table = np.array(rows, np.int64).reshape(-1, 5)
        yield pa.record_batch([*(pa.array(table[:, c]) for c in range(5)), pa.array(unsettled, pa.list_(pa.int64()))],
                              ["doc_id", "other_id", "start", "end", "n_words", "open"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles around each wanted seed of a text."""
    for block in blocks(batches):
        hashes, offsets, keys, places, at = _text_seeds(block.column("text"))
        rows = []
        for i, (one, wanted) in enumerate(zip(block.column("doc_id").to_pylist(), block.column("wanted").to_pylist())):
            seen = set()  # a line that a text repeats has the same surroundings again and again
            for n in at[i] + np.flatnonzero(np.isin(keys[at[i]:at[i + 1]].view(np.int64), wanted)):
                around = hashes[max(offsets[i], places[n] - AROUND):min(offsets[i + 1], places[n] + SEED - SHINGLE + 1 + AROUND)]
                key = int(keys[n:n + 1].view(np.int64)[0])
                if (key, around.tobytes()) not in seen:
                    seen.add((key, around.tobytes()))
                    rows.append((key, one, (around >> np.uint64(32)).astype(np.uint32).view(np.int32)))
        key, doc, around = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([pa.array(key, pa.int64()), pa.array(doc, pa.int64()), pa.array(around, pa.list_(pa.int32()))], ["key", "doc_id", "around"])


def verbatim_partners(values: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text, the first one that has a shortest passage in common with it word for word (itself if none does).

    ``values`` are the shingles of all texts in a row, ``owner`` the number of each one's text.
    """
    first = np.arange(n_texts)
    if len(values) >= WIDTH:
        runs, whole = longer_runs(values, WIDTH), owner[:len(owner) - WIDTH + 1] == owner[WIDTH - 1:]
        holder = owner[:len(runs)][whole]
        _, at, run = np.unique(runs[whole], return_index=True, return_inverse=True)
        np.minimum.at(first, holder, holder[at][run])
    return first


def may_be_like(hits: np.ndarray) -> np.ndarray:
    """Rows of ``hits`` (shingles found, -1 behind the end) with a stretch that `like_stretches` could accept."""
    gain = np.where(hits < 0, -7 * hits.shape[1], 7 * hits.astype(np.int32) - 6)
    before = np.zeros((len(hits), hits.shape[1] + 1), np.int32)
    np.cumsum(gain, axis=1, out=before[:, 1:])
    best = np.maximum.accumulate(before[:, ::-1], axis=1)[:, ::-1]
    return (best[:, WIDTH:] >= before[:, :-WIDTH]).any(axis=1)


def partners(ids: list[int], texts: list[np.ndarray]) -> list[tuple[int, int]]:
    """For each text that shares a passage with one of a smaller id, both ids; ``ids`` ascend."""
    sizes = np.array([len(t) for t in texts])
    at, owner = np.concatenate([[0], np.cumsum(sizes)]), np.repeat(np.arange(len(ids)), sizes)
    values = np.concatenate(texts)
    verbatim = verbatim_partners(values, owner, len(ids)).tolist()
    found = [(ids[i], ids[j]) for i, j in enumerate(verbatim) if ids[j] < ids[i]]
    _, number = np.unique(values, return_inverse=True)
    held, times = np.unique(number * len(ids) + owner, return_counts=True)
    shingle, holders = np.divmod(held, len(ids))  # each text once per shingle
    starts = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    earliest = holders[starts[:-1]][number]
    # Texts that are too unlike all earlier ones together need no closer look.
    together = np.full((len(ids), max(WIDTH, sizes.max())), -1, np.int8)
    together[owner, np.arange(len(owner)) - at[owner]] = earliest < owner
    left = np.array([ids[j] >= ids[i] for i, j in enumerate(verbatim)]) & may_be_like(together)
    least = 6 * (6 * WIDTH // 7) // 7  # different shingles in the shortest passage that `common_passages` accepts
    for i in np.flatnonzero(left).tolist():
        before = earliest[at[i]:at[i + 1]]
        likely = int(np.bincount(before[before < i]).argmax())
        if ids[likely] < ids[i] and common_passages(texts[i], texts[likely]):
            found.append((ids[i], ids[likely]))
            continue
        # What every earlier text has in common with this one; a line counts as often as both repeat it.
        own, place, own_times = np.unique(number[at[i]:at[i + 1]], return_inverse=True, return_counts=True)
        size = starts[own + 1] - starts[own]
        which = np.repeat(np.arange(len(own)), size)
        entry = np.arange(len(which)) + np.repeat(starts[own] - np.cumsum(size) + size, size)
        common = np.bincount(holders[entry], np.minimum(own_times[which], times[entry]), len(ids))[:i]
        enough = np.flatnonzero(common >= least)
        if not len(enough):
            continue
        row = np.full(len(ids), -1)
        row[enough] = np.arange(len(enough))
        wanted = row[holders[entry]] >= 0
        has_own = np.zeros((len(enough), len(own)), np.int8)
        has_own[row[holders[entry[wanted]]], which[wanted]] = 1
        has = np.full((len(enough), max(WIDTH, len(place))), -1, np.int8)
        has[:, :len(place)] = has_own[:, place]
        for j in enough[may_be_like(has)].tolist():
            if ids[j] < ids[i] and common_passages(texts[i], texts[j]):
                found.append((ids[i], ids[j]))
                break
    return found


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by cell and doc_id; a cell can go on in the next batch."""
    cell, ids, texts = None, [], []

    def done() -> pa.RecordBatch:
        table = np.array(partners(ids, texts) if len(ids) > 1 else [], np.int64).reshape(-1, 2)
        return pa.record_batch({"doc_id": pa.array(table[:, 0]), "first": pa.array(table[:, 1])})

    for batch in batches:
        lists = batch.column("around")
        values, offsets = lists.values.to_numpy().view(np.uint32).astype(np.uint64), lists.offsets.to_numpy()
        for i, (name, one) in enumerate(zip(batch.column("cell").to_pylist(), batch.column("doc_id").to_pylist())):
            if name != cell:
                if len(ids) > 1:
                    yield done()
                cell, ids, texts = name, [], []
            ids.append(one)
            texts.append(values[offsets[i]:offsets[i + 1]])
    yield done()


def find_passages(docs: DataFrame) -> DataFrame:
    """Repeated passages: doc_id, other_id (a smaller doc_id that has it too), start and end in code points, n_words.

    Passages found with several other documents can overlap.  Pairs and results are
    written to the shared folder.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)
    work = new_run_dir(spark, "passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def compare(docs: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
        """Common passages of each pair (doc_id, first) on full texts."""
        parts = pairs.groupBy("first").agg(F.ceil(F.count("*") / FOLLOWERS).cast("int").alias("parts"))
        followers = pairs.join(parts, "first").select(
            F.concat_ws(".", "first", F.pmod(F.xxhash64("doc_id"), "parts")).alias("cell"), "doc_id", F.lit(True).alias("follows"))
        firsts = parts.select(F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("first").alias("doc_id")).select(
            F.concat_ws(".", "doc_id", "part").alias("cell"), "doc_id", F.lit(False).alias("follows"))
        cells = followers.unionByName(firsts).join(docs, "doc_id").select("cell", "follows", "doc_id", "text")
        return stored(cells.repartition("cell").sortWithinPartitions("cell", "follows").mapInArrow(
            _compare, "doc_id bigint, other_id bigint, start bigint, end bigint, n_words bigint, open array<bigint>"), name)

    signed = stored(docs.mapInArrow(_sign, "key bigint, doc_id bigint"), "signed")  # read twice
    shared = signed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("final")).where("first < final")
    keyed = stored(signed.join(shared.select("key", "first"), "key"), "seeds")
    pairs = stored(keyed.where("doc_id > first").select("doc_id", "first").distinct(), "pairs")
    # Only texts with a possible partner are shuffled.
    texts = stored(rows_with_ids(docs, keyed), "texts")
    found = compare(texts, pairs, "compared")

    # Seeds outside the passages shared with their first document: the later documents meet.
    unsettled = found.select(F.explode("open").alias("key")).distinct()
    later = keyed.where("doc_id > first").join(unsettled, "key").select("key", "doc_id").distinct()
    several = later.groupBy("key").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1").select("key", "parts")
    wanted = later.join(several, "key").groupBy("doc_id").agg(F.collect_set("key").alias("wanted"))
    around = texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_surroundings, "key bigint, doc_id bigint, around array<int>")
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.concat_ws(".", "key", F.least(p, part), F.greatest(p, part)))
    cells = around.join(several, "key").select(F.explode(meetings).alias("cell"), "doc_id", "around")
    more = stored(cells.repartition(shuffle_partitions(spark), "cell").sortWithinPartitions("cell", "doc_id").mapInArrow(_meet, "doc_id bigint, first bigint").distinct(), "more-pairs")
    more = compare(texts, more.join(pairs, ["doc_id", "first"], "left_anti"), "more-compared")
    return found.unionByName(more).where("n_words > 0").drop("open").distinct()


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage cut from its text; documents without any stay as they are."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    cut = F.expr("""concat(
        aggregate(_spans, named_struct('text', '', 'at', 0L),
            (done, s) -> named_struct(
                'text', concat(done.text, substr(text, cast(done.at + 1 as int), cast(greatest(s.start - done.at, 0) as int))),
                'at', greatest(done.at, s.end)),
            done -> concat(done.text, substr(text, cast(done.at + 1 as int)))))""")
    columns = [F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return docs.join(spans, "doc_id", "left").select(*columns)
