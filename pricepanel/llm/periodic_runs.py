"""Stretches of text that repeat with a fixed period, such as a stuck phrase or a looped page.

A run with period q is a stretch of words in which words q apart are equal, as long as it
can be.  Two copies of it, shifted by q, overlap in max(shortest run - q, q) words at
least, so the same k words start at both ends of a shift for some k known from q.  Periods
are searched by size, each size with word groups of that length:

1. seed: index all groups of k words of a text and pair equal ones whose distance is a
   possible period.  Equal groups that overlap by half or more form a row; only the first
   of a row can start a run, so a text of one repeated word gives few pairs;
2. extend: for each distance, compare the text with itself to the right of the first
   pair, note the furthest word covered, and go on with the first pair behind it.

Time grows with the number of words times its logarithm, whatever the text repeats.

Results for odd input: null, empty and blank texts have no runs and an empty collapsed
text; repeated rows are searched each; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.words import Words, blocks, mix, split_words, word_hashes
from pricepanel.session import ensure_workers_import

SHORTEST_RUN = 12
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _PRIME + right)


def _pairs(groups: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of equal word groups with a distance from ``low`` to ``high`` (see step 1).

    ``groups`` are the hashes of the ``size`` words behind each of ``starts``.
    """
    order = np.lexsort((starts, groups))
    groups, starts = groups[order], starts[order]
    new_group = np.ones(len(starts), bool)
    new_group[1:] = groups[1:] != groups[:-1]
    if high <= size:  # a group holds a whole period, so the next equal one is a period away
        distance = np.diff(starts)
        fits = ~new_group[1:] & (distance <= high)
        return starts[:-1][fits], distance[fits]
    new_row = new_group.copy()
    new_row[1:] |= 2 * np.diff(starts) > size
    row = np.cumsum(new_row) - 1
    first = np.append(np.flatnonzero(new_row), len(starts))  # of each row, in the order above
    group = np.cumsum(new_group) - 1
    group_of_row = np.append(group[first[:-1]], -1)
    found = []
    here = np.arange(len(starts))
    for step in range(1, 2 * high // size + 1):  # rows further away are beyond the largest distance
        for one, other, of in ((here, row + step, 1), (here, row - step, -1)):
            inside = (other >= 0) & (other < len(first) - 1)
            one, other = one[inside], other[inside]
            same = group_of_row[other] == group[one]
            one, other = starts[one[same]], starts[first[other[same]]]
            left, distance = (one, other - one) if of > 0 else (other, one - other)
            fits = (distance >= low) & (distance <= high)
            found.append(np.stack([left[fits], distance[fits]]))
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return pairs[0], pairs[1]


def _segments(values: np.ndarray) -> list[tuple[int, int]]:
    """First place and end of each row of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return list(zip(cuts, cuts[1:])) if len(values) else []


def _matching_words(words: np.ndarray, at: int, period: int, end: int) -> int:
    """How many words from ``at`` on equal those ``period`` further, before ``end``."""
    matched, step = 0, 64
    while True:
        other = words[at + matched + period:min(at + matched + period + step, end)]
        differ = np.flatnonzero(words[at + matched:at + matched + len(other)] != other)
        if len(differ):
            return matched + int(differ[0])
        matched += len(other)
        if len(other) < step:
            return matched
        step *= 4


def find_runs(words: np.ndarray, owner: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """Rows of (start, length, period) for every run in ``words``, by start and period.

    ``words`` are numbers that are equal for equal words; a run never leaves the words of
    one ``owner``.  A run has ``shortest`` words and two periods at least, and its period
    is the smallest that it has.
    """
    n, half = len(words), shortest // 2
    last = np.append(np.flatnonzero(np.diff(owner)), n - 1)
    after = np.repeat(last + 1, np.diff(last, prepend=-1)) if n else np.zeros(0, np.int64)  # end of the owner's words
    starts, runs = np.arange(n), []
    size, groups = 1, words
    low, high = 1, half
    while len(starts):
        want = half if low == 1 else low
        # Groups of the size wanted from those at hand: two of them that overlap or touch.
        while size < want:
            longer = min(2 * size, want)
            ahead = np.searchsorted(starts, starts + longer - size)
            ahead[ahead == len(starts)] = 0
            fits = (starts[ahead] == starts + longer - size) & (starts + longer <= after[starts])
            starts, groups, size = starts[fits], _join_hashes(groups[fits], groups[ahead[fits]]), longer
        if not len(starts):
            break
        # A group that no other equals starts no run, neither now nor as part of a longer group.
        _, inverse, counts = np.unique(groups, return_inverse=True, return_counts=True)
        again = counts[inverse] > 1
        starts, groups = starts[again], groups[again]
        if not len(starts):
            break
        at, period = _pairs(groups, starts, size, low, high)
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        for first, stop in _segments(period):
            distance = int(period[first])
            while first < stop:
                start = int(at[first])
                matched = _matching_words(words, start, distance, int(after[start]))
                if matched >= distance and matched + distance >= shortest:
                    runs.append((start, matched + distance, distance))
                covered = start + matched
                first += max(1, int(np.searchsorted(at[first:stop], covered)))
        low, high = high + 1, 2 * high + 1
    found = np.array(runs, np.int64).reshape(-1, 3)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    if len(found):  # the same stretch with a multiple of its period is no run of its own
        found = found[np.append(True, np.any(found[1:, :2] != found[:-1, :2], axis=1))]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without(split: Words, dropped: np.ndarray) -> pa.Array:
    """The texts of ``split`` with words that are not dropped, joined by one space."""
    kept = np.flatnonzero(~dropped)
    inside = np.zeros(len(split.raw) + 1, np.int8)
    inside[split.starts[kept]] += 1
    inside[split.ends[kept]] -= 1
    shown = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    owner = split.owners()[kept]
    gaps = split.ends[kept[:-1][owner[1:] == owner[:-1]]]  # the byte behind a word that has another one after it
    raw = split.raw.copy()
    raw[gaps], shown[gaps] = 32, True
    offsets = np.append(0, np.cumsum(shown))[split.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw[shown]))


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST_RUN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, runs (start, length and period in words, by start and period) and collapsed.

    ``collapsed`` is the text with only the first period of every run, and one space between
    words.  Texts are worked on whole, in blocks of about a megabyte.
    """
    ensure_workers_import(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            split = split_words(block.column("text"))
            owner = split.owners()
            runs = find_runs(word_hashes(split), owner, shortest)
            start, length, period = runs.T
            change = np.zeros(len(owner) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            collapsed = _without(split, np.cumsum(change[:-1]) > 0)
            fields = {"start": start - split.first[owner[start]], "length": length, "period": period}
            rows = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields))
            offsets = pa.array(np.searchsorted(start, split.first), pa.int32())
            yield pa.record_batch({"key": block.column("key"), "runs": pa.ListArray.from_arrays(offsets, rows), "collapsed": collapsed})

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(search, f"key {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return found.withColumnRenamed("key", key)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, per row of `collapse_runs`."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    with_longest = found.withColumn("longest", longest).withColumn("length", -F.col("longest.less"))
    return with_longest.select(
        key, F.size("runs").cast("long").alias("n_runs"), "longest.start", "length", "longest.period",
        F.floor(1000 * F.col("length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
