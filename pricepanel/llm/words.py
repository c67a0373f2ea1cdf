"""Words of text columns as numpy arrays, for tasks that work on Arrow batches.

A word is a run of bytes other than space and the ASCII controls 9 to 13.  All
functions work on whole blocks of texts at once, so the cost per word is a few
array operations instead of Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once.  Arrays of a block take some 60 times as much memory.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``limit`` text bytes, one text at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and the offsets at which each starts (plus the end)."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    raw: np.ndarray     # bytes of all texts
    offsets: np.ndarray  # of each text in raw
    starts: np.ndarray  # byte where each word starts
    ends: np.ndarray    # byte after each word
    first: np.ndarray   # number of each text's first word (plus the total)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array) -> Words:
    raw, offsets = text_bytes(texts)
    solid = ~_IS_SPACE[raw]
    after_solid = np.zeros(len(raw) + 1, bool)
    after_solid[1:] = solid
    after_solid[offsets] = False  # a text's first byte never continues a word
    starts = np.flatnonzero(solid & ~after_solid[:-1])
    before_solid = np.zeros(len(raw) + 1, bool)
    before_solid[:-1] = solid
    before_solid[offsets] = False
    ends = np.flatnonzero(solid & ~before_solid[1:]) + 1
    return Words(raw, offsets, starts, ends, np.searchsorted(starts, offsets))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_TABLES: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES.get("up", ())) < n:
        size = max(n, 2 * BLOCK_BYTES)
        _TABLES["up"], _TABLES["down"] = _powers(size, _MULTIPLIER), _powers(size, _INVERSE)
    return _TABLES["up"], _TABLES["down"]


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal wherever the word stands."""
    up, down = _power_tables(len(words.raw) + 1)
    values = _BYTE_VALUE[_LOWER[words.raw] if lower else words.raw]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets of each text's runs.

    A text with fewer words, but at least one, has its whole sequence as one run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(offsets[-1]) - offsets[owner] + first[owner]
    end = first[owner + 1]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        word = np.where(at + i < end, padded[at + i], np.uint64(i + 1))
        total = mix(total * _MULTIPLIER + word)
    return total, offsets
