"""Find benchmark items inside documents, also with a few edits.

An item of m characters may differ from a document's passage by up to k = m // 20
insertions, deletions and replacements.  Cut into k + 1 pieces, at least one piece
must then stand in the document unchanged.  One automaton finds all pieces of all
items in a single pass over each whole text; around a hit, the bit-parallel edit
distance (one machine operation for a whole column of the distance table) decides.

Both sides are compared in lower case with white space runs as single spaces.

Results for odd input: null, empty and blank texts or items match nothing; an item
shorter than 20 characters must occur exactly; repeated documents are each reported;
items with the same text are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricepanel.llm.words import blocks
from pricepanel.session import ensure_workers_import

CHARS_PER_EDIT = 20
# Characters of items searched in one pass; larger benchmarks take several passes.
PASS_CHARS = 5_000_000


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``item`` in ``edits + 1`` pieces of about the same length, each with its start."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and the first end of such a part."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(level | up)), up & level
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1, less << 1
        up, down = (less | ~((same | down) | more)) & full, more & (same | down) & full
        if distance < best:
            best, end = distance, at
    return best, end


class ItemSearch:
    """The pieces of all items in one automaton."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(one, text, len(text) // CHARS_PER_EDIT) for one, text in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits) in enumerate(self.items):
            for start, piece in pieces(text, edits):
                found.setdefault(piece, []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, edit distance, place) of each item in a normalised text, once per item at its closest passage."""
        best: dict[int, tuple[int, int]] = {}
        seen: dict[int, int] = {}
        for last, (length, uses) in self.automaton.iter(text):
            for number, start in uses:
                _, item, edits = self.items[number]
                begin = max(0, last + 1 - length - start - edits)
                # a hit of a later piece leads to the same stretch of text, which has been looked at
                if number in seen and begin <= seen[number] or best.get(number, (1,))[0] == 0:
                    continue
                distance, end = best_match(item, text[begin:begin + len(item) + 3 * edits])
                seen[number] = begin + edits if distance <= edits else -1
                if distance <= edits and distance < best.get(number, (edits + 1,))[0]:
                    best[number] = distance, begin + end
        return [(self.items[n][0], distance, end) for n, (distance, end) in best.items()]


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item found in it: doc_id, item_id, edits and end (in the normalised text).

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)
    docs, items = docs.select("doc_id", "text"), benchmark.select("item_id", "text").where("text IS NOT NULL")
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    kinds = [docs.schema["doc_id"].dataType, items.schema["item_id"].dataType]
    types = [*map(to_arrow_type, kinds), pa.int32(), pa.int64()]
    result = f"doc_id {kinds[0].simpleString()}, item_id {kinds[1].simpleString()}, edits int, end bigint"
    found = None
    for one in range(passes):
        own = [(i, t) for i, text in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == one).collect() if (t := normalise(text))]
        shared = spark.sparkContext.broadcast(own)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            if not shared.value:
                return
            index = ItemSearch(shared.value)
            for block in blocks(batches):
                rows = [(doc, *match) for doc, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist())
                        for match in index.matches(normalise(text))]
                columns = [list(c) for c in zip(*rows)] or [[]] * 4
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "edits", "end"])

        part = docs.mapInArrow(search, result)
        found = part if found is None else found.unionByName(part)
    return found
