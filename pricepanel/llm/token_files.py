"""Token ids of whole texts in Parquet files that can be read in part.

Texts are sorted by their key and encoded, and each file holds one range of keys.  A row
has its ids as a list; lists are dictionary-encoded, keys and positions delta-encoded.
Small row groups and pages with an index let a reader fetch the lengths without the ids,
or the ids of a few keys without the rest of a file.

Results for odd input: a null or empty text has no ids but the end id; rows without a key
come first; rows with equal keys are ordered by a hash of their text, and repeated rows
are written each; other columns are left out.  An empty table gives files without rows.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricepanel.llm.words import blocks
from pricepanel.session import ensure_workers_import

ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 16 << 20, 64 << 10, 2_000
_FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # writes plain integers as deltas
    "parquet.enable.dictionary#key": "false",
    "parquet.enable.dictionary#file_start": "false",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
}

# A split pattern under which white space ends every pre-token and is dropped.
_SPLIT_AT_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A Latin word with punctuation behind it: one pre-token each under that pattern.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([-.,;:!?\")]*)")
# Pieces and words remembered per worker, and the longest that are; others are encoded anew.
REMEMBERED, REMEMBERED_CHARS = 400_000, 64


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<i4").tobytes()


def splits_at_spaces(definition: str) -> bool:
    """Are a text's ids those of its pieces between spaces, one after the other?"""
    loaded = json.loads(definition)
    steps = (loaded["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    normalizers = [n["type"] for n in (loaded["normalizer"] or {}).get("normalizers", [])]
    return (steps[0].get("pattern") == {"Regex": _SPLIT_AT_SPACE} and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
            and [s["type"] for s in steps[1:]] == ["ByteLevel"] and not steps[1]["add_prefix_space"]
            and normalizers == ["NFC", "Replace", "Lowercase"] and loaded["model"]["type"] == "BPE")


class PieceEncoder(dict):
    """Maps pieces of text between spaces to their ids, as the bytes of 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_piece = splits_at_spaces(definition)
        self.words: dict[str, bytes] = {}
        if self.by_piece:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.byte_form = {n: split(chr(n))[0][0] for n in range(0xC0, 0x100) if chr(n).isalpha()}

    def _word(self, word: str) -> bytes:
        """Ids of a lower-case Latin word or of a row of punctuation."""
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            form = word if word.isascii() else word.translate(self.byte_form)
            found = self.words[word] = _as_bytes([t.id for t in self.tokenizer.model.tokenize(form)])
        return found

    def __missing__(self, piece: str) -> bytes:
        long = len(piece) > REMEMBERED_CHARS
        plain = None if long else _PLAIN_WORD.fullmatch(piece)
        if plain:
            found = self._word(plain[1].lower()) + (self._word(plain[2]) if plain[2] else b"")
        else:
            found = _as_bytes(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if not long:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        if self.by_piece:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    """The encoder of this worker process; it keeps what earlier tasks have learned."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(definition)
    return _ENCODERS[key]


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = None,
                 key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, with ``end_id`` behind each, in ascending order of ``key``.

    ``folder`` must be new.  Added special tokens are used only where their strings stand in
    a text, as the tokenizers library does by default; nothing is cut off or padded.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else _as_bytes([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for block in blocks(batches):
            found = [encoder.encode(t) + end for t in pc.fill_null(block.column("text"), "").to_pylist()]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            n_tokens = np.diff(offsets)
            yield pa.record_batch({
                "key": block.column("key"), "file": pa.array(np.full(len(found), part), pa.int32()),
                "file_start": pa.array(written + offsets[:-1], pa.int64()), "n_tokens": pa.array(n_tokens, pa.int64()), "ids": ids})
            written += int(offsets[-1])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text")).withColumn("tie", F.xxhash64("text"))
    kind = rows.schema["key"].dataType.simpleString()
    in_order = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").drop("tie")
    encoded = in_order.mapInArrow(encode, f"key {kind}, file int, file_start bigint, n_tokens bigint, ids array<int>")
    encoded.write.options(**_FORMAT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per text: key, start (ids of all texts before it), n_tokens and ids.

    Only the columns that are used are read, and a condition on ``key`` skips files, row
    groups and pages.
    """
    rows = spark.read.parquet(folder)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))  # one row per file
    starts = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    placed = rows.join(F.broadcast(starts), "file")
    return placed.select("key", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ids_crc32, the checksum of the ids as little-endian 32-bit integers, in place of the ids."""
    kept = [f for f in tokens.schema if f.name != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            raw = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            found = [zlib.crc32(raw[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch({f.name: batch.column(f.name) for f in kept} | {"ids_crc32": pa.array(found, pa.int64())})

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return tokens.mapInArrow(check, f"{schema}, ids_crc32 bigint")
