"""Token counts of whole texts under a byte-level BPE vocabulary.

Most words of ordinary text are single tokens.  On the driver, every vocabulary
string is run through the merges once; those that come out as one token form the
*whole tokens*.  Tasks then cut texts into pre-tokens, count a whole token as one
without merging anything, and run the merges only for the rest.

Results for odd input: a null or empty text has no tokens; strings of added
special tokens inside a text count as one token each, as the tokenizers library
has it by default; repeated rows are counted each.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricepanel.llm.words import blocks
from pricepanel.session import ensure_workers_import

# A single space between two other characters always starts a new pre-token, so the
# pieces between such spaces can be counted one by one.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# A Latin word with punctuation behind it: two pre-tokens at most, found without the library.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(rf"([{_LATIN}]+)([-.,;:!?\")]*)")
# Pieces remembered per task, and the longest that is remembered; others are counted anew.
REMEMBERED_PIECES, REMEMBERED_CHARS = 500_000, 64


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that the merges turn into a single token."""
    tokenizer = Tokenizer.from_str(definition)
    return frozenset(s for s in tokenizer.get_vocab(with_added_tokens=False) if len(tokenizer.model.tokenize(s)) == 1)


class TokenCounter(dict):
    """Counts tokens of texts; as a dict, it remembers the counts of pieces after a space."""

    def __init__(self, definition: str, whole: frozenset[str]):
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        self.pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.whole = whole
        self.space = self.pre_tokens(" ")[0][0]
        self.byte_form = {n: self.pre_tokens(chr(n))[0][0] for n in range(0xC0, 0x100)}
        added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")

    def count_token(self, token: str) -> int:
        return 1 if token in self.whole else len(self.merge(token))

    def count_piece(self, piece: str) -> int:
        return sum(self.count_token(token) for token, _ in self.pre_tokens(piece))

    def __missing__(self, piece: str) -> int:
        if plain := _PLAIN_WORD.fullmatch(piece):
            word, marks = plain.groups()
            found = self.count_token(self.space + (word if word.isascii() else word.translate(self.byte_form))) + (self.count_token(marks) if marks else 0)
        else:
            found = self.count_piece(" " + piece)
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = found
        return found

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            first, *rest = _CUT.split(part)
            total += self.count_piece(first) + sum(map(self.__getitem__, rest))
        return total


def _check_supported(definition: str) -> None:
    loaded = json.loads(definition)
    pre = loaded["pre_tokenizer"] or {}
    if (loaded["normalizer"] or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True)
            or loaded["model"]["type"] != "BPE"
            or any(t[flag] for t in loaded["added_tokens"] for flag in ("lstrip", "rstrip", "single_word", "normalized"))):
        raise ValueError("only byte-level BPE without normaliser or prefix space is supported")


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    The vocabulary file is read on the driver and sent to the tasks; its size
    does not depend on the data.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    _check_supported(definition)
    shared = spark.sparkContext.broadcast((definition, whole_tokens(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for block in blocks(batches, "text"):
            texts = pc.fill_null(block.column("text"), "")
            counts = pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())
            yield pa.record_batch({"key": block.column("key"), "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                                   "n_tokens": counts, "over_limit": pc.greater(counts, limit)})

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean").withColumnRenamed("key", key)
