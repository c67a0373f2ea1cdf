"""Language identification by error-correcting output codes.

Every language gets a codeword of bits.  For each bit, a binary classifier on
hashed byte n-grams tells the languages with a one from those with a zero; a text's
language is the one whose codeword loses least against the classifiers' margins.

The classifiers are log-ratios of n-gram frequencies, so training needs nothing but
n-gram counts per language.  They are summed on Spark over every labelled text.

Results for odd input: a null text, or one without letters, is ``und`` with score 0;
rows without a label are not learned from; with no labelled text at all, every text
is ``und``; equal losses go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.words import _LOWER, blocks, mix, text_bytes
from pricepanel.session import ensure_workers_import

BUCKETS = 1 << 13
SIZES = (1, 2, 3, 4)  # n-gram lengths in bytes
UNKNOWN = "und"
# Below this score the two best languages are too close to call.
AMBIGUOUS_BELOW = 0.9
# Bytes that are part of letters: a-z after lower-casing, and all non-ASCII bytes; others count as one gap.
_FOLD = np.where((_LOWER >= 97) & (_LOWER < 123) | (np.arange(256) >= 128), _LOWER, 32).astype(np.uint8)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """One row of hashed n-gram counts per text."""
    raw, offsets = text_bytes(texts)
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    data = _FOLD[raw].astype(np.uint64)
    code = np.zeros(len(data), np.uint64)
    for n in range(1, max(SIZES) + 1):
        # the n bytes that end here, of one text only
        code = np.concatenate([np.zeros(1, np.uint64), code[:-1]]) * np.uint64(256) + data if n > 1 else data + np.uint64(0)
        inside = np.arange(len(data)) - offsets[owner] >= n - 1
        if n in SIZES:
            bucket = (mix(code + np.uint64(n << 40)) % np.uint64(BUCKETS)).astype(np.int64)
            found = np.bincount((owner * BUCKETS + bucket)[inside], minlength=counts.size)
            counts += found.reshape(counts.shape)
    return counts


class LanguageModel(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray    # buckets x bits


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A codeword per language: all ways to split up to six languages, else random splits of which half are ones."""
    if n <= 6:
        splits = [[1] + [1 if code >> i & 1 else -1 for i in range(n - 1)] for code in range(2 ** (n - 1) - 1)]
        return np.array(splits, np.float64).reshape(-1, n).T
    rng = np.random.default_rng(seed)
    half = np.where(np.arange(n) % 2, 1.0, -1.0)
    return np.stack([rng.permutation(half) for _ in range(int(15 * np.log2(n)))], axis=1)


def fit(labelled: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Sum n-gram counts per language over all rows with a language and derive the bit classifiers.

    The driver receives one array of ``BUCKETS`` counts per language.
    """
    ensure_workers_import(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in blocks(batches, limit=1 << 18):
            counts, names = ngram_counts(block.column("text")), np.array(block.column("lang").to_pylist(), object)
            for name in set(names):
                own = counts[names == name]
                # each text weighs the same, so that a few very long ones do not decide
                own = own / np.maximum(own.sum(axis=1, keepdims=True), 1) * np.minimum(own.sum(axis=1, keepdims=True), 2000)
                totals[name] = totals.get(name, 0) + own.sum(axis=0, dtype=np.float64)
        for name, total in totals.items():
            kept = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([name] * len(kept), pa.string()), "bucket": kept.astype(np.int32), "n": total[kept]})

    rows = labelled.select(labelled[lang].cast("string").alias("lang"), labelled[text].alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    sums = rows.mapInArrow(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = sums.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).orderBy("lang").collect()
    if not found:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)))
    share = np.zeros((len(found), BUCKETS))
    for i, row in enumerate(found):
        for bucket, n in row["counts"]:
            share[i, bucket] = n
    share = (share + 0.5) / (share.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    code = codewords(len(found))
    ones, zeros = code > 0, code < 0
    weights = np.stack([np.log(share[ones[:, b]].mean(axis=0)) - np.log(share[zeros[:, b]].mean(axis=0)) for b in range(code.shape[1])],
                       axis=1) if code.shape[1] else np.zeros((BUCKETS, 0))
    return LanguageModel([row["lang"] for row in found], code, weights)


def decode(model: LanguageModel, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best language's number and its score for each row of n-gram counts.

    A bit's loss is the logistic loss of its margin; confident bits weigh more.
    """
    margins = (counts @ model.weights) / np.sqrt(np.maximum(counts.sum(axis=1, keepdims=True), 1))
    weight = np.abs(margins) + 1e-9
    loss = np.logaddexp(0, -model.codewords[None] * margins[:, None, :]) * (weight / weight.sum(axis=1, keepdims=True))[:, None, :]
    loss = loss.sum(axis=2) * model.codewords.shape[1] if model.codewords.shape[1] else np.zeros((len(counts), len(model.languages)))
    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
    chance /= chance.sum(axis=1, keepdims=True)
    return loss.argmin(axis=1), chance.max(axis=1)


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, lang_pred, score (0 to 1) and ambiguous."""
    ensure_workers_import(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for block in blocks(batches, limit=1 << 18):
            texts = block.column("text")
            known = np.array([bool(model.languages) and t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if known.any():
                best[known], score[known] = decode(model, ngram_counts(texts.filter(pa.array(known))))
            yield pa.record_batch({"key": block.column("key"), "lang_pred": pa.array(names[best], pa.string()), "score": score,
                                   "ambiguous": score < AMBIGUOUS_BELOW})

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("key", key)
