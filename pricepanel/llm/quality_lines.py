"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's features describe it and its two neighbours, and
the chain links its label to the next line's.  Forward-backward gives each line's
chance of being good; a document's quality is their mean, weighted by line length, put
through a logistic curve fitted on the same training documents.

In training, all lines of a document carry the document's label.  The model is fitted
on the driver on at most `TRAINING_DOCS` labelled documents, chosen by hash, of which
only line features leave the tasks.

Results for odd input: null and empty texts are one empty line and get a score like
any other; repeated rows get equal scores; without labels of both kinds every score is
the share of good labels, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.words import blocks, split_words, word_hashes
from pricepanel.session import ensure_workers_import

TRAINING_DOCS = 4_000
STEPS = 250
_CLASSES = {  # bytes counted per line, per word and up to 1
    "symbols": b"#*$%&<>", "bars": b"|", "cries": b"!", "digits": b"0123456789", "stops": b".,;:?", "capitals": bytes(range(65, 91)),
}
_OWN = 5 + len(_CLASSES)
FEATURES = 3 * _OWN + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the number of each text's first line (plus the total), and the lines' lengths."""
    words = split_words(texts)
    raw, offsets = words.raw, words.offsets
    breaks = np.flatnonzero(raw == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # a text's first line starts at its offset; a break at the very end of a text opens an empty last line
    owner = np.sort(np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks, "right") - 1]), kind="stable")
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    ends = np.append(starts[1:], len(raw))
    size = np.maximum(ends - starts, 1)
    low, high = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    count = high - low
    columns = []
    for chosen in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(chosen)] = True
        sums = np.concatenate([[0], np.cumsum(table[raw])])
        columns.append(np.minimum((sums[ends] - sums[starts]) / np.maximum(count, 1), 1))
    hashes = word_hashes(words)
    again = np.zeros(len(hashes) + 1)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
    columns += [np.log1p(count) / 5, (again[high] - again[low]) / np.maximum(count, 1), size / np.maximum(count, 1) / 20, count == 0, np.log1p(size) / 8]
    own = np.column_stack(columns).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.column_stack([own, before, after, np.ones(len(own))]), first, size


class LineModel(NamedTuple):
    weights: np.ndarray     # log-odds of good per feature
    transition: np.ndarray  # log-weight of each pair of neighbouring labels
    slope: float            # of the curve from mean chance (as log-odds) to score
    shift: float


def forward_backward(odds: np.ndarray, transition: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chances (bad, good), and the summed chances of label pairs, for all chains at once."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, active = first[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    local = np.stack([1 / (1 + np.exp(np.clip(odds, -30, 30))), 1 / (1 + np.exp(-np.clip(odds, -30, 30)))], axis=1)
    step = np.exp(transition)
    ahead, back = local.copy(), np.ones_like(local)
    for t in range(1, len(active)):
        at = begin[:active[t]] + t
        now = ahead[at - 1] @ step * local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = begin[:active[t]] + t
        now = (back[at] * local[at]) @ step.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    chance = ahead * back
    chance /= chance.sum(axis=1, keepdims=True)
    later = np.setdiff1d(np.arange(first[-1]), first[:-1])
    pairs = ahead[later - 1][:, :, None] * step * (local[later] * back[later])[:, None, :]
    return chance, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def document_odds(chance: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Log-odds of each document's length-weighted mean chance."""
    good = np.add.reduceat(chance[:, 1] * size, first[:-1]) / np.add.reduceat(size, first[:-1])
    good = np.clip(good, 1e-4, 1 - 1e-4)
    return np.log(good / (1 - good))


def train(features: np.ndarray, first: np.ndarray, size: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximum likelihood with a small penalty, by adaptive gradient steps."""
    if not len(labels) or labels.min() == labels.max():
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    line_label = np.repeat(labels, np.diff(first))
    seen_pairs = np.diag([np.sum((np.diff(first) - 1)[labels == k]) for k in (0, 1)]).astype(float)
    theta, mean, square = np.zeros(FEATURES + 4), 0.0, 0.0
    for step in range(1, STEPS + 1):
        chance, pairs = forward_backward(features @ theta[:FEATURES], theta[FEATURES:].reshape(2, 2), first)
        gradient = np.concatenate([features.T @ (line_label - chance[:, 1]), (seen_pairs - pairs).ravel()]) / len(line_label) - 1e-3 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    chance, _ = forward_backward(features @ theta[:FEATURES], theta[FEATURES:].reshape(2, 2), first)
    odds, curve = document_odds(chance, first, size), np.array([1.0, 0.0])
    for _ in range(30):  # Newton steps for the logistic curve
        guess = 1 / (1 + np.exp(-np.clip(curve[0] * odds + curve[1], -30, 30)))
        inputs = np.column_stack([odds, np.ones(len(odds))])
        curve += np.linalg.solve((inputs * (guess * (1 - guess))[:, None]).T @ inputs + 0.1 * np.eye(2), inputs.T @ (labels - guess) - 0.1 * (curve - [1, 0]))
    return LineModel(theta[:FEATURES], theta[FEATURES:].reshape(2, 2), float(curve[0]), float(curve[1]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> LineModel:
    """Fit on documents (doc_id, text) with a 0/1 label in ``labels`` (doc_id and ``label``)."""
    ensure_workers_import(docs.sparkSession)
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_DOCS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values, first, size = line_features(block.column("text"))
            rows = [(values[a:b].astype(np.float32).tobytes(), size[a:b].astype(np.int64).tobytes()) for a, b in zip(first[:-1], first[1:])]
            yield pa.record_batch({"doc_id": block.column("doc_id"), "label": block.column("label"),
                                   "features": pa.array([r[0] for r in rows], pa.binary()), "size": pa.array([r[1] for r in rows], pa.binary())})

    own = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    kind = own.schema["doc_id"].dataType.simpleString()
    rows = own.mapInArrow(features, f"doc_id {kind}, label int, features binary, size binary").collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["label"], r["features"]))
    parts = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows] or [np.zeros((0, FEATURES))]
    sizes = [np.frombuffer(r["size"], np.int64) for r in rows] or [np.zeros(0, np.int64)]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]) if rows else np.zeros(1, int)
    return train(np.concatenate(parts).astype(np.float64), first, np.concatenate(sizes), np.array([r["label"] for r in rows], float))


def score(docs: DataFrame, model: LineModel, threshold: float = 0.7) -> DataFrame:
    """Per row: doc_id, score (0 to 1), predicted (1 from ``threshold`` on), n_lines and n_bad_lines."""
    ensure_workers_import(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in blocks(batches):
            features, first, size = line_features(block.column("text"))
            chance, _ = forward_backward(features @ model.weights, model.transition, first)
            value = 1 / (1 + np.exp(-np.clip(model.slope * document_odds(chance, first, size) + model.shift, -30, 30)))
            yield pa.record_batch({"doc_id": block.column("doc_id"), "score": value, "predicted": (value >= threshold).astype(np.int32),
                                   "n_lines": np.diff(first).astype(np.int64), "n_bad_lines": np.add.reduceat(chance[:, 1] < 0.5, first[:-1], dtype=np.int64)})

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int, n_lines bigint, n_bad_lines bigint")
