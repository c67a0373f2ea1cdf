"""Quality rules: does a text read like trusted texts or like the raw collection?

Single words and word pairs are hashed into buckets.  Two multinomials over the
buckets are estimated, one from trusted texts and one from the whole collection.  A
text's score is the mean log-likelihood ratio of its n-grams; it is kept if the score
reaches a fixed threshold and the text passes two base rules.  Everything is done by
DataFrame functions.

Texts are dealt into `FOLDS` parts, and each part is scored by the counts of the other
parts.  So no text vouches for or against itself, and equal texts, trusted or not, score
alike.  Both counts of a bucket get `PRIOR` imagined occurrences in the proportion of the
whole, so a rare n-gram says little: small collections are judged like large ones.

Results for odd input: a null or empty text has no words and fails the base rules;
repeated rows are counted and judged each; without trusted texts every score is 0 and
only the base rules decide.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
FOLDS = 4
PRIOR = 20
MIN_WORDS = 50
THRESHOLD = -0.075
# Up to so many trusted keys are sent to all tasks; beyond, Spark joins by shuffle.
BROADCAST_KEYS = 1_000_000

_WORDS = r"filter(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), w -> w != '')"
# First half of the buckets: words; second half: pairs of neighbouring words.
_GRAMS = f"""concat(
    transform(words, w -> cast(pmod(xxhash64(w), {BUCKETS // 2}) as int)),
    transform(slice(words, 2, greatest(size(words) - 1, 0)),
              (w, i) -> cast({BUCKETS // 2} + pmod(xxhash64(get(words, i), w), {BUCKETS // 2}) as int)))"""
# By text, so that copies of a text are in its part.
_FOLD = f"cast(pmod(xxhash64(text), {FOLDS}) as int)"
_SPACE, _SYMBOLS = " \t\n\x0b\f\r", "#*$%&|<>"


def _length_without(text, characters: str):
    return F.length(F.translate(text, characters, "")).cast("long")


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-ratio of trusted to raw frequency for every bucket, for one part of the texts after the other.

    ``trusted`` holds the doc_id values of trusted texts, each once or more.
    """
    keys = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("good", F.lit(1))
    if keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    grams = docs.select("doc_id", "text").join(keys, "doc_id", "left").selectExpr("good", f"{_FOLD} * {BUCKETS} AS first", f"{_WORDS} AS words").selectExpr(
        "good", "first", f"explode({_GRAMS}) AS gram").selectExpr("good", "coalesce(first, 0) + gram AS bucket")
    raw, good = [[0] * BUCKETS for _ in range(FOLDS)], [[0] * BUCKETS for _ in range(FOLDS)]
    for bucket, n, n_good in grams.groupBy("bucket").agg(F.count("*"), F.count("good")).collect():  # FOLDS * BUCKETS rows at most
        raw[bucket // BUCKETS][bucket % BUCKETS] = n
        good[bucket // BUCKETS][bucket % BUCKETS] = n_good
    all_raw, all_good = [sum(c) for c in zip(*raw)], [sum(c) for c in zip(*good)]
    ratios = []
    for own_raw, own_good in zip(raw, good):
        share = (sum(all_good) - sum(own_good)) / max(sum(all_raw) - sum(own_raw), 1)
        for r, g, own_r, own_g in zip(all_raw, all_good, own_raw, own_good):
            ratios.append(round(math.log(((g - own_g) / share + PRIOR) / (r - own_r + PRIOR)), 3) if share else 0.0)
    return ratios


def base_measures(docs: DataFrame, *more: str) -> DataFrame:
    """Per row: doc_id, columns named in ``more``, the first bucket of the text's part, its words and the counts on which the base rules rest.

    n_repeat_words counts words in three-word windows found twice or more in the
    text.  Each window becomes one number, a hash with the window's position in its
    low bits, so that equal windows stand side by side once sorted.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: _length_without(line, _SPACE) > 0)
    found = docs.select(
        "doc_id", *more, F.expr(f"coalesce({_FOLD} * {BUCKETS}, 0)").alias("first"), F.expr(_WORDS).alias("words"), _length_without(text, _SPACE).alias("word_chars"),
        (F.length(text) - _length_without(text, _SYMBOLS)).alias("n_symbols"), lines.alias("lines"),
    )
    found = found.selectExpr(
        "*", "cast(size(words) as bigint) AS n_words", "cast(size(lines) - size(array_distinct(lines)) as bigint) AS n_dup_lines",
        "cast(ceil(log2(size(words) + 1)) as int) AS bits")
    found = found.selectExpr("*", """sort_array(slice(transform(words, (w, i) ->
        shiftleft(shiftright(xxhash64(w, get(words, i + 1), get(words, i + 2)), bits), bits) | cast(i as bigint)),
        1, greatest(size(words) - 2, 0))) AS windows""")
    found = found.selectExpr("*", """sort_array(transform(
        filter(windows, (x, i) -> coalesce(shiftright(x, bits) = shiftright(get(windows, i - 1), bits), false)
                               OR coalesce(shiftright(x, bits) = shiftright(get(windows, i + 1), bits), false)),
        x -> x & (shiftleft(1L, bits) - 1))) AS repeated""")
    return found.selectExpr(
        "doc_id", *more, "first", "words", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "aggregate(repeated, 0L, (n, p) -> n + 3) - aggregate(transform(repeated, (p, i) -> greatest(3 - (get(repeated, i + 1) - p), 0)), 0L,"
        " (n, p) -> n + coalesce(p, 0)) AS n_repeat_words")


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, *more: str) -> DataFrame:
    """Per row: doc_id, columns named in ``more``, n_words, the base measures, base_failed, kept and score.

    Spark would move a caller's filter on the verdict below the steps that compute it and
    compute them again for each use.  A filter on a row number keeps it in place.
    """
    ratios = F.split(F.lit(",".join(map(str, bucket_ratios(docs, trusted)))), ",").cast("array<double>")
    scored = base_measures(docs, *more).withColumn("grams", F.expr(_GRAMS)).withColumn("score", F.coalesce(
        F.aggregate("grams", F.lit(0.0), lambda total, b: total + F.get(ratios, F.col("first") + b)) / F.nullif(F.size("grams"), F.lit(0)),
        F.lit(0.0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = scored.select(
        "doc_id", *more, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score",
        F.monotonically_increasing_id().alias("row_number"))
    return judged.where("row_number >= 0").drop("row_number")


def keep(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that `judge` keeps, with all their columns and without a join."""
    return judge(docs.select("doc_id", "text", F.struct("*").alias("row")), trusted, threshold, "row").where("kept").select("row.*")
