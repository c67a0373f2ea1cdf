"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm import (
    decontaminate, languages, ngram_join, page_text, passages, quality_lines, source_mix, target_likelihood, token_counts,
    token_files,
)
from pricepanel.session import new_run_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(n: int):
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document under the byte-level 50k vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_documents(spark, folder), path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds of documents that are not held out."""
    docs = _documents(spark, folder)
    model = languages.fit(docs.where(_fold(3) != 1))
    found = languages.predict(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures and the trusted-text likelihood verdict of every document; documents labelled good are trusted."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return target_likelihood.judge(_documents(spark, folder), trusted)


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and component of near copies for every document."""
    return ngram_join.link_components(_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its number of edits."""
    return decontaminate.find_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.find_passages(_documents(spark, folder))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2, 1 takes."""
    return source_mix.mix_sources(_documents(spark, folder).withColumn("sources", F.array("source")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels of the three quarters that are not held out."""
    docs = _documents(spark, folder)
    model = quality_lines.fit(docs, spark.read.parquet(f"{folder}/labels.parquet").where(_fold(4) != 2))
    found = quality_lines.score(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted", "n_lines", "n_bad_lines")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(spark.read.parquet(f"{folder}/pages.parquet"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to files and report from them where each document lies."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = new_run_dir(spark, "tokens")
    token_files.write_tokens(_documents(spark, folder), path, out, end_id=1)
    return token_files.checksums(token_files.read_tokens(spark, out)).withColumnRenamed("key", "doc_id")
