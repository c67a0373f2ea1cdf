"""From raw documents to a training mix, in five stages.

Each stage takes all documents that the one before kept and is written before the next
one reads it, so a lost executor costs no more than a part of one stage.

Results for odd input: a document without text fails the quality rules; one without
doc_id gets an id; of rows with the same doc_id one stays; further columns are carried
along, whatever their names and types; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm import decontaminate, ngram_join, passages, source_mix, target_likelihood
from pricepanel.llm.selection import rows_with_ids
from pricepanel.session import new_run_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and read like those labelled good.

    A document without doc_id gets one made from its text, above 2^62, so that later stages can tell it apart.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return target_likelihood.keep(docs, trusted)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies, and one row of each doc_id."""
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    one_each = rows_with_ids(docs, repeated).groupBy("doc_id").agg(
        F.min_by(F.struct(*docs.columns), F.to_json(F.struct(*docs.columns))).alias("row")).select("row.*")
    docs = rows_with_ids(docs, repeated, "left_anti").unionByName(one_each)
    others = ngram_join.link_components(docs).where("component_id <> doc_id")
    return rows_with_ids(docs, others, "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier document has too."""
    return passages.without_passages(docs, passages.find_passages(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    leaks = decontaminate.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows_with_ids(docs, leaks, "left_anti")


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with their words (``size``) and how often each is used (``uses``).

    Where documents have a column of such a name, an underscore is added to the new one.
    """
    taken = {c.lower() for c in docs.columns}
    size, uses = (name + "_" * next(n for n in range(len(taken) + 1) if name + "_" * n not in taken) for name in ("size", "uses"))
    mix = source_mix.mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources"))).where("taken > 0")
    return docs.join(mix.select("doc_id", F.col("size").alias(size), (F.col("taken") / F.col("size")).cast("int").alias(uses)), "doc_id")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is a Parquet table in the shared folder."""
    work = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
