"""The whole pipeline on small rows; all texts are made up for the tests."""

import random

import corpus_pipeline


def prose(seed):
    pick = random.Random(seed)
    kinds = [w + e for w in "river stone garden market winter letter window bridge forest engine".split() for e in ("", "s", "ed", "ing")]
    return "\n".join(" ".join(["the", *pick.choices(kinds, k=5), "and", *pick.choices(kinds, k=5), "of", "that", "with"]) + "." for _ in range(12))


def test_repeated_and_missing_ids(spark, tmp_path):
    rows = [(i, prose(i), "en", "ab"[i % 2]) for i in range(12)] + [(3, prose(3), "en", "b")] * 6 + [(None, prose(100 + i), "en", "a") for i in range(4)]
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "no document holds this sentence about zebras")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    assert 3 in ids and sum(i > 1 << 62 for i in ids) == 4


def test_clashing_columns_and_an_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, size string, uses map<string,int>, row int, sources int"
    rows = [(i // 2 * 2, prose(i), "en", "a", f"size {i}", {"x": i}, i, i) for i in range(12)]
    for name, given in (("full", rows), ("empty", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(given, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        found = corpus_pipeline.run(spark, folder)
        assert found.columns == ["doc_id", "text", "lang", "source", "size", "uses", "row", "sources", "size_", "uses_"]
        kept = found.collect()
        assert len(kept) == len({r.doc_id for r in kept}) == len(given) // 2
        assert all(r.size == f"size {r.row}" and r.uses == {"x": r.row} for r in kept)
