"""Token files against the tokenizers library; all texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricepanel.llm import token_files
from pricepanel.session import new_run_dir

ROWS = [
    (5, "It's the cafe's CAFÉ, isn't it?  3rd try\t\n\nend."), (None, "no key"), (3, None), (4, ""), (2, " \n "), (9, "<|endoftext|> inside<|endoftext|>."),
    (7, "ΟΔΥΣΣΕΥΣ İstanbul été ½ ①"), (8, "a b c\u0085d" + "x" * 500), (6, "same"), (6, "same"), (6, "other"), (10, "word, " * 5000),
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_the_ids_of_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in ROWS], "doc_id long, text string, file string, start int").repartition(3)
    out = new_run_dir(spark, "tokens")
    token_files.write_tokens(docs, path, out, end_id=1)
    found = sorted(token_files.read_tokens(spark, out).collect(), key=lambda r: r.start)
    texts = sorted((k or 0, library.encode(t or "", add_special_tokens=False).ids + [1]) for k, t in ROWS)
    assert sorted((r.key or 0, r.ids) for r in found) == texts
    assert [r.key for r in found] == sorted([k for k, _ in ROWS], key=lambda k: k or 0)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    sums = {r.start: r.ids_crc32 for r in token_files.checksums(token_files.read_tokens(spark, out)).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found}


def test_lengths_are_read_without_ids_and_keys_are_pushed_down(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = new_run_dir(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame(ROWS, "doc_id long, text string"), path, out)
    lengths = token_files.read_tokens(spark, out).where("key = 5").select("key", "n_tokens")
    plan = lengths._jdf.queryExecution().explainString(lengths._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(key,5)" in plan and "ids:array" not in plan
    assert lengths.count() == 1


def test_empty_table(spark):
    out = new_run_dir(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), out)
    assert token_files.checksums(token_files.read_tokens(spark, out)).count() == 0
