"""Periodic runs against a comparison of every word with every other; all texts are made up for the tests."""

import random

import numpy as np

from pricepanel.llm import periodic_runs


def every_run(words, shortest=periodic_runs.SHORTEST_RUN):
    """All runs by definition: (start, length, period) by start and period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(pick):
    words = [pick.choice("abcd"[:pick.randint(1, 4)]) for _ in range(pick.randint(0, 90))]
    for _ in range(pick.randint(0, 3) if words else 0):
        start, period = pick.randrange(len(words)), pick.randint(1, 30)
        for i in range(start, min(len(words), start + period * pick.randint(2, 5))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_those_found_by_definition():
    pick = random.Random(3)
    for _ in range(1500):
        texts = [looping_text(pick) for _ in range(pick.randint(1, 3))]
        first = np.cumsum([0] + [len(t) for t in texts])
        expected = [(start + at, length, period) for at, t in zip(first.tolist(), texts) for start, length, period in every_run(t)]
        words = np.array([ord(w) for t in texts for w in t], np.uint64)
        found = periodic_runs.find_runs(words, np.repeat(np.arange(len(texts)), np.diff(first)))
        assert [tuple(r) for r in found.tolist()] == expected


def test_one_repeated_word_gives_one_run():
    assert periodic_runs.find_runs(np.zeros(200_000, np.uint64), np.zeros(200_000, int)).tolist() == [[0, 200_000, 1]]


def test_collapsed_texts(spark):
    rows = [(1, "start " + "stuck  phrase\n" * 8 + "end"), (2, None), (3, ""), (4, " \t\n"), (5, "no loop here"), (5, "no loop here"), (None, "é " * 20)]
    docs = spark.createDataFrame([(k, t, 7) for k, t in rows], "doc_id long, text string, runs int").repartition(2)
    found = periodic_runs.collapse_runs(docs)
    by_id = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert found.count() == len(rows)
    assert by_id == {1: ([(1, 16, 2)], "start stuck phrase end"), 2: ([], ""), 3: ([], ""), 4: ([], ""), 5: ([], "no loop here"), None: ([(0, 20, 1)], "é")}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(found).collect()}
    assert (digests[1].n_runs, digests[1].start, digests[1].length, digests[1].period, digests[1].exponent_milli) == (1, 1, 16, 2, 8000)
    assert digests[2].start is None and digests[2].runs_sha256 is not None
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
