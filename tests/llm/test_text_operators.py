"""Text operators against plain computations on small rows; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricepanel.llm import (
    chat_windows, components, decontaminate, languages, ngram_join, page_text, passages, quality_lines, source_mix, target_likelihood, token_counts,
)

SCHEMA = "doc_id long, text string, source string"


def words(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = words(200, 1)
    rows = [
        (1, long, "a"), (2, long, "b"), (3, long.replace(long.split()[100], "changed"), "a"), (4, words(200, 2), None), (5, None, "a"), (6, "", "b"),
        (7, " \n\t", "b"), (8, "one", "a"), (9, "one", "a"), (10, words(80, 3) + "\n" + " ".join(long.split()[20:80]) + "\n" + words(80, 4), "c"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_share_a_component(docs, nothing):
    found = {r.doc_id: r.component_id for r in ngram_join.link_components(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
    assert ngram_join.link_components(nothing).count() == 0


def test_cell_links_equal_all_pairs():
    """Chains, groups and single sets: the same components as from comparing every pair."""
    pick = np.random.default_rng(3)
    for trial in range(60):
        bases = [np.unique(pick.integers(-2**63, 2**63 - 1, pick.integers(1, 60))) for _ in range(6)]
        sets = []
        for _ in range(pick.integers(2, 70)):
            base = bases[pick.integers(6)]
            kept = base[pick.random(len(base)) > pick.choice([0, 0.1, 0.3])]
            sets.append(np.unique(np.concatenate([kept, pick.integers(-2**63, 2**63 - 1, pick.integers(0 if len(kept) else 1, 5))])))
        ids = list(range(len(sets)))
        expected = list(ids)
        for i in ids:
            for j in range(i):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 4 * both >= 3 * (len(sets[i]) + len(sets[j]) - both):
                    expected = [expected[j] if e == expected[i] else e for e in expected]
        found = list(ids)
        for a, b in ngram_join.link_sets(ids, ids, sets):
            found = [found[a] if f == found[b] else f for f in found]
        assert len(set(zip(expected, found))) == len(set(expected)) == len(set(found))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (60, 60)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(21)}, 40: 40, 50: 40}


def test_blocks_of_a_large_cell_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CELL_SHINGLES", 400)
    base = words(60, 5).split()
    rows = [(i, " ".join(base[:-1] + [f"end{i}"]), "a") for i in range(40)]
    found = ngram_join.link_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in found} == {0}


def test_repeated_passage_is_found_and_cut(docs, nothing):
    found = passages.find_passages(docs)
    spans = {(r.doc_id, r.other_id): r for r in found.collect()}
    assert {one for one, _ in spans} == {2, 3, 10}
    text = {r.doc_id: r.text for r in docs.collect()}
    ten = next(r for (one, _), r in spans.items() if one == 10)
    assert text[10][ten.start:ten.end] == " ".join(text[1].split()[20:80])
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left[2] == "" and left[1] == text[1] and left[4] == text[4] and left[5] is None
    assert left[10] == text[10][:ten.start] + text[10][ten.end:]
    assert passages.find_passages(nothing).count() == 0


def test_like_passages_always_share_a_seed():
    pick, missed, like = random.Random(8), 0, 0
    for trial in range(1500):
        passage = words(pick.choice([50, 51, 60, 90]), 1000 + trial).split()
        edited = list(passage)
        for _ in range(pick.randint(1, 3)):
            at = pick.randrange(len(edited))
            edited[at:at + 1] = pick.choice([["edit"], [], [edited[at], "more"]])
        texts = [" ".join([words(30, 5000 + 2 * trial + i), *part, words(30, 9000 + 2 * trial + i)]) for i, part in enumerate((passage, edited))]
        split = passages.split_words(pa.array(texts))
        hashes, offsets = passages.shingle_hashes(passages.word_hashes(split, lower=True), split.first, 5)
        keys, owner, _ = passages.seeds(hashes, offsets)
        if passages.common_passages(hashes[offsets[1]:], hashes[:offsets[1]]):
            like += 1
            missed += not set(keys[owner == 0]) & set(keys[owner == 1])
    assert like > 500 and missed == 0


def test_passage_behind_many_variants_is_found(spark):
    """Two late documents share 60 words; earlier ones hold variants that are too unlike."""
    base = words(60, 50).split()
    variants = [[f"edit{n}" if i in (5 + n % 9, 18 + n % 7, 31 + n % 9, 45 + n % 8) else w for i, w in enumerate(base)] for n in range(40)]
    rows = [(n, " ".join([words(40, 100 + n), *text, words(40, 200 + n)]), "a") for n, text in enumerate([*variants, base, base])]
    found = {(r.doc_id, r.other_id): r.n_words for r in passages.find_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.get((41, 40)) == 60


def test_repetitive_passages_count_where_their_order_agrees(spark):
    line, run = words(20, 30), " ".join(["again"] * 60)
    own = [words(60, 31 + i) for i in range(5)]
    rows = [(1, f"{own[0]} {line} {line} {line}", "a"), (2, f"{own[1]} {line} {line} {line}", "a"), (3, f"{own[2]} {run}", "a"), (4, f"{run} {own[3]}", "a"),
            (5, f"{own[4]} {' '.join([words(20, 40)] * 4)}", "a"), (6, f"{words(60, 41)} {words(20, 40)} {words(60, 42)}", "a")]
    found = passages.find_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.other_id, r.n_words) for r in found} == {(2, 1, 60), (4, 3, 60)}


def test_edit_distance_and_leaks(spark, docs):
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        return min(row), row.index(min(row))

    pick = random.Random(6)
    for _ in range(300):
        item, text = ("".join(pick.choices("abc", k=n)) for n in (pick.randint(1, 8), pick.randint(0, 12)))
        assert decontaminate.best_match(item, text) == plain(item, text)
    part = " ".join(words(200, 2).split()[30:60])
    items = spark.createDataFrame([(1, part[:50] + "x" + part[51:]), (2, words(30, 9)), (3, None), (4, " ")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_items(docs, items).collect()] == [(4, 1, 1)]


def test_mix_meets_targets(spark, nothing):
    rows = [(i, words(5 + i % 9, i), "abc"[i % 3] if i % 10 else None) for i in range(900)]
    given = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "array(source) AS sources")
    taken, target = {}, {}
    source = {i: s for i, _, s in rows}
    found = source_mix.mix_sources(given).collect()
    for r in found:
        assert r.taken <= 2 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 14 for s in target)
    assert sorted(found) == sorted(source_mix.mix_sources(given).collect())
    assert source_mix.mix_sources(nothing.selectExpr("*", "array(source) AS sources")).count() == 0


def test_flow_uses_overlap_before_repeating():
    routed = source_mix.route_words({"a": (["a"], 10), "ab": (["a", "b"], 10)}, {"a": 10, "b": 10})
    assert routed == {"a": 10, "ab": 10}


def test_base_measures(spark, docs):
    text = "a b c d a b c\na b c d a b c\n\nz # |"
    row = target_likelihood.judge(spark.createDataFrame([(1, text)], "doc_id long, text string"), docs.limit(0)).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (17, 17, 2, 1, 14)
    assert row.base_failed and not row.kept
    assert {r.doc_id for r in target_likelihood.keep(docs, docs.where("doc_id = 1")).collect()} >= {1, 2}


def test_verdict_does_not_depend_on_being_trusted(spark):
    """Texts of one kind are kept at like rates, and texts of another kind go, in a collection of 120."""
    plain = [(i, " ".join(random.Random(i).choices(words(100, 70).split(), k=80))) for i in range(100)]
    odd = [(100 + i, " ".join(random.Random(i).choices(words(100, 71).split(), k=80))) for i in range(20)]
    given = spark.createDataFrame(plain + odd, "doc_id long, text string").withColumn("row", F.lit(1))
    kept = {r.doc_id for r in target_likelihood.judge(given, given.where("doc_id < 50")).where("kept").collect()}
    assert len(kept & set(range(50))) >= 48 and len(kept & set(range(50, 100))) >= 48 and not kept & set(range(100, 120))
    assert {r.doc_id for r in target_likelihood.keep(given, given.where("doc_id < 50")).collect()} == kept


def test_windows_read_back(spark):
    marks = "</s>[INST] \\<|user|>\\\\ [/INST]<"
    rows = [(1, 0, "system", marks), *[(1, i, "user" if i % 2 else "assistant", marks + words(150, i)) for i in range(1, 12)], (2, None, None, None)]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(given)
    assert windows.where("conv_id = 1").count() > 1
    one = chat_windows.read_back(windows).where("conv_id = 1").first()
    turns, targets = "".join(f"{r[2]}\n{r[3]}\n" for r in rows[:-1]), "".join(r[3] for r in rows if r[2] == "assistant")
    assert one.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (one.n_turns, one.loss_chars, one.loss_sha256) == (12, len(targets), hashlib.sha256(targets.encode()).hexdigest())


@pytest.mark.parametrize("system", [0, 40, 500, 900])
def test_windows_keep_the_budget(spark, system):
    """Only a turn that is too long by itself, or beside the system turn, may exceed it."""
    pick = random.Random(system)
    sizes = {c: [system] * (system > 0) + [pick.choice([5, 60, 370, 900, 1500]) for _ in range(12)] for c in range(12)}
    rows = [(c, i, "system" if system and not i else "user", " ".join(["word"] * n)) for c, turns in sizes.items() for i, n in enumerate(turns)]
    found = chat_windows.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    lead = system + 3 if system else 0
    for r in found:
        assert r.over_budget == (r.n_tokens > 1024)
        assert not r.over_budget or r.n_turns == 1 + bool(system)
        assert r.n_tokens > lead
    assert sum(r.n_turns - r.n_repeated for r in found) == len(rows)
    assert any(r.n_repeated > bool(system) for r in found)


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b", "it's 12 o'clock\n\n  x\t", "é日本 ß z", "x<|endoftext|> y", "tail ", "naïve, café.", words(50, 1), "a\x1c b \x85c", "🙂 🙂🙂"]
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    library = Tokenizer.from_file(path)
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_languages(spark, nothing):
    kinds = {"en": "the cat and the dog of this house", "de": "der hund und die katze in dem haus", "fr": "le chat et le chien dans la maison"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 6)), k) for i, (k, t) in enumerate(list(kinds.items()) * 30)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, kinds["de"]), (2, kinds["fr"]), (3, None), (4, "12 !"), (5, "½ ² ①")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in languages.predict(asked, model).collect()} == {1: "de", 2: "fr", 3: "und", 4: "und", 5: "und"}
    assert languages.fit(nothing.selectExpr("*", "source AS lang")).languages == []


def test_page_text():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy</div><article><h1>Head &amp; tail</h1>"
            "<p><b>One  long\nparagraph of text.<br><p>Two</p><div class=comments><p>I like it</p></div><script>var a='</p>';</script></article><footer>End</footer>")
    assert page_text.extract(page) == "Head & tail\nOne long paragraph of text.\nTwo"
    assert page_text.extract(None) == page_text.extract("") == "" and page_text.extract("just text") == "just text"


def test_wrappers_named_like_page_furniture_keep_the_article():
    text = "<p>" + words(60, 60) + "</p>"
    comments = "<div class=comments><p>" + words(20, 61) + "</p></div>"
    for wrapper in ("<form id=aspnetForm>{}</form>", "<div class='has-sidebar'>{}</div>", "<div class=no-comments>{}</div>"):
        for inner in (f"<article>{text}</article>{comments}", f"<div>{text}</div>{comments}"):
            assert page_text.extract("<body><nav><a href=x>Menu</a></nav>" + wrapper.format(inner) + "<footer>End</footer></body>") == words(60, 60)


def test_article_text_survives_odd_names_and_markup():
    one, two, three = (words(40, 70 + i) for i in range(3))
    widgets = f"<article><div class=elementor-widget><p>{one}</p></div><div class='elementor-widget'><p>{two}</p></div></article>"
    assert page_text.extract(f"<body><nav>Menu</nav>{widgets}</body>") == f"{one}\n{two}"
    assert page_text.extract(f"<article><p class=text-navy>{one}</p><p class=market-share>{two}</p></article>") == f"{one}\n{two}"
    assert page_text.extract(f"<article><p>{one}</p><svg class=i /><p>{two}</p><svg><path d=x></svg><p>{three}</p></article>") == f"{one}\n{two}\n{three}"
    whole = f"<article><div class=widget><p>{one}</p></div><div class=widget><p>{two}</p></div></article>"
    assert page_text.extract(whole) == f"{one}\n{two}"
    beside = f"<body><nav><a href=x>Menu</a></nav><div><h1>Head</h1><div><p>{one}</p><p>{two}</p><p>{three}</p></div></div><footer>End</footer></body>"
    assert page_text.extract(beside) == f"Head\n{one}\n{two}\n{three}"


def test_named_page_furniture_is_left_out():
    text = words(60, 80)
    for name in ("site-footer", "cookie-banner", "related-posts", "share-buttons", "post-comments", "widget", "ad-slot", "main-nav", "sidebar widget-area",
                 "newsletter-signup"):
        assert page_text.extract(f"<article><p>{text}</p><div class='{name}'><p>Other words here</p></div></article>") == text


@pytest.mark.parametrize("piece", ["a <b ", "<b>", "<b x='", "<svg>", "<!a ", "<div>", "</i>", "<p><b>", "<li>x", "<!--", '<a "'])
def test_broken_markup_takes_linear_time(piece):
    started = time.process_time()
    page_text.extract(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 30


def test_line_quality(spark, docs, nothing):
    good = [(i, "\n".join(words(12, 10 * i + k) for k in range(3))) for i in range(60)]
    bad = [(100 + i, re.sub(r"(\w)\b", r"\1$$$", text)) for i, text in good]
    given = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad if i % 4], "doc_id long, quality int")
    found = quality_lines.score(given, quality_lines.fit(given, labels)).collect()
    assert all(r.predicted == (r.doc_id < 100) for r in found if r.doc_id % 4 == 0)
    assert quality_lines.score(docs, quality_lines.fit(nothing, labels)).count() == 10
    features, first, size = quality_lines.line_features(pa.array(["a\n", None, "b"]))
    assert first.tolist() == [0, 2, 3, 4] and len(features) == len(size) == 4
