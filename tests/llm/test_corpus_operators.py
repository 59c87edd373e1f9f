"""Corpus operators on small invented tables with nulls, empty texts, repeated rows, ties and clashing columns."""

import random
from collections import Counter
from math import log10
from time import process_time

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_lines, keep_one_of_each_group, mix_sources
from filmlake.llm.decontamination import mark_contaminated
from filmlake.llm.language import identify
from filmlake.llm.line_dedup import SEGMENT, _segments, _unpacked, drop_repeated_lines
from filmlake.llm.main_text import extract, page_blocks
from filmlake.llm.mixing import mix
from filmlake.llm.near_duplicates import near_duplicate_groups
from filmlake.llm.neighbours import nearest
from filmlake.llm.ngram_model import score
from filmlake.llm.quality import judge_texts, weigh_sites
from filmlake.llm.secrets import candidates, known_words, scan

DOCS = "doc_id long, text string, lang string, source string, score double, found string"


def table(spark, rows):
    """Documents with two extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, lang, s, 1.5, "x") for i, t, lang, s in rows], DOCS)


def prose(seed, words=60):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(words))


def test_near_duplicates_follow_links_and_keep_odd_rows(spark):
    a, b = prose(1, 100).split(), prose(2, 100)
    near, nearer = a[:-6] + ["other"] * 6, a[:-12] + ["other"] * 12
    rows = [(5, " ".join(a)), (3, " ".join(near).upper()), (9, " ".join(nearer)), (1, b), (7, b), (8, "two words"), (6, "TWO\twords"), (4, None), (2, ""), (None, b)]
    got = near_duplicate_groups(table(spark, [(i, t, None, None) for i, t in rows])).collect()
    assert {r.doc_id: r.component_id for r in got} == {5: 3, 3: 3, 9: 3, 1: 1, 7: 1, 8: 6, 6: 6, 4: 4, 2: 2, None: None}
    assert {r.doc_id for r in got if r.kept} == {3, 1, 6, 4, 2, None}
    assert {r.doc_id: r.n_shingles for r in got}[8] == 1


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(spark, keep_first):
    rows = [(i, f"own {i}\n Shared LINE\t\n\nshared line", None, None) for i in range(4)] + [(9, None, None, None), (10, "", None, None), (11, "rare\nrare", None, None)]
    docs = table(spark, rows)
    got = {r.doc_id: r.lines for r in drop_repeated_lines(docs, documents=4, keep_first=keep_first, megabytes=1).collect()}
    assert [got[i].text for i in (1, 2, 3)] == ["own 1\n", "own 2\n", "own 3\n"] and got[1].n_lines == 4 and got[1].n_dropped == 2
    assert got[0].text == (rows[0][1] if keep_first else "own 0\n")
    assert (got[9].text, got[9].n_lines, got[9].n_dropped) == ("", 1, 0) and got[10].text == "" and got[11].n_dropped == 0
    assert drop_repeated_lines(docs.limit(0), megabytes=1).count() == 0


def test_filters_of_few_lines_are_small_on_their_way():
    once, again = np.zeros((2, 8 * SEGMENT), np.uint8)
    once[::5000], again[::70_000] = 4, 1
    rows = list(_segments(once, again))
    assert sum(row.nbytes for row in rows) < len(once) / 20
    for name, bits in (("once", once), ("again", again)):
        assert np.array_equal(np.concatenate([_unpacked(row[name][0].as_py()) for row in rows]), bits)


def test_contamination_marks_every_occurrence(spark):
    items = [(1, " ".join("abcdefghijkl")), (2, "Short item!"), (2, "Short item!"), (3, None), (4, "...")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, "x A-b c d e f g h i j, y", None, None), (2, "a b c d e f g h i", None, None), (3, "short item short ITEM", None, None), (4, None, None, None)]
    for size in (1 << 20, 30):  # all windows at once, and a few at a time
        got = {r.doc_id: r.found for r in mark_contaminated(table(spark, rows), bench, block_bytes=size).collect()}
        assert [(got[i].n_words, got[i].n_hit, got[i].n_items, got[i]["items"]) for i in (1, 2, 3, 4)] == [
            (12, 10, 1, ["1"]), (9, 0, 0, []), (4, 4, 1, ["2"]), (0, 0, 0, [])
        ]


def test_mix_meets_targets(spark):
    r = random.Random(3)
    rows = [(i, " ".join(["w"] * r.randint(1, 40)), None, r.choice(["a", "b", "c", None])) for i in range(400)]
    rows += [(900, None, None, "a"), (901, "", None, "b"), (902, "tiny", None, "d")]
    got = mix(table(spark, rows)).collect()
    words, taken = Counter(), Counter()
    for x in got:
        words[x.source] += x["size"]
        taken[x.source] += x["size"] * x.copies
        assert 0 <= x.copies <= 3 and (x["size"] > 0 or x.copies == 1)
    targets = {x.source: x.target for x in got}
    assert len(got) == len(rows) and targets["d"] <= 3 * words["d"]
    assert sum(targets.values()) == pytest.approx(sum(words.values()))
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] + 2 for s in words)


def test_neighbours_match_brute_force(spark):
    r = random.Random(5)
    rows = [(i, [r.choice([-1.0, 0.0, 0.5, 2.0]) for _ in range(6)]) for i in range(90)]
    rows += [(100, None), (101, [0.0] * 6), (102, [float("nan")] + [1.0] * 5), (103, [None] + [1.0] * 5), (104, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(vectors.where("vec_id % 10 = 0"), vectors, k=7, query_rows=4, candidate_rows=16).orderBy("query_id", "rank").collect()
    good = {i: v for i, v in rows[:90] if any(v)}
    want = []
    for q in sorted(i for i in good if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert [tuple(x) for x in got] == want


def test_language_and_quality_on_held_out_texts(spark):
    words = {"xa": "the and of that with".split(), "xb": "der und das nicht mit".split()}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(words[lang], k=20))
    learn = table(spark, [(i, text(lang, i), lang, None) for i in range(60) for lang in words] + [(900, None, "xa", None), (901, "?", None, None)])
    asked = table(spark, [(1, text("xa", 998), None, None), (2, text("xb", 999), None, None), (3, None, None, None), (4, "1234 !", None, None)])
    got = {r.doc_id: r.language for r in identify(asked, learn).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["xa", "xb", "und", "und"] and got[1].score > 0.5

    rows = [(i, text("xa", i) + (" moron" if i % 3 == 0 else ""), "xa", None if i % 2 else "s") for i in range(200)] + [(900, None, None, None)]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(100)] + [(150, None, None)], "doc_id long, quality int, toxic int")
    docs = table(spark, rows)
    judged = weigh_sites(judge_texts(docs, labels)).collect()
    assert len(judged) == 201 and all(r.judged.kept == (r.doc_id % 3 != 0) for r in judged if 100 <= r.doc_id < 200)
    assert all(r.judged.kept for r in weigh_sites(judge_texts(docs, labels.limit(0))).collect())


def test_language_model_counts_and_prefers_seen_order(spark):
    rows = [(i, "one two three four", None, None) for i in range(30)] + [(90, "One two three four", None, None), (91, "four three two one", None, None), (92, None, None, None), (93, "new", None, None)]
    got = {r.doc_id: r for r in score(table(spark, rows), F.col("doc_id") < 30, F.col("doc_id") % 5 == 0).collect()}
    assert (got[90].n_tokens, got[90].n_known, got[90].train_tokens) == (5, 5, 150)
    assert got[90].score > got[91].score and got[92].n_tokens == 1 and got[93].n_known == 1
    assert got[93].base_score == pytest.approx(log10(1 / 156) + log10(31 / 156))
    assert score(table(spark, rows[:3]), F.lit(False), F.lit(False)).first().score == 0


def test_page_text(spark):
    page = '<nav><ul><li><a href="/">Home</a></ul></nav><article><h1>A &amp; B</h1><p>First  long\nsentence, here.<p>More.</article><footer>&copy; me</footer>'
    assert [t for t, _ in page_blocks(page + "<!-- cut <p>off")] == ["Home", "A & B", "First long sentence, here.", "More.", "© me"]
    text = "A & B\nFirst long sentence, here.\nMore."
    labelled = spark.createDataFrame([(page, text)] * 20, "html string, text string")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    got = {r.page_id: r.main_text for r in extract(pages, labelled).collect()}
    assert got[1] == text and not got[2] and got[3] == ""


def test_secret_scan(spark):
    # Made-up credentials for the test.
    r = random.Random(8)
    value = lambda: "".join(r.choice("0123456789abcdef") for _ in range(32))
    labelled = [(value(), None, [None, "key", None], True) for _ in range(40)] + [(value(), None, ["in", "commit", None], False) for _ in range(40)]
    labelled = spark.createDataFrame(labelled, "candidate string, path string, near array<string>, is_secret boolean")
    rows = [(1, f"my key {value()} end", None, "a"), (2, f"in commit {value()}", None, None), (3, None, None, None), (4, "", None, None), (5, "no candidate", None, "a")]
    got = {x.doc_id: (x.nth, x.is_secret) for x in scan(table(spark, rows), labelled).collect()}
    assert got == {1: (2, True), 2: (2, False)}
    assert scan(table(spark, rows), labelled.limit(0)).where("is_secret").count() == 2


def test_one_of_many_equal_documents_survives(spark):
    text = prose(4) + "\n" + prose(5)
    docs = table(spark, [(i, text, None, None) for i in range(3, 15)] + [(1, prose(6), None, None)])
    left = keep_one_of_each_group(spark, drop_lines(spark, docs, ""), "").collect()
    assert {r.doc_id: r.text for r in left} == {3: text, 1: prose(6)} and len(left) == 2


def test_rows_with_shared_or_missing_ids_stay_apart(spark):
    texts = [prose(i) for i in range(20, 26)]
    docs = table(spark, [(5, texts[0], None, "a")] * 3 + [(5, texts[1], None, "a"), (None, texts[2], None, "a"), (None, texts[2], None, "a"), (None, texts[3], None, "b"), (8, texts[4], None, "b")])
    left = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in left) == sorted(texts[:5])
    mixed, sizes = mix_sources(spark, docs, ""), mix(docs).collect()
    times = Counter(r.text for r in mixed.collect())
    assert sum(times.values()) == sum(r.copies for r in sizes)
    assert all(times[t] <= 3 * n for t, n in Counter(r.text for r in docs.collect()).items())
    assert times[texts[2]] + times[texts[3]] > 0


def test_neighbours_of_repeated_vectors(spark):
    rows = [(0, [1.0, 0.0])] * 6 + [(i, [1.0 - i / 100, 0.5]) for i in range(1, 40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(vectors.where("vec_id = 0"), vectors, k=5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_assigned_values_are_candidates(spark):
    # Made-up credentials for the test.
    texts = {
        "password: Tr0ub4dor&3!x, then": "Tr0ub4dor&3!x", "set DB_PASSWORD=hunter2 now": "hunter2", 'my token = "qwxzkj";': "qwxzkj",
        '{"api_key":"a.b%c","n":1}': "a.b%c", "Authorization: Bearer abc.def": "abc.def", "secret := 'x y": "x", "no keys here": None,
    }
    got = candidates(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.candidate for r in got} == {i: v for i, v in enumerate(texts.values()) if v} and len(got) == 6
    assert {r.doc_id: r.near[3] for r in got}[1] == "db_password="


def test_known_words_depend_on_their_share(spark):
    found = spark.createDataFrame([("rare123",)], "candidate string")
    for docs, times, known in ((30_000, 30, 0), (1_000, 10, 1)):
        texts = spark.range(docs).select(F.when(F.col("id") < times, "a rare word").otherwise("a word").alias("text"))
        assert known_words(texts, found).count() == known


def test_documents_left_without_words_go(spark):
    docs = table(spark, [(i, "shared a\n\n\nshared b", None, None) for i in range(12)] + [(20, "own", None, None), (21, "", None, None)])
    left = {r.doc_id: r.text for r in drop_lines(spark, docs.withColumns({"lines": F.lit(1), "drops": F.lit(2)}), "").collect()}
    assert left == {0: "shared a\n\n\nshared b", 20: "own", 21: ""}


@pytest.mark.parametrize("part", ["<a ", "<div>x", '<p title="x>y ', "<!", "<b><li>x</li>", "<p a='\">", "<", '<i class="k">'])
def test_damaged_pages_take_linear_time(part):
    start = process_time()
    page_blocks("<p>first</p>" + part * (1_000_000 // len(part)))
    assert process_time() - start < 60
