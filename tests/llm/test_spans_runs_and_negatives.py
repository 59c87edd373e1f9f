"""Periodic runs, hard negatives and personal data on small invented rows, against brute-force versions."""

import random

import numpy as np
import pytest

from filmlake.llm.hard_negatives import mine
from filmlake.llm.periodic_runs import find_runs, runs_of
from filmlake.llm.personal_data import find_personal_data
from filmlake.llm.queries import negative_report, personal_data_report, run_report


def plain_runs(w):
    """(start, length, period) of all runs, by trying every period at every place; the shortest period comes first."""
    found = {}
    for p in range(1, len(w) // 4 + 1):
        start = 0
        while start + p < len(w):
            end = start
            while end + p < len(w) and w[end] == w[end + p]:
                end += 1
            if end + p - start >= max(6, 4 * p):
                found.setdefault((start, end + p - start), p)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_brute_force():
    r = random.Random(1)
    for _ in range(1500):
        w = [r.randrange(r.choice([1, 2, 3])) for _ in range(r.randint(0, 50))]
        if w and r.random() < 0.6:
            a, p = r.randrange(len(w)), r.randint(1, 9)
            w = [w[i] if i < a else w[min(a + (i - a) % p, len(w) - 1)] for i in range(len(w))]
        assert runs_of(np.array(w, np.int64)) == plain_runs(w)


def test_runs_of_documents(spark):
    texts = {1: "x " + "a b " * 5 + "y", 2: None, 3: "", 4: "so so so so so", 5: "no\tno\nno no no no end", 6: "w " * 30_000}
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()] + [(1, texts[1], 7)], "doc_id long, text string, periodic int")
    rows = find_runs(docs).collect()
    got = {r.doc_id: ([tuple(x) for x in r.periodic.runs], r.periodic.text) for r in rows}
    assert len(rows) == 7 and got == {
        1: ([(1, 10, 2)], "x a b y"), 2: ([], ""), 3: ([], ""), 4: ([], "so so so so so"), 5: ([(0, 6, 1)], "no end"), 6: ([(0, 30_000, 1)], "w"),
    }
    report = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(docs).collect()}
    assert report[1] == (1, 1, 10, 2, 5000) and report[2] == (0, None, None, None, None) and run_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [False, True])
def test_negatives_match_brute_force(spark, common):
    r = random.Random(2)
    vector = lambda: [3.0] * 5 if common and r.random() < 0.4 else [float(r.randint(-9, 9)) for _ in range(5)]
    rows = [(i, r.randrange(3), vector()) for i in range(700)]
    odd = [(700, None, [1.0] * 5), (750, 1, None), (751, 1, [None] * 5), (752, 1, [float("nan")] * 5), (753, 1, [9.0, 9.0]), (754, 1, []), (None, 1, [1.0] * 5)]
    got = negative_report(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")).collect()
    want = []
    for anchor, label, v in rows[::50]:
        scores = sorted((-sum(a * b for a, b in zip(v, x)), i, other) for i, other, x in rows if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scores if other != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            want += [(anchor, positive, k + 1, i, -score, s) for k, (i, s) in enumerate(near)]
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_negatives_of_no_rows(spark):
    assert mine(*[spark.createDataFrame([], "vec_id long, label int, embedding array<float>")] * 2).count() == 0


# Made-up personal data for the tests.
NUMBERS = {
    "write to jo.d@mail.example.org, or a@b.c_d@e.f!": [("email", 9, 30), ("email", 35, 40), ("email", 40, 46)],
    "é 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5": [("ip", 2, 12), ("ip", 32, 39)],
    "card 4111 1111-1111 1111, not 4111111111111112": [("card", 5, 24)],
    "+1 (017) 555-7713. +12 34": [("phone", 0, 17)],
    "nothing here": [],
}


def test_strict_rules(spark):
    docs = spark.createDataFrame([*enumerate(NUMBERS), (90, None), (91, ""), (91, "a@b.cd"), (92, "x" * 200_000 + "1" * 200_000)], "doc_id int, text string")
    none = spark.createDataFrame([], "kind string, candidate string, before string, after string, is_personal boolean")
    rows = find_personal_data(docs, none).collect()
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows if r.doc_id != 91}
    assert got == dict(enumerate(NUMBERS.values())) | {90: [], 92: []} and sorted(len(r.spans) for r in rows if r.doc_id == 91) == [0, 1]
    first = personal_data_report(docs, none).where("doc_id = 0").first()
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone, first.spans) == (3, 0, 0, 0, "email:9:30,email:35:40,email:40:46")
    assert find_personal_data(docs.limit(0), none).count() == 0


def test_trees_find_other_forms(spark):
    r = random.Random(3)
    digits = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    labelled = []
    for _ in range(300):
        labelled.append(("phone", f"{digits(3)}-{digits(3)}-{digits(4)}", "please call ", " today", True))
        labelled.append(("phone", f"{r.randint(1900, 2050)}-{r.randint(10, 12)}-{r.randint(10, 28)}", "finished on ", " or so", False))
    labelled = spark.createDataFrame(labelled, "kind string, candidate string, before string, after string, is_personal boolean")
    docs = spark.createDataFrame([(1, "please call 206-555-0143 today"), (2, "finished on 2031-11-17 or so")], "doc_id int, text string")
    got = {x.doc_id: [(s.kind, s.start, s.end, s.strict) for s in x.spans] for x in find_personal_data(docs, labelled).collect()}
    assert got == {1: [("phone", 12, 24, False)], 2: []}
