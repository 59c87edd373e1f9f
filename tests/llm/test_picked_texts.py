"""Near-duplicates move only the texts they compare, and find the same groups however their lists are cut."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_sources
from filmlake.llm import mixing, near_duplicates
from filmlake.llm.shared import maybe_with, only_with, only_without
from filmlake.store import stored


def test_few_rows_without_a_key_are_moved(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.concat(F.lit("d"), "id")).alias("doc_id"))
    keys = stored(rows.where("substring(doc_id, 2) % 50 = 0"))
    picked = maybe_with(rows, keys, "doc_id")
    assert picked.join(keys, "doc_id", "left_semi").count() == keys.count() == 399
    assert picked.count() < 399 + 20_000 / 16
    assert only_with(rows, keys, "doc_id").count() == 399
    assert only_with(rows, stored(keys.limit(0)), "doc_id").count() == 0


def test_rows_without_a_key_all_stay(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") > 0, F.concat(F.lit("d"), "id")).alias("doc_id"))
    keys = stored(rows.where("substring(doc_id, 2) % 50 = 0"))
    left = sorted(r.doc_id or "" for r in only_without(rows, keys, "doc_id").collect())
    assert left == sorted(["", *(f"d{i}" for i in range(1, 5_000) if i % 50)])
    assert only_without(rows, stored(keys.limit(0)), "doc_id").count() == 5_000


@pytest.mark.parametrize("together", [100_000, 7])
def test_mixing_leaves_texts_where_they_are(spark, monkeypatch, together):
    monkeypatch.setattr(mixing, "NUMBERED_TOGETHER", together)
    r = random.Random(4)
    rows = [(i, " ".join(["w"] * r.randint(0, 9)), r.choice(["a", "b", None])) for i in range(300)] + [(300, None, "a")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = mix_sources(spark, docs, "")
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        got = Counter(x.doc_id for x in mixed.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert got == Counter({x.doc_id: x.copies for x in mixing.mix(docs).collect() if x.copies})


@pytest.mark.parametrize("tile", [2000, 3])
def test_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    r = random.Random(12)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    texts = []
    for _ in range(4):
        text = [word() for _ in range(120)]
        for _ in range(9):
            # Each text differs from an earlier one of its family in one stretch, so links form chains.
            text = list(r.choice(texts[-3:]) if texts and r.random() < 0.5 else text)
            at, n = r.randrange(100), r.choice([3, 8, 20])
            text[at : at + n] = [word() for _ in range(n)]
            texts.append(text)
    order = r.sample(range(100), len(texts))
    sets = {i: {tuple(t[k : k + 5]) for k in range(len(t) - 4)} for i, t in zip(order, texts)}
    label = {i: i for i in order}
    for _ in order:
        for i in order:
            label[i] = min(label[j] for j in order if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in zip(order, texts)], "doc_id long, text string")
    got = {x.doc_id: x.component_id for x in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == label and 4 < len(set(label.values())) < len(order)
