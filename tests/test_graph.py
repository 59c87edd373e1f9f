"""Graph operators against brute-force breadth-first search on small invented link tables."""

from collections import defaultdict, deque

from filmlake.operators.graph import connected_components, distances_from


def _brute_hops(links, source):
    by_person, by_item = defaultdict(set), defaultdict(set)
    for p, i in links:
        by_person[p].add(i)
        by_item[i].add(p)
    hops, q = {source: 0}, deque([source])
    while q:
        p = q.popleft()
        for i in by_person[p]:
            for o in by_item[i]:
                if o not in hops:
                    hops[o] = hops[p] + 1
                    q.append(o)
    return hops


def _brute_components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    label = {}
    for n in sorted(adj):
        if n in label:
            continue
        comp, q = {n}, deque([n])
        while q:
            for m in adj[q.popleft()]:
                if m not in comp:
                    comp.add(m)
                    q.append(m)
        for m in comp:
            label[m] = min(comp)
    return label


LINKS = [
    ("p1", "t1"), ("p2", "t1"), ("p2", "t2"), ("p3", "t2"), ("p3", "t3"), ("p4", "t3"),
    ("p1", "t1"),  # repeated link
    ("p5", "t4"), ("p6", "t4"), ("p7", "t9"),
    ("p1", "t5"), ("p4", "t5"),  # shortcut
]


def test_distances_match_brute_force(spark):
    df = spark.createDataFrame(LINKS, "person string, item string")
    got = {r["person"]: r["hops"] for r in distances_from(df, "p1").collect()}
    assert got == _brute_hops(LINKS, "p1")


def test_unlinked_source_has_only_itself(spark):
    df = spark.createDataFrame(LINKS, "person string, item string")
    assert [tuple(r) for r in distances_from(df, "nobody").collect()] == [("nobody", 0)]


def test_components_match_brute_force(spark):
    edges = [("p" + a, "t" + b) for a, b in LINKS] + [("x9", "x1"), ("x1", "x5"), ("x5", "x3"), ("x3", "x9")]
    # A long chain: components must still converge to the minimum label.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _brute_components(edges)


def _links_from_sql(src):
    from compare import duck

    from filmlake.plans.expected_sql import with_layers

    sql = with_layers(
        "SELECT nConst, tConst FROM credits UNION SELECT director, tConst FROM title_directors "
        "UNION SELECT writer, tConst FROM title_writers"
    )
    return [tuple(r) for r in duck(src).execute(sql).fetchall()]


def test_collaboration_jobs_match_brute_force(spark):
    from conftest import data_dir

    from filmlake import jobs

    for scale in ("sf0.001", "odd"):
        src = data_dir(scale)
        links = _links_from_sql(src)
        people = sorted({p for p, _ in links})
        source = people[len(people) // 2]
        got = {r["nConst"]: r["hops"] for r in jobs.collaboration_distance(spark, src, source=source).collect()}
        assert got == _brute_hops(links, source), scale
        if scale == "odd":
            continue
        edges = [("p" + p, "t" + t) for p, t in links]
        label = _brute_components(edges)
        members = defaultdict(list)
        for p in people:
            members[label["p" + p]].append(p)
        want = {p: (min(members[label["p" + p]]), len(members[label["p" + p]])) for p in people}
        got = {r["nConst"]: (r["component"], r["size"]) for r in jobs.collaboration_components(spark, src).collect()}
        assert got == want


def test_rows_of_a_hot_node_are_not_sorted(spark):
    from helpers import plan_text

    from filmlake.operators.graph import _large_star, _small_star

    edges = spark.createDataFrame([(i, 0) for i in range(1, 50)], "hi long, lo long")
    for star in (_large_star, _small_star):
        plan = plan_text(star(edges))
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
