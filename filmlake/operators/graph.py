"""Graph operators over a bipartite person-item link table, without ever forming person pairs.

Two people are neighbours when they share an item, but listing neighbour pairs would square the size of
a popular item. Both operators therefore walk the bipartite graph itself: person -> item -> person.
Iterations are driven from the Spark driver (only whether rows are left comes back) and every step's
state is stored, so lineage stays one step long and a lost executor recomputes one step at most.

Popular items and people are hot keys. What is known per key is stored before it is joined: Spark then knows its size,
broadcasts it while it is small, and splits a hot key over many tasks otherwise, which it cannot do for an aggregate.
The component search looks it up in hash tables with one row per key, so the rows of a hot key stream past unsorted: in a
sort-merge join, one task would hold all of them in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.store import scratch_path, stored


def distances_from(links: DataFrame, source: str) -> DataFrame:
    """Breadth-first hops from ``source`` to every person reachable through shared items.

    ``links`` has columns (person, item). Returns (person, hops): 0 for the source, 1 for people sharing
    an item with it, and so on. The source is always present, even when it has no links.
    """
    spark = links.sparkSession
    links = stored(links.select("person", "item").where("person is not null and item is not null").distinct())
    schema = T.StructType([T.StructField("person", T.StringType()), T.StructField("hops", T.IntegerType())])
    # Each step writes only its new rows; what was seen before is read from the earlier steps' files.
    people, items = [scratch_path(spark)], []
    spark.createDataFrame([(source, 0)], schema).write.parquet(people[0])
    while True:
        frontier = spark.read.schema(schema).parquet(people[-1]).select("person")
        new = links.join(frontier, "person").select("item").distinct()
        if items:
            new = new.join(spark.read.schema("item string").parquet(*items), "item", "left_anti")
        items.append(scratch_path(spark))
        new.write.parquet(items[-1])
        new = spark.read.schema("item string").parquet(items[-1])
        if new.isEmpty():
            return spark.read.schema(schema).parquet(*people)
        visited = spark.read.schema(schema).parquet(*people)
        reached = links.join(new, "item").select("person").distinct().join(visited, "person", "left_anti")
        people.append(scratch_path(spark))
        reached.select("person", F.lit(len(items)).alias("hops")).write.parquet(people[-1])


def compact_ids(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """A numeric id per distinct value of ``column``, stored so that it never changes on recompute."""
    return stored(values.select(column).distinct().withColumn(id_column, F.monotonically_increasing_id()))


def per_key(table: DataFrame) -> DataFrame:
    """A table with one row per key, to be joined as a hash table to rows of which very many may share a key."""
    return table.hint("shuffle_hash")


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, each once."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    m = stored(both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m")))
    # Link every strictly larger neighbour of u to the smallest node of u's neighbourhood.
    out = both.where(F.col("v") > F.col("u")).join(per_key(m), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = stored(e.groupBy("hi").agg(F.min("lo").alias("m")))
    # Link u and each of its smaller neighbours to the smallest of them.
    spokes = e.join(per_key(m), "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    hub = m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(hub))


def _tangled(e: DataFrame) -> DataFrame:
    """Nodes with more than one smaller neighbour, or with smaller and larger ones; none if all components are stars."""
    up, down = F.lit(1).alias("up"), F.lit(0).alias("up")
    ends = e.select(F.col("hi").alias("node"), up).unionByName(e.select(F.col("lo").alias("node"), down))
    return ends.groupBy("node").agg(F.sum("up").alias("smaller"), F.min("up").alias("least")).where("smaller > least")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (the smallest node id) of every node of an undirected graph.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which converge to one star per component centred on its smallest node in
    O(log^2 n) rounds; edges that form such stars already need none. ``edges`` has columns (a, b) of one
    orderable type. Returns (node, component).
    """
    e = stored(_canonical(edges.select("a", "b")))
    while not _tangled(e).isEmpty():
        e = stored(_small_star(_large_star(e)))
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    centre = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.join(centre, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
