"""Building blocks: pool numbering, components, category draws."""

from pyspark.sql import functions as F

from hirepulse.operators.synth import EVENT_MIX, assign_weighted_category, index_pool
from hirepulse.plans.applicants import connected_components


def test_index_pool_is_dense_and_independent_of_partitioning(spark):
    pool = spark.range(2500).select((F.col("id") % 700).alias("value"), F.col("id").alias("src"))
    a, n = index_pool(pool.repartition(1), ["src", "value"])
    b, _ = index_pool(pool.repartition(7), ["src", "value"])
    assert n == 2500
    ia = sorted((r.src, r.idx) for r in a.collect())
    assert [i for _, i in sorted(ia, key=lambda t: t[1])] == list(range(2500))
    assert ia == sorted((r.src, r.idx) for r in b.collect())


def test_connected_components_on_a_long_chain(spark):
    # chain 1 - 2 - ... - 12 through shared keys, plus an isolated node 50 and a pair 60 - 61
    edges = [(i, f"k{i}") for i in range(1, 12)] + [(i + 1, f"k{i}") for i in range(1, 12)]
    edges += [(60, "x"), (61, "x")]
    e = spark.createDataFrame(edges, "node long, key string")
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 13)) + [50, 60, 61]], "node long")
    labels = {r.node: r.label for r in connected_components(e, nodes).collect()}
    assert all(labels[i] == 1 for i in range(1, 13))
    assert labels[50] == 50 and labels[60] == 60 and labels[61] == 60


def test_weighted_category_follows_the_mix(spark):
    rows = assign_weighted_category(spark.range(100_000).withColumnRenamed("id", "row_id"), seed=3)
    counts = {r.custom_track: r["count"] for r in rows.groupBy("custom_track").count().collect()}
    total = sum(EVENT_MIX.values())
    for name, w in EVENT_MIX.items():
        assert abs(counts[name] / 100_000 - w / total) < 0.01
    bids = {r.bid for r in rows.select("bid").distinct().collect()}
    assert bids == {0.0, 1.0}


def test_connected_components_on_a_chain_of_two_hundred(spark):
    # a path 1 - 2 - ... - 200 through shared keys, which plain propagation needs ~200 rounds for
    n = 200
    edges = [(i, f"k{i}") for i in range(1, n)] + [(i + 1, f"k{i}") for i in range(1, n)]
    e = spark.createDataFrame(edges, "node long, key string")
    nodes = spark.createDataFrame([(i,) for i in range(1, n + 1)], "node long")
    labels = {r.label for r in connected_components(e, nodes).collect()}
    assert labels == {1}
