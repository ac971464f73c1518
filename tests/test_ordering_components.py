"""Row numbering over any partitioning, and connected components against a union-find."""

import random

from pyspark.sql import functions as F

from crawlink.operators.components import link_components
from crawlink.operators.ordering import with_position


def test_positions_survive_coalesce_union_and_repartition(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("k"))
    numbered = with_position(rows, [F.col("k")])
    for moved in (numbered.coalesce(1), numbered.repartition(3), numbered.union(numbered.limit(0))):
        got = [r.k for r in moved.orderBy("position").collect()]
        assert got == sorted(got)
        assert moved.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first() == (1, 5000, 5000)
    plan = numbered._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_link_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, k) for k in range(501, 700)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)] + [(7, 7), (9, 8), (8, 9)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        parent[y] = x
    got = {r.node: r.component for r in link_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: find(x) for x in parent}


def test_link_components_of_no_links(spark):
    assert link_components(spark.createDataFrame([], "a long, b long")).count() == 0
