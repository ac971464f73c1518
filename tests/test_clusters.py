"""Clusters of documents sharing a value, against a brute-force union-find over the same input."""

import os

from pyspark.sql import functions as F

from crawlink.operators.components import link_components
from crawlink.plans import value_reports as vr
from crawlink.plans.reference_sql import with_base
from tests.oracle import duck


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for doc, value in pairs:
        find(doc)
        by_value.setdefault(value, []).append(doc)
    for docs in by_value.values():
        for d in docs[1:]:
            a, b = find(docs[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for d in parent:
        comps.setdefault(find(d), []).append(d)
    out = {}
    for members in comps.values():
        for d in members:
            out[d] = (min(members), len(members))
    return out


def test_components_on_a_chain(spark):
    # A path 1-2-3-4-5 through values a..d, plus an isolated pair: made up for the test.
    holds = spark.createDataFrame(
        [(5, "d"), (4, "d"), (4, "c"), (3, "c"), (3, "b"), (2, "b"), (2, "a"), (1, "a"), (9, "z"), (7, "z")],
        "doc_id bigint, value string")
    document = F.struct("doc_id", F.lit("").alias("value"))
    value = F.struct(F.lit(100).cast("long").alias("doc_id"), "value")
    parts = link_components(holds.select(document.alias("a"), value.alias("b"))).collect()
    got = {r.node.doc_id: r.component.doc_id for r in parts if not r.node.value}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 9: 7}


def test_shared_value_clusters_match_union_find(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    _, pairs = duck(folder, with_base("""
        SELECT DISTINCT doc_id, feed || chr(0) || value FROM
          (SELECT doc_id, feed, unnest(payload) AS value FROM linked
           WHERE feed IN ('phone', 'email') AND coalesce(doc_id <> 0, false)) WHERE value <> ''"""))
    want = _union_find(pairs)
    got = {r.doc_id: (r.cluster_id, r.size) for r in vr.shared_value_clusters(spark, folder).collect()}
    assert got == want


def test_clusters_are_built_from_links_between_documents(spark, data_root, monkeypatch):
    seen = []
    monkeypatch.setattr(vr, "link_components", lambda links: seen.append(links.dtypes) or link_components(links))
    vr.shared_value_clusters(spark, os.path.join(data_root, "sf0.001"))
    assert seen == [[("a", "bigint"), ("b", "bigint")]]
