"""The approximate reports against exact answers computed in DuckDB, within their stated error."""

import os

import pytest

from crawlink.plans import extraction_reports as er
from crawlink.plans.reference_sql import with_base
from tests.oracle import duck


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_hot_keys_bounds(spark, folder):
    s = 0.01
    got = {(r.source_key, r.crawl_key): r.approx_rows for r in er.approx_hot_keys(spark, folder, s).collect()}
    _, exact = duck(folder, with_base("SELECT source_key, crawl_key, count(*) FROM good_ext GROUP BY ALL"))
    n = sum(r[2] for r in exact)
    counts = {(a, b): c for a, b, c in exact}
    for key, c in counts.items():
        if c >= s * n:
            assert key in got
        if c < s * n / 2:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * n


def test_approx_distinct_values_within_five_percent(spark, folder):
    got = {(r.feed, r.source_key): r.approx_values for r in er.approx_distinct_values(spark, folder).collect()}
    _, exact = duck(folder, with_base("""
        SELECT feed, source_key, count(DISTINCT value) FROM
          (SELECT feed, source_key, unnest(payload) AS value FROM good_ext) WHERE value <> '' GROUP BY ALL"""))
    want = {(a, b): c for a, b, c in exact}
    assert set(got) == set(want)
    for key, c in want.items():
        if c <= 100:
            assert got[key] == c
        else:
            assert abs(got[key] - c) <= 0.05 * c


def test_approx_key_quantiles_rank_error(spark, folder):
    got = {r.feed: r for r in er.approx_key_quantiles(spark, folder).collect()}
    _, exact = duck(folder, with_base("""
        SELECT feed, list(n ORDER BY n) FROM (SELECT feed, source_key, crawl_key, count(*) AS n FROM good_ext GROUP BY ALL)
        GROUP BY feed"""))
    for feed, counts in exact:
        row = got[feed]
        m = len(counts)
        assert row.keys == m and row.max == counts[-1]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = q * m
            lo = sum(1 for c in counts if c < v)
            hi = sum(1 for c in counts if c <= v)
            assert lo - 0.01 * m <= target <= hi + 0.01 * m


def test_plan_finds_heavy_keys_on_both_sides(spark):
    from crawlink.operators.link import DOCUMENTS, LINES, plan_hot_keys

    lines = [("feeds/p", i, "1", "5") for i in range(300)] + [("feeds/p", 1000 + i, "1", str(i)) for i in range(200)]
    docs = [("dumps/d", i, "2", "7") for i in range(120)] + [("dumps/d", 1000 + i, "3", str(i)) for i in range(100)]
    ext = spark.createDataFrame(lines, "shard string, line_no bigint, source_key string, crawl_key string")
    doc = spark.createDataFrame(docs, "shard string, line_no bigint, source_key string, crawl_key string")
    plan = {(h.source_key, h.crawl_key): h for h in plan_hot_keys(ext, doc, partitions=8)}
    assert plan[("1", "5")].side == LINES and plan[("1", "5")].buckets > 1
    assert plan[("2", "7")].side == DOCUMENTS and plan[("2", "7")].buckets > 1
    assert len(plan) == 2
