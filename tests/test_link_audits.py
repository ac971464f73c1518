"""Audits of the link against SQL in DuckDB and against full runs."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from crawlink.operators.link import KEYS, bucketed, plan_hot_keys
from crawlink.plans import decoded, link_audits as audits
from crawlink.plans.link_job import LINK_ALL_FEEDS_SQL
from crawlink.plans.linking import feed_yield
from crawlink.plans.reference_sql import with_base
from tests.oracle import assert_same, duck, normalise


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_split_of_heavy_keys(spark, folder):
    plan = audits.hot_key_salting_plan(spark, folder)
    assert_same(plan.drop("buckets"), folder, audits.HOT_KEY_LOADS_SQL)
    ext = decoded.valid(decoded.extractions(spark, folder)).select("shard", "line_no", *KEYS).checkpoint()
    docs = decoded.valid(decoded.documents(spark, folder)).select("shard", "line_no", *KEYS).checkpoint()
    hot = plan_hot_keys(ext, docs, 50)
    rows = plan.collect()
    load = max(1, duck(folder, with_base("SELECT count(*) FROM linked"))[1][0][0] / 50)
    used = {(h.source_key, h.crawl_key): h.buckets for h in hot}
    assert rows and all(used[r.source_key, r.crawl_key] == r.buckets for r in rows)
    assert all(0.5 <= r.buckets * load / r.linked_rows <= 2 for r in rows)
    # No bucket that the link makes of them holds more than two loads, if hashing has enough rows to be even.
    left, right = bucketed(ext, docs, hot)
    by = [*KEYS, "_bucket"]
    sizes = left.groupBy(*by).agg(F.count("*").alias("n")).join(right.groupBy(*by).agg(F.count("*").alias("m")), by, "left")
    largest = sizes.agg(F.max(F.col("n") * F.coalesce("m", F.lit(1)))).first()[0]
    assert largest <= 2 * load


def test_dump_file_contribution(spark, folder):
    assert_same(audits.dump_file_contribution(spark, folder), folder, audits.DUMP_FILE_CONTRIBUTION_SQL)


def test_recovered_lines(spark, folder):
    assert_same(audits.recover_unmatched_lines(spark, folder), folder, audits.RECOVER_UNMATCHED_LINES_SQL)


def test_missing_documents(spark, folder):
    got = audits.missing_documents(spark, folder)
    inputs = decoded.inputs(spark, folder)
    lines = [r for key_only in (False, True) for r in decoded.valid(decoded.extraction_rows(
        inputs.extraction_lines, inputs.feed_specs, inputs.source_catalog, key_only=key_only)).collect()]
    held = {(r.source_key, r.crawl_key) for r in decoded.valid(decoded.documents(spark, folder)).collect()}
    expected = {}
    for r in lines:
        if (r.source_key, r.crawl_key) not in held:
            expected.setdefault((r.source_key, r.crawl_key), []).append(r)
    assert {tuple(r) for r in got.select(*KEYS, "lines", "feeds", "first_landed").collect()} == {
        (*k, len(rows), len({r.feed for r in rows}), min(r.landed_at for r in rows)) for k, rows in expected.items()}


def test_estimated_yield(spark, folder):
    exact = {r.feed: (r.lines, r.matched_lines) for r in feed_yield(spark, folder).collect()}
    whole = {r.feed: (r.sampled_lines, r.matched_lines) for r in audits.estimated_feed_yield(spark, folder, 10**6).collect()}
    assert whole == exact
    for r in audits.estimated_feed_yield(spark, folder, lines=2500).collect():
        lines, matched = exact[r.feed]
        assert r.sampled_lines == lines if lines <= 2500 else abs(r.sampled_lines - 2500) <= 500
        assert abs(r.rate - matched / lines) <= 0.06


def _records(folder, scratch, name, documents):
    """Records of all feeds by SQL, with other dump lines in place of the folder's."""
    os.makedirs(f"{scratch}/{name}")
    for table in ("extraction_lines", "source_catalog", "feed_specs"):
        os.symlink(f"{folder}/{table}.parquet", f"{scratch}/{name}/{table}.parquet")
    duckdb.sql(f"COPY (SELECT * FROM '{folder}/document_lines.parquet' WHERE {documents}) TO '{scratch}/{name}/document_lines.parquet'")
    columns, rows = duck(f"{scratch}/{name}", LINK_ALL_FEEDS_SQL)
    return Counter(normalise(columns, rows, ("value",)))


def test_relink_after_a_dump_is_the_difference_of_full_runs(spark, folder, scratch):
    dumps = f"'{folder}/document_lines.parquet'"
    newest = duckdb.sql(f"SELECT shard FROM {dumps} GROUP BY shard ORDER BY min(landed_at) DESC, shard DESC LIMIT 1").fetchall()[0][0]
    again = duckdb.sql(f"SELECT shard FROM {dumps} GROUP BY shard HAVING count(DISTINCT landed_at) > 1 LIMIT 1").fetchall()[0][0]
    for i, (shard, pick) in enumerate([(None, "min"), (again, "max")]):
        name = shard or newest
        at = duckdb.sql(f"SELECT {pick}(landed_at)::VARCHAR FROM {dumps} WHERE shard = '{name}'").fetchall()[0][0]
        before = _records(folder, scratch, f"before{i}", f"landed_at < '{at}'")
        after = _records(folder, scratch, f"after{i}", f"shard = '{name}' AND landed_at = '{at}' OR shard <> '{name}' AND landed_at < '{at}'")
        changes = audits.relink_after_dump(spark, folder, *((shard, at) if shard else ()))
        rows = Counter(normalise(changes.columns, [tuple(r) for r in changes.collect()], ("value",)))
        assert rows == Counter({("added", *r): n for r, n in (after - before).items()} | {("removed", *r): n for r, n in (before - after).items()})
        assert rows or shard
