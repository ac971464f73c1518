import json

from crawlink.operators.link import HotKey
from crawlink.plans.link_job import LinkOptions, linked_rows, run_link_job
from crawlink.operators.shape import keyed_records
from crawlink.session import fresh_path
from crawlink.sinks.records import read_records

from tests.golden import MATCHED, UNMATCHED, as_multiset, golden_inputs


def _records(spark, inputs, hot=None):
    linked, _, _ = linked_rows(inputs, ["phone"], LinkOptions(hot=hot or []))
    rows = keyed_records(linked, inputs.source_catalog).collect()
    matched = [(r.key, json.loads(r.value)) for r in rows if r.matched]
    unmatched = [(r.key, json.loads(r.value)) for r in rows if not r.matched]
    return matched, unmatched


def test_golden_case(spark):
    matched, unmatched = _records(spark, golden_inputs(spark))
    assert as_multiset(matched) == as_multiset(MATCHED)
    assert as_multiset(unmatched) == as_multiset(UNMATCHED)


def test_salting_does_not_change_the_result(spark):
    hot = [HotKey("1", "10", 3), HotKey("1", "11", 4), HotKey('"unknownsourcename_gamma"', "10", 2)]
    matched, unmatched = _records(spark, golden_inputs(spark), hot)
    assert as_multiset(matched) == as_multiset(MATCHED)
    assert as_multiset(unmatched) == as_multiset(UNMATCHED)


def test_document_side_salting_does_not_change_the_result(spark):
    from crawlink.operators.link import DOCUMENTS

    hot = [HotKey("1", "11", 3, DOCUMENTS), HotKey("1", "16", 4, DOCUMENTS),
           HotKey("2", "10", 3, DOCUMENTS), HotKey("1", "10", 2), HotKey('"unknownsourcename_gamma"', "10", 2, DOCUMENTS)]
    matched, unmatched = _records(spark, golden_inputs(spark), hot)
    assert as_multiset(matched) == as_multiset(MATCHED)
    assert as_multiset(unmatched) == as_multiset(UNMATCHED)


def test_repeated_listing_counts_once(spark):
    inputs = golden_inputs(spark)
    doubled = inputs.extraction_lines.unionByName(inputs.extraction_lines)
    docs_doubled = inputs.document_lines.unionByName(inputs.document_lines)
    from crawlink.sources.tables import LinkInputs

    again = LinkInputs(docs_doubled, doubled, inputs.source_catalog, inputs.feed_specs)
    matched, unmatched = _records(spark, again)
    assert as_multiset(matched) == as_multiset(MATCHED)
    assert as_multiset(unmatched) == as_multiset(UNMATCHED)


def test_job_writes_both_branches_in_each_format(spark):
    inputs = golden_inputs(spark)
    for fmt in ("sequence", "text", "tsv", "sequence_compressed"):
        run = run_link_job(spark, inputs, fresh_path(spark, "golden"), ["phone"], LinkOptions(output_format=fmt))
        assert run.counts["phone"] == {"matched": 8, "unmatched": 5}
        got_m = [(r.key, json.loads(r.value)) for r in read_records(spark, run.outputs["*"]["matched"], fmt).collect()]
        got_u = [(r.key, json.loads(r.value)) for r in read_records(spark, run.outputs["*"]["unmatched"], fmt).collect()]
        assert as_multiset(got_m) == as_multiset(MATCHED)
        assert as_multiset(got_u) == as_multiset(UNMATCHED)


def test_result_does_not_depend_on_partitioning(spark):
    inputs = golden_inputs(spark)
    for partitions in (1, 3, 7):
        linked, _, _ = linked_rows(inputs, ["phone"], LinkOptions(hot=[], partitions=partitions))
        rows = keyed_records(linked, inputs.source_catalog).collect()
        matched = [(r.key, json.loads(r.value)) for r in rows if r.matched]
        unmatched = [(r.key, json.loads(r.value)) for r in rows if not r.matched]
        assert as_multiset(matched) == as_multiset(MATCHED)
        assert as_multiset(unmatched) == as_multiset(UNMATCHED)


def test_bernoulli_sample_keeps_about_the_limit(spark, sf001):
    from crawlink.operators.sampling import sample_to_limit
    from crawlink.sources.lines import scan_extraction_lines

    lines = scan_extraction_lines(spark, sf001)
    n = sample_to_limit(lines, 1000, 1234, "bernoulli").count()
    assert 800 <= n <= 1200
    assert sample_to_limit(lines, 0, 1234, "bernoulli").count() == lines.count()
