"""Properties of the link on random small inputs, against a brute-force join in Python."""

import collections
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crawlink.operators.link import DOCUMENTS, HotKey
from crawlink.plans.link_job import LinkOptions, linked_rows
from crawlink.sources.tables import LinkInputs

CATALOG = [(1, "alpha"), (2, "beta")]
NAMES = ["alpha", "beta", "gamma", "Alpha"]
CRAWLS = ["1", "2", "02", "x3", "", " 4"]

doc_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, "1", 3]), st.sampled_from([1, 2, 3, 4, "x3", "2"]),
              st.sampled_from([None, 0, 10, 11, 12]), st.sampled_from([None, "", "https://example.com/p"])),
    max_size=12)
ext_strategy = st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(CRAWLS),
                                  st.sampled_from(["a", "a,b", ",b", ""])), max_size=25)


def _key(v):
    return json.dumps(v, separators=(",", ":"))


def _crawl_key(text):
    stripped = text.strip()
    body = stripped[1:] if stripped[:1] in "+-" else stripped
    if body.isdigit() and body.isascii():
        return str(int(stripped))
    return json.dumps(text, ensure_ascii=False)


def _brute_force(docs, exts):
    ids = {name: str(i) for i, name in CATALOG}
    by_key = collections.defaultdict(list)
    for s, c, d, u in docs:
        by_key[(_key(s), _key(c))].append((d, u))
    out = collections.Counter()
    for i, (name, crawl, payload) in enumerate(exts):
        key = (ids.get(name, json.dumps("unknownsourcename_" + name)), _crawl_key(crawl))
        matches = by_key.get(key, [])
        if not matches:
            out[(i + 1, None, None, False)] += 1
        for d, u in matches:
            out[(i + 1, d, u, True)] += 1
    return out


def _inputs(spark, docs, exts):
    doc_lines = ["https://example.com/lead\t" + json.dumps({"_source": {"sources_id": s, "incoming_id": c, "id": d, "url": u}})
                 for s, c, d, u in docs]
    d = spark.createDataFrame([("dumps/x", i + 1, line) for i, line in enumerate(doc_lines)],
                              "shard string, line_no bigint, line string").selectExpr(
        "shard", "line_no", "timestamp'2025-01-01 00:00:00' AS landed_at", "line")
    e = spark.createDataFrame([("feeds/phone/x", i + 1, "phone", f"{n}:{c}\t{p}") for i, (n, c, p) in enumerate(exts)],
                              "shard string, line_no bigint, feed string, line string").selectExpr(
        "shard", "line_no", "feed", "timestamp'2025-01-01 00:00:00' AS landed_at", "line")
    catalog = spark.createDataFrame(CATALOG, "source_id bigint, source_name string")
    specs = spark.createDataFrame([("phone", "plain", 0, "")], "feed string, layout string, shift int, description string")
    return LinkInputs(d, e, catalog, specs)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(docs=doc_strategy, exts=ext_strategy, buckets=st.integers(min_value=2, max_value=5))
def test_link_equals_brute_force_with_or_without_salting(spark, docs, exts, buckets):
    inputs = _inputs(spark, docs, exts)
    want = _brute_force(docs, exts)
    hot = [HotKey("1", "1", buckets), HotKey("2", '"x3"', buckets)]
    heavy_docs = [HotKey("1", "1", buckets, DOCUMENTS), HotKey("1", "2", buckets, DOCUMENTS), HotKey("2", "2", buckets)]
    for plan in ([], hot, heavy_docs):
        linked, _, _ = linked_rows(inputs, ["phone"], LinkOptions(hot=plan))
        got = collections.Counter((r.line_no, r.doc_id, r.url, r.joined) for r in linked.collect())
        assert got == want


def _decode_line(line, shift, ids):
    """The decode rules for one feed line, stated directly."""
    fields = line.split("\t")
    kept = fields[shift:] if shift >= 0 else fields[max(len(fields) + shift, 0):]
    if len(kept) != 2:
        return ("bad_split", None, None, None, None)
    key = kept[0].split(":")
    if len(key) != 2:
        return ("bad_key", None, None, None, None)
    name, crawl = key
    source_key = ids.get(name, json.dumps("unknownsourcename_" + name, ensure_ascii=False))
    stripped = crawl.strip(" \t\n\r\x0b\x0c")
    body = stripped[1:] if stripped[:1] in ("+", "-") else stripped
    if body and all("0" <= ch <= "9" for ch in body) and -(2**63) <= int(stripped) < 2**63:
        crawl_key = str(int(stripped))
    else:
        crawl_key = json.dumps(crawl, ensure_ascii=False)
    return (None, name, source_key, crawl_key, kept[1].split(","))


line_strategy = st.lists(st.sampled_from(["a", "alpha", "beta", ":", "\t", ",", "0", "1", "7", " ", "+", "-", "é"]),
                         max_size=10).map("".join)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(line_strategy, min_size=1, max_size=40), shift=st.sampled_from([0, 1]))
def test_decode_extractions_equals_the_rules(spark, lines, shift):
    from crawlink.operators.decode import decode_extraction_rows
    from crawlink.sources.catalog import catalog_lookup, feed_shifts

    ids = {name: str(i) for i, name in CATALOG}
    df = spark.createDataFrame([("f", i + 1, "phone", line) for i, line in enumerate(lines)],
                               "shard string, line_no bigint, feed string, line string")
    specs = spark.createDataFrame([("phone", "plain", shift, "")], "feed string, layout string, shift int, description string")
    catalog = spark.createDataFrame(CATALOG, "source_id bigint, source_name string")
    got = {r.line_no: (r.error, r.source_name, r.source_key, r.crawl_key, r.payload)
           for r in decode_extraction_rows(df, feed_shifts(specs), catalog_lookup(catalog)).collect()}
    want = {i + 1: _decode_line(line, shift, ids) for i, line in enumerate(lines)}
    assert got == want


_ABSENT = object()
key_values = st.one_of(st.just(_ABSENT), st.none(), st.integers(min_value=-10**20, max_value=10**20),
                       st.text(alphabet="ax1 é\"\\/", max_size=4), st.booleans())
url_values = st.one_of(st.just(_ABSENT), st.none(), st.sampled_from(["", "https://example.com/p", "é"]))


def _document_line(fields, raw):
    if raw is not None:
        return raw
    source = {k: v for k, v in zip(("sources_id", "incoming_id", "id", "url"), fields) if v is not _ABSENT}
    return "https://example.com/lead\t" + json.dumps({"_source": source}, ensure_ascii=False)


def _decode_document(line):
    """The decode rules for one dump line, stated directly."""
    fields = line.split("\t")
    if len(fields) != 2:
        return ("bad_split", None, None, None, None)
    try:
        obj = json.loads(fields[1])
    except ValueError:
        return ("bad_json", None, None, None, None)
    if not isinstance(obj, dict):
        return ("bad_json", None, None, None, None)
    src = obj.get("_source")
    if not isinstance(src, dict) or any(k not in src for k in ("sources_id", "incoming_id", "id")):
        return ("missing_field", None, None, None, None)
    doc_id = src["id"]
    if doc_id is not None and (isinstance(doc_id, bool) or not isinstance(doc_id, int) or not -(2**63) <= doc_id < 2**63):
        return ("bad_id", None, None, None, None)

    def literal(v):
        return None if v is None else json.dumps(v, ensure_ascii=False, separators=(",", ":"))

    return (None, literal(src["sources_id"]), literal(src["incoming_id"]), doc_id, src.get("url"))


doc_line_strategy = st.tuples(
    st.tuples(key_values, key_values, key_values, url_values),
    st.one_of(st.none(), st.sampled_from(["", "no tab", "a\tb\tc", "u\t{\"_source\": 5}", "u\t[1]", "u\t{\"_source\": {"])))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(specs=st.lists(doc_line_strategy, min_size=1, max_size=30))
def test_decode_documents_equals_the_rules(spark, specs):
    from crawlink.operators.decode import decode_documents

    lines = [_document_line(fields, raw) for fields, raw in specs]
    df = spark.createDataFrame([("d", i + 1, line) for i, line in enumerate(lines)],
                               "shard string, line_no bigint, line string")
    got = {r.line_no: (r.error, r.source_key, r.crawl_key, r.doc_id, r.url) for r in decode_documents(df).collect()}
    want = {i + 1: _decode_document(line) for i, line in enumerate(lines)}
    assert got == want
