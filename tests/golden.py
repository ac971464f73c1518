"""A small hand-worked link case. Names, ids and URLs are made up for the test."""

import json

from pyspark.sql import SparkSession

from crawlink.sources.tables import LinkInputs

CATALOG = [(1, "alpha"), (2, "beta")]

# [sources_id, incoming_id, id, url] of each dump line's _source object.
DOCUMENTS = [
    [1, 10, 100, "https://example.com/a"],
    [1, 11, 101, "https://example.com/b"],
    [1, 11, 102, "https://example.com/c"],
    [1, 12, 0, "https://example.com/d"],
    [1, 13, 103, None],
    [2, "14", 104, "https://example.com/e"],
    [2, "x15", 105, "https://example.com/f"],
    [2, 0, 106, "https://example.com/g"],
    [1, 16, 107, "https://example.com/h"],
    [1, 16, None, "https://example.com/i"],
    [2, 99, 108, "https://example.com/j"],
]

EXTRACTIONS = [
    "alpha:10\tred",
    "alpha:010\t200,30 MINS",
    "alpha:11\tx",
    "alpha:12\tx",
    "alpha:13\tx",
    "beta:14\tx",
    "beta:x15\ta,,0",
    "beta:0\t",
    "alpha:16\tx",
    "gamma:10\tx",
    "beta:10\tx",
]

MATCHED = [
    ["https://example.com/a", {"sourceId": 1, "sourceName": "alpha", "crawlId": 10, "adId": 100, "url": "https://example.com/a", "stanfordExtraction1": "red"}],
    ["https://example.com/a", {"sourceId": 1, "sourceName": "alpha", "crawlId": 10, "adId": 100, "url": "https://example.com/a", "stanfordExtraction1": "200", "stanfordExtraction2": "30 MINS"}],
    ["https://example.com/b", {"sourceId": 1, "sourceName": "alpha", "crawlId": 11, "adId": 101, "url": "https://example.com/b", "stanfordExtraction1": "x"}],
    ["https://example.com/c", {"sourceId": 1, "sourceName": "alpha", "crawlId": 11, "adId": 102, "url": "https://example.com/c", "stanfordExtraction1": "x"}],
    ["noUrlAvailable", {"sourceId": 1, "sourceName": "alpha", "crawlId": 13, "adId": 103, "stanfordExtraction1": "x"}],
    ["https://example.com/f", {"sourceId": 2, "sourceName": "beta", "crawlId": "x15", "adId": 105, "url": "https://example.com/f", "stanfordExtraction1": "a", "stanfordExtraction3": "0"}],
    ["https://example.com/g", {"sourceId": 2, "sourceName": "beta", "adId": 106, "url": "https://example.com/g"}],
    ["https://example.com/h", {"sourceId": 1, "sourceName": "alpha", "crawlId": 16, "adId": 107, "url": "https://example.com/h", "stanfordExtraction1": "x"}],
]

UNMATCHED = [
    ["https://example.com/d", {"sourceId": 1, "sourceName": "alpha", "crawlId": 12, "url": "https://example.com/d", "stanfordExtraction1": "x"}],
    ["noUrlAvailable", {"sourceId": 2, "sourceName": "beta", "crawlId": 14, "stanfordExtraction1": "x"}],
    ["https://example.com/i", {"sourceId": 1, "sourceName": "alpha", "crawlId": 16, "url": "https://example.com/i", "stanfordExtraction1": "x"}],
    ["noUrlAvailable", {"sourceId": "unknownsourcename_gamma", "sourceName": "unknownsourceid_unknownsourcename_gamma", "crawlId": 10, "stanfordExtraction1": "x"}],
    ["noUrlAvailable", {"sourceId": 2, "sourceName": "beta", "crawlId": 10, "stanfordExtraction1": "x"}],
]

LANDED = "2025-01-01 00:00:00"


def document_line(sources_id, incoming_id, doc_id, url) -> str:
    source = {"sources_id": sources_id, "incoming_id": incoming_id, "id": doc_id, "url": url}
    return "https://example.com/ignored\t" + json.dumps({"_source": source})


def golden_inputs(spark: SparkSession, extra_documents=(), extra_extractions=()) -> LinkInputs:
    doc_lines = [document_line(*d) for d in DOCUMENTS] + list(extra_documents)
    ext_lines = EXTRACTIONS + list(extra_extractions)
    docs = spark.createDataFrame(
        [("dumps/d1", i + 1, LANDED, line) for i, line in enumerate(doc_lines)],
        "shard string, line_no bigint, landed_at string, line string",
    ).selectExpr("shard", "line_no", "cast(landed_at as timestamp) as landed_at", "line")
    ext = spark.createDataFrame(
        [("feeds/phone/p1", i + 1, "phone", LANDED, line) for i, line in enumerate(ext_lines)],
        "shard string, line_no bigint, feed string, landed_at string, line string",
    ).selectExpr("shard", "line_no", "feed", "cast(landed_at as timestamp) as landed_at", "line")
    catalog = spark.createDataFrame(CATALOG, "source_id bigint, source_name string")
    specs = spark.createDataFrame(
        [("phone", "plain", 0, "phone numbers"), ("rate", "prefixed", 1, "prices"),
         ("movement", "key_only", None, "key only")],
        "feed string, layout string, shift int, description string",
    )
    return LinkInputs(docs, ext, catalog, specs)


def as_multiset(rows):
    return sorted((k, json.dumps(v, sort_keys=True)) for k, v in rows)
