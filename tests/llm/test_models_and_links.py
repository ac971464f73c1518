"""Classifiers by held-out accuracy, tool-call linking and URL lists by hand-written cases."""

import datetime
import json

from pyspark.sql import functions as F

from crawlink.llm.quality import document_quality, quality_score
from crawlink.llm.tool_calls import link_tool_calls
from crawlink.llm.toxicity import document_toxicity, toxicity_score
from crawlink.llm.url_filters import filter_captures


def _held_out(spark, scores, folder, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    return {(r[label], r.predicted): r["count"] for r in rows.groupBy(label, "predicted").count().collect()}


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = _held_out(spark, document_toxicity(spark, folder), folder, "toxic")
    assert found[1, 1] >= 0.75 * (found[1, 1] + found.get((1, 0), 0))
    assert found.get((0, 1), 0) <= 0.01 * found[0, 0]


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = _held_out(spark, document_quality(spark, folder), folder, "quality")
    assert found.get((1, 0), 0) <= 0.01 * found[1, 1]
    assert found[0, 0] >= 0.9 * (found[0, 0] + found.get((0, 1), 0))


def test_scores_without_labels_reject_nothing(spark):
    rows = spark.createDataFrame([(None,), ("",), ("text",)], "text string")
    assert [r[0] for r in rows.select(toxicity_score({})("text")).collect()] == [0, 0, 0]
    assert [r[0] for r in rows.select(quality_score(None)("text")).collect()] == [1, 1, 1]


def test_tool_calls_are_ordered_checked_and_answered(spark):
    tools = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}
    # Calls and results made up for this test.
    events = spark.createDataFrame([
        (1, 1, "call", "c", "find", '{"q": {"$result": "b"}}'),
        (1, 2, "call", "b", "find", '{ "q":{"$result":"a"}, "n": 2}'),
        (1, 3, "call", "a", "find", '{"q":"x","n":"2","z":{"b":1,"a":[2]}}'),
        (1, 4, "result", "a", None, "late"), (1, 3, "result", "a", None, "first"),
        (2, 1, "call", "a", "other", "not json"), (2, 2, "call", None, "find", "[1]"),
        (3, 1, "call", "p", "find", '{"q": {"$result": "r"}}'), (3, 2, "call", "r", "find", '{"q": {"$result": "p"}}'),
        (None, None, None, None, None, None),
    ], "conv_id long, turn long, kind string, call_id string, name string, content string")
    rows = link_tool_calls(events, tools).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.call_id, r.wave) for r in rows if r.conv_id != 2] == [
        (1, "a", 0), (1, "b", 1), (1, "c", 2), (3, "p", None), (3, "r", None)]
    first = rows[0]
    assert first.problems == ["unexpected z", "wrong type n"] and first.answered
    assert first.canonical == '{"arguments":{"n":"2","q":"x","z":{"a":[2],"b":1}},"id":"a","name":"find","result":"first"}'
    assert rows[1].problems == [] and rows[-1].problems == ["cycle"]
    other = {r.call_id: r for r in rows if r.conv_id == 2}
    assert other["a"].problems == ["arguments are not an object", "unknown tool"]
    assert json.loads(other[None].canonical) == {"arguments": None, "id": None, "name": "find", "result": None}
    assert link_tool_calls(events.limit(0), tools).count() == 0


def test_nested_arguments_are_checked_and_searched_for_references(spark):
    # The tool and its calls are made up for this test.
    tools = {"find": {"type": "object", "properties": {
        "q": {"type": ["string", "null"]}, "order": {"enum": ["up", "down", 1]},
        "filter": {"type": "object", "required": ["by"], "properties": {
            "by": {"type": "string"}, "tags": {"type": "array", "items": {"type": "integer"}}}}}}}
    contents = {
        "a": '{"q": null, "order": "up", "filter": {"by": "x", "tags": [1, 2]}}',
        "b\\": '{"q": 1, "order": "left", "filter": {"tags": [1, "2", "3"], "z": 0}}',
        'c"d': '{"filter": {"by": "x", "tags": [3, {"$result": "b\\\\"}]}, "order": 1}',
        "e": '{"q": "{\\"$result\\":\\"a\\"}", "filter": {"by": {"$result": "c\\"d"}}}',
    }
    events = spark.createDataFrame([(1, i, "call", k, "find", v) for i, (k, v) in enumerate(contents.items())],
                                   "conv_id long, turn long, kind string, call_id string, name string, content string")
    rows = {r.call_id: r for r in link_tool_calls(events, tools).collect()}
    assert {k: r.wave for k, r in rows.items()} == {"a": 0, "b\\": 0, 'c"d': 1, "e": 2}
    assert rows["b\\"].problems == ["missing filter.by", "not allowed order", "unexpected filter.z", "wrong type filter.tags[]", "wrong type q"]
    assert [rows[k].problems for k in ("a", 'c"d', "e")] == [[], [], []]


def test_captures_meet_the_lists_of_their_time(spark):
    def day(n):
        return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)

    changes = spark.createDataFrame([
        ("domain", "Bad.example", "add", day(10)), ("domain", "bad.example", "add", day(12)),
        ("domain", "bad.example", "remove", day(100)), ("domain", "bad.example", "add", day(200)),
        ("url", "http://ok.example/x", "add", day(0)), ("domain", None, "add", day(0)), ("domain", "ok.example", "add", None),
    ], "kind string, value string, action string, at timestamp")
    captures = [(1, "http://a.bad.example/1", day(9)), (2, "http://a.BAD.example:80/1", day(10)), (3, "http://bad.example", day(99)),
                (4, "http://bad.example", day(100)), (5, "http://u@bad.example?q", day(400)), (6, "http://notbad.example/", day(50)),
                (7, "http://ok.example/x", day(3)), (8, "http://ok.example/y", day(3)), (9, None, day(3)), (10, "http://bad.example", None)]
    table = spark.createDataFrame([*captures, captures[1]], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.entries for r in filter_captures(table, changes).collect()}
    bad = ["domain:bad.example"]
    assert got == {1: [], 2: bad, 3: bad, 4: [], 5: bad, 6: [], 7: ["url:http://ok.example/x"], 8: [], 9: [], 10: []}
    assert filter_captures(table.limit(0), changes).count() == 0
