"""The JSON text of records."""

import json

from pyspark.sql import functions as F

from crawlink.functions.keys import json_string
from crawlink.functions.records import record_json

# Made-up texts with everything that JSON escapes, and some that it does not.
TEXTS = ["", "plain text", 'a "quote"', "back\\slash", "line\n", "\ttab", "\x01\x1f\x7f", "é漢😀", "/[]{}~!", " "]


def test_text_literals_are_those_of_spark(spark):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string")
    for r in rows.select("text", json_string(F.col("text")).alias("got"), F.to_json(F.col("text").cast("variant")).alias("want")).collect():
        assert r.got == r.want
        assert r.text is None or json.loads(r.got) == r.text


def test_records_are_joined_from_members_without_parsing_keys(spark):
    rows = spark.createDataFrame([("3", "n\"1", '"x"', 7, "u", ["a", "", "b\\"]), ("0", "", '""', None, None, [""])],
                                 "source string, name string, crawl string, doc bigint, url string, payload array<string>")
    record = rows.select(record_json(*(F.col(c) for c in rows.columns), prefix="v").alias("value"))
    assert [r.value for r in record.collect()] == [
        '{"sourceId":3,"sourceName":"n\\"1","crawlId":"x","adId":7,"url":"u","v1":"a","v3":"b\\\\"}', "{}"]
    assert "parse_json" not in record._jdf.queryExecution().optimizedPlan().toString()
