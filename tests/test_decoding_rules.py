"""Hand-written cases for decoding dump lines, times, shifts and for the heavy-key summary."""

import datetime

from pyspark.sql import functions as F

from crawlink.operators.decode import decode_document_columns, kept_fields, utc_time
from crawlink.operators.skew import heavy_keys
from crawlink.plans import decoded
from crawlink.plans.incremental import _window, landing_cutoffs
from tests.golden import golden_inputs

GOOD = '{"_source":{"sources_id":1,"incoming_id":2,"id":3,"url":"u","crawled_at":"2025-01-01T10:00:00"}}'


def test_only_one_strict_json_object_is_accepted(spark):
    # Lines deliberately broken for this test.
    bodies = [GOOD, GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), "[" + GOOD + "]", "",
              '{"_source": 5}', '{"a": NaN}', GOOD[:-1]]
    lines = spark.createDataFrame([(i, "u\t" + b) for i, b in enumerate(bodies)], "i int, line string")
    errors = [r.error for r in decode_document_columns(lines).orderBy("i").collect()]
    assert errors == [None, *["bad_json"] * 6, "missing_field", "bad_json", "bad_json"]


def test_text_after_the_object_is_never_accepted(spark):
    # Lines deliberately broken for this test; the last two are fine.
    bodies = [GOOD + "]", GOOD + "] junk", GOOD + "} junk", GOOD + "] " + GOOD, '{"a": 1}] x', GOOD + " ", GOOD[:-1] + ',"list":[{"a":1} ]}']
    lines = spark.createDataFrame([(i, "u\t" + b) for i, b in enumerate(bodies)], "i int, line string")
    assert [r.error for r in decode_document_columns(lines).orderBy("i").collect()] == ["bad_json"] * 5 + [None, None]


def test_times_are_utc_in_any_session(spark):
    texts = ["2025-01-01T10:00:00", "2025-01-01T10:00:00Z", "2025-01-01T12:00:00+02:00", "2025-01-01", "10:00:00", "soon", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    landed = spark.createDataFrame([(datetime.datetime(2025, 1, d),) for d in range(1, 9)], "landed_at timestamp")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seconds = [r[0] for r in rows.orderBy("i").select(F.unix_seconds(utc_time(F.col("t")))).collect()]
            assert seconds == [1735725600] * 3 + [1735689600, None, None, None]
            assert _window(landed, None, landing_cutoffs(landed, 3)[-1]).count() == 8
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_negative_shift_keeps_fields_from_the_end(spark):
    row = spark.createDataFrame([("a\tb\tc\td",)], "line string")
    assert row.select(kept_fields(F.col("line"), -2), kept_fields(F.col("line"), 1)).first() == (["c", "d"], ["b", "c", "d"])


def test_equally_rare_keys_are_not_reported_as_heavy(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") < 2000, "hot").otherwise(F.concat(F.lit("k"), "id")).alias("k"))
    found = heavy_keys(rows.repartition(4), ["k"], 0.01).collect()
    assert [(r.k, r.total_rows) for r in found] == [("hot", 100_000)]


def test_filters_on_decoded_columns_do_not_repeat_the_parsing(spark):
    inputs = golden_inputs(spark)
    docs = decoded.valid(decoded.document_rows(inputs.document_lines, current=True))
    lines = decoded.valid(decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs, inputs.source_catalog, current=True))
    for rows, parse in ((docs, "from_json("), (lines, "slice(")):
        plan = rows.where("source_key IS NOT NULL AND crawl_key IS NOT NULL")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(parse) == 1
