"""Work that the link jobs do for every line: each is read, compared and decoded once."""

from pyspark.sql import functions as F

from crawlink.operators.decode import with_computed
from crawlink.plans import decoded, link_audits, record_store, value_reports
from crawlink.session import path_exists
from crawlink.sources.lines import current_lines, latest_copies
from crawlink.sources.tables import LinkInputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_compared_without_sorting_lines(spark):
    # Made-up lines: a is listed twice, b once with a gap in its numbers, c was delivered again.
    lines = spark.sql("""SELECT * FROM VALUES ('a', 1L, 1), ('a', 1L, 1), ('a', 70L, 1), ('b', 1L, 1), ('b', 65L, 1), ('b', 129L, 1),
        ('c', 1L, 1), ('c', 1L, 1), ('c', 1L, 2) AS t(shard, line_no, day)""").select("shard", "line_no", F.timestamp_seconds("day").alias("landed_at"))
    copies = latest_copies(lines)
    assert {(r.shard, r.repeated) for r in copies.collect()} == {("a", True), ("b", False), ("c", False)}
    assert sorted((r.shard, r.line_no) for r in current_lines(lines).collect()) == [("a", 1), ("a", 70), ("b", 1), ("b", 65), ("b", 129), ("c", 1)]
    by_line = plan_of(copies).splitlines()
    assert not [row for row in by_line if "SortAggregate" in row and "line_no" in row]


def test_computed_columns_are_compiled(spark):
    computed = with_computed(spark.range(3).select(F.col("id").cast("string").alias("text")), "parts", F.split("text", ","))
    generate = next(row for row in plan_of(computed).splitlines() if "Generate" in row)
    assert "split" not in generate
    assert [r.parts for r in computed.collect()] == [["0"], ["1"], ["2"]]


def test_first_dumps_are_stored_without_looking_for_changed_records(spark, scratch):
    # Made-up dump line.
    dumps = spark.sql("""SELECT 'd' AS shard, 1L AS line_no, timestamp_seconds(1) AS landed_at,
        'u\\t{"_source":{"sources_id":1,"incoming_id":2,"id":3,"url":"u"}}' AS line""")
    catalog = spark.sql("SELECT 1L AS source_id, 'site' AS source_name")
    specs = spark.sql("SELECT 'phone' AS feed, 'plain' AS layout, 0 AS shift")
    feed = spark.sql("SELECT 'f' AS shard, 1L AS line_no, 'phone' AS feed, timestamp_seconds(2) AS landed_at, 'site:2\\t555' AS line")
    store = record_store.LinkedRecordStore(spark, f"{scratch}/store", LinkInputs(dumps, feed, catalog, specs))
    store.apply(0, dumps, None)
    assert not path_exists(spark, f"{scratch}/store/changed-keys")
    store.apply(1, None, feed)
    assert [(r.shard, r.matched, r.key) for r in store.records().collect()] == [("f", True, "u")]
    # A dump that lands again without its document takes the match away.
    store.apply(2, dumps.withColumn("landed_at", F.timestamp_seconds(F.lit(3))).withColumn("line", F.lit("broken")), None)
    assert [(r.shard, r.matched, r.key) for r in store.records().collect()] == [("f", False, "noUrlAvailable")]


def write_tables(spark, folder, feed_lines):
    """Made-up inputs: two dump lines of one document under two keys, and the given feed lines."""
    dumps = spark.sql("""SELECT 'd' AS shard, id + 1 AS line_no, timestamp_seconds(1) AS landed_at, concat(
        'u\\t{"_source":{"sources_id":1,"incoming_id":', id + 2, ',"id":3,"url":"u"}}') AS line FROM range(2)""")
    tables = {"document_lines": dumps, "extraction_lines": spark.sql(feed_lines), "source_catalog": spark.sql("SELECT 1L AS source_id, 'site' AS source_name"),
              "feed_specs": spark.sql("SELECT * FROM VALUES ('phone', 'plain', 0), ('email', 'plain', 0) AS t(feed, layout, shift)")}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")


def test_values_of_a_record_are_gathered_once(spark, scratch):
    write_tables(spark, scratch, """SELECT concat('f', line_no) AS shard, line_no, feed, timestamp_seconds(2) AS landed_at, line FROM VALUES
        (1L, 'phone', 'site:2\\t555,444'), (2L, 'phone', 'site:3\\t555,é'), (3L, 'email', 'site:3\\t'), (4L, 'phone', 'site:9\\t1') AS t(line_no, feed, line)""")
    records = value_reports.merged_document_record(spark, scratch)
    # The two steps of one grouping.
    assert sum("ObjectHashAggregate" in row for row in plan_of(records).splitlines()) == 2
    assert [tuple(r) for r in records.collect()] == [(3, "u", '{"adId":3,"url":"u","phone":["444","555","é"]}')]


def test_only_sampled_lines_are_decoded(spark, scratch, monkeypatch):
    # Every tenth line has no payload.
    write_tables(spark, scratch, """SELECT 'f' AS shard, id AS line_no, 'phone' AS feed, timestamp_seconds(2) AS landed_at,
        concat('site:', id % 4, if(id % 10 = 0, '', '\\t555')) AS line FROM range(1000)""")
    given, decode = [], decoded.extraction_rows

    def counted(lines, *args, **kwargs):
        given.append(lines.count())
        return decode(lines, *args, **kwargs)

    monkeypatch.setattr(decoded, "extraction_rows", counted)
    found = {r.feed: r for r in link_audits.estimated_feed_yield(spark, scratch, lines=90).collect()}
    assert len(given) == 1 and 50 < given[0] < 150
    assert found["email"].sampled_lines == 0 and found["email"].rate is None
    assert 50 < found["phone"].sampled_lines <= given[0] and 0.3 < found["phone"].rate < 0.7
