"""Decoders: raw lines into typed rows, or an error reason.

Document lines are ``<url> TAB <json>``. The JSON is parsed once by ``from_json`` with only the
fields a job needs; the key halves and the id are read as VARIANT so that an integer, a quoted
string and a JSON null stay distinguishable, and an absent field is SQL null.

Extraction lines are ``[<auxId> TAB] <sourceName>:<crawlId> TAB <payload>``; ``shift`` leading
fields are dropped according to the feed's layout. Error rows keep their position and reason and
null derived columns; callers route them to a quarantine instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlink.functions.keys import integer_or_text_key, json_string, variant_key

# Error reasons of a dump line, checked in this order.
BAD_SPLIT = "bad_split"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_ID = "bad_id"
# Error reason of an extraction key without exactly one colon.
BAD_KEY = "bad_key"

_DOCUMENT_SCHEMA = (
    "array<struct<_source: struct<sources_id: variant, incoming_id: variant, id: variant, "
    "url: string, crawled_at: string>>>"
)


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose value is computed once per row.

    Spark copies the expression of a plain column into every filter and join condition on it or on
    columns made from it, which would split or parse each line many times. It refers to the output of
    a generator instead. The generator only passes on a value computed before it, since Spark interprets
    the expressions inside generators where it compiles those of plain columns."""
    return df.withColumn("_value", value).select(*df.columns, F.explode(F.array("_value")).alias(name))


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _in_list(text: Column) -> Column:
    """The text as the content of a JSON list: anything after the first value makes it invalid or
    adds an element, where a parser of single values would stop reading."""
    return F.concat(F.lit("["), text, F.lit("]"))


def _one_value(text: Column) -> Column:
    """False if the text closes the list it is put in (see :func:`_in_list`) and goes on after it. That
    takes a bracket after a brace; such a text must also be valid as the value of an object."""
    closes = text.rlike(r"\}\s*\]")
    return ~closes | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()


def _is_json_object(text: Column) -> Column:
    listed = F.try_parse_json(_in_list(text))
    first = F.try_variant_get(listed, "$[0]", "variant")
    return F.coalesce(F.schema_of_variant(first).startswith("OBJECT"), F.lit(False)) & F.try_variant_get(
        listed, "$[1]", "variant").isNull() & _one_value(text)


def utc_time(text: Column) -> Column:
    """ISO date or date and time as a timestamp, UTC unless it names an offset; null for other text."""
    date, time, zone = r"^\d{4}-\d{2}-\d{2}", r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?", r"(Z|[+-]\d{2}:?\d{2})$"
    return F.try_to_timestamp(
        F.when(text.rlike(date + time + zone), text)
        .when(text.rlike(date + time + "$"), F.concat(text, F.lit("Z")))
        .when(text.rlike(date + "$"), F.concat(text, F.lit("T00:00:00Z"))))


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def decode_document_json(df: DataFrame, lead: Column, body: Column, split_ok: Column) -> DataFrame:
    """Add ``lead_url, source_key, crawl_key, doc_id, url, crawled_at, error`` from a leading URL
    column and a JSON text column; ``split_ok`` says whether the line had exactly two fields.
    Error rows have null derived columns.

    The JSON is parsed once into a computed column, so that filters on the results never repeat the parse."""
    listed = F.from_json(_in_list(F.col("_body")), _DOCUMENT_SCHEMA, _STRICT_JSON)
    parsed = F.when(_one_value(F.col("_body")) & (F.size("_listed") == 1), F.get(F.col("_listed"), F.lit(0)))
    doc = F.col("_doc")
    src = doc["_source"]
    # from_json may also fail on a valid object whose _source is not an object; only text that is
    # not one JSON object is bad_json, which the second check (on rows without _source) settles.
    flagged = src.isNull()
    error = (
        F.when(~F.col("_split_ok"), F.lit(BAD_SPLIT))
        .when(flagged & ~_is_json_object(F.col("_body")), F.lit(BAD_JSON))
        .when(src.isNull() | src["sources_id"].isNull() | src["incoming_id"].isNull()
              | src["id"].isNull(), F.lit(MISSING_FIELD))
        .when(~F.schema_of_variant(src["id"]).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "VOID"),
              F.lit(BAD_ID))
    )
    ok = F.col("error").isNull()
    staged = (df.withColumn("_lead", lead).withColumn("_body", body).withColumn("_split_ok", split_ok)
              .transform(with_computed, "_listed", F.when(F.col("_split_ok"), listed))
              .transform(with_computed, "_doc", parsed).withColumn("error", error))
    return staged.select(
        *df.columns,
        "error",
        F.when(ok, F.col("_lead")).alias("lead_url"),
        F.when(ok, variant_key(src["sources_id"])).alias("source_key"),
        F.when(ok, variant_key(src["incoming_id"])).alias("crawl_key"),
        F.when(ok & ~F.is_variant_null(src["id"]), src["id"].cast("bigint")).alias("doc_id"),
        F.when(ok, src["url"]).alias("url"),
        F.when(ok, utc_time(src["crawled_at"])).alias("crawled_at"),
    )


def decode_document_columns(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``lead_url, source_key, crawl_key, doc_id, url, crawled_at, error`` decoded from the
    document line column ``<url> TAB <json>``."""
    fields = F.split(F.col(line), "\t", -1)
    return decode_document_json(df, F.get(fields, 0), F.get(fields, 1), F.size(fields) == 2)


def decode_document_pairs(pairs: DataFrame) -> DataFrame:
    """Decode ``url, json`` pairs (as read from a SequenceFile) the same way as dump lines. The
    pair's URL becomes ``lead_url``; ``url`` is the one inside the JSON."""
    renamed = pairs.withColumnRenamed("url", "_pair_url").withColumnRenamed("json", "_pair_json")
    out = decode_document_json(renamed, F.col("_pair_url"), F.col("_pair_json"), F.lit(True))
    return out.drop("_pair_url", "_pair_json")


def decode_documents(lines: DataFrame) -> DataFrame:
    """``shard, line_no, source_key, crawl_key, doc_id, url, error`` for each dump line."""
    return decode_document_columns(lines).select(
        "shard", "line_no", "source_key", "crawl_key", "doc_id", "url", "error")


def kept_fields(line: Column, shift: Column | int) -> Column:
    """Tab fields of a line after dropping ``shift`` leading ones; a negative shift keeps that many
    from the end."""
    parts = F.split(line, "\t", -1)
    shift = shift if isinstance(shift, Column) else F.lit(shift)
    start = F.when(shift >= 0, shift + 1).otherwise(F.greatest(F.size(parts) + shift + 1, F.lit(1)))
    return F.slice(parts, start, F.greatest(F.size(parts) - start + 1, F.lit(0)))


def split_extraction_columns(df: DataFrame, shift: Column | int, line: str = "line") -> DataFrame:
    """Add ``source_name, crawl_text, payload_text, error`` from a line after dropping ``shift``
    leading tab fields (a negative shift counts from the end)."""
    staged = with_computed(df, "_kept", kept_fields(F.col(line), shift))
    staged = with_computed(staged, "_key", F.split(F.get(F.col("_kept"), 0), ":", -1))
    error = (F.when(F.size("_kept") != 2, F.lit(BAD_SPLIT))
             .when(F.size("_key") != 2, F.lit(BAD_KEY)))
    ok = F.col("error").isNull()
    return staged.withColumn("error", error).select(
        *df.columns,
        "error",
        F.when(ok, F.get(F.col("_key"), 0)).alias("source_name"),
        F.when(ok, F.get(F.col("_key"), 1)).alias("crawl_text"),
        F.when(ok, F.get(F.col("_kept"), 1)).alias("payload_text"),
    )


def split_key_only_columns(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``source_name, crawl_text, payload_text, error`` for a key-only line: one field (no tab)
    holding exactly one colon. The payload is empty."""
    staged = with_computed(df, "_key", F.split(F.col(line), ":", -1))
    error = (F.when(F.col(line).contains("\t"), F.lit(BAD_SPLIT))
             .when(F.size("_key") != 2, F.lit(BAD_KEY)))
    ok = F.col("error").isNull()
    return staged.withColumn("error", error).select(
        *df.columns,
        "error",
        F.when(ok, F.get(F.col("_key"), 0)).alias("source_name"),
        F.when(ok, F.get(F.col("_key"), 1)).alias("crawl_text"),
        F.when(ok, F.lit("")).alias("payload_text"),
    )


def resolve_extraction_keys(split: DataFrame, catalog_lookup: DataFrame) -> DataFrame:
    """Add ``source_key, crawl_key, payload`` to split extraction rows.

    ``source_key`` is the catalog id (digits) of an exactly equal name, else the JSON string
    ``"unknownsourcename_<name>"``; ``crawl_key`` is the integer or text literal of the crawl id;
    ``payload`` splits on every comma and keeps empty values. ``catalog_lookup`` must be the
    broadcast ``source_name, source_id_text`` table of :func:`crawlink.sources.catalog.catalog_lookup`.
    """
    ok = F.col("error").isNull()
    keyed = with_computed(split, "crawl_key", F.when(ok, integer_or_text_key(F.col("crawl_text"))))
    joined = keyed.join(catalog_lookup, "source_name", "left")
    unknown = json_string(F.concat(F.lit("unknownsourcename_"), F.col("source_name")))
    return (
        joined.withColumn("source_key", F.when(ok, F.coalesce(F.col("source_id_text"), unknown)))
        .withColumn("payload", F.when(ok, F.split(F.col("payload_text"), ",", -1)))
        .drop("source_id_text")
    )


def split_extraction_rows(lines: DataFrame, feed_shifts: DataFrame) -> DataFrame:
    """Split current lines of payload feeds (feeds whose shift is set), each with its own shift. Keeps
    every input column and adds ``source_name, crawl_text, payload_text, error``."""
    specs = feed_shifts.where(F.col("shift").isNotNull()).select("feed", F.col("shift").alias("_shift"))
    return split_extraction_columns(lines.join(specs, "feed", "inner"), F.col("_shift")).drop("_shift")


def decode_extraction_rows(lines: DataFrame, feed_shifts: DataFrame, catalog_lookup: DataFrame) -> DataFrame:
    """Decode current lines of payload feeds (feeds whose shift is set), each with its own shift.
    Keeps every input column and adds ``source_name, crawl_text, source_key, crawl_key, payload,
    error``."""
    return resolve_extraction_keys(split_extraction_rows(lines, feed_shifts), catalog_lookup).drop("payload_text")


def decode_key_only_rows(lines: DataFrame, catalog_lookup: DataFrame) -> DataFrame:
    """Decode current lines of key-only feeds: same columns as payload feeds, empty payload."""
    split = split_key_only_columns(lines)
    return resolve_extraction_keys(split, catalog_lookup).drop("payload_text").withColumn(
        "payload", F.when(F.col("error").isNull(), F.array().cast("array<string>")))
