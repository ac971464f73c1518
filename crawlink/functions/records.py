"""Expressions that shape a linked row into its URL-keyed JSON record.

The record leaves out every empty field instead of writing null: the source key unless it is 0,
the source name, the crawl key unless it is 0 or the empty text, the document id unless it is
null or 0, the URL unless it is null or empty, and one numbered field per non-empty payload value.
Link keys are JSON literals already and go into the record as they are, so integer keys stay integers
and text keys strings; the record is joined from its members without building a map of them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlink.functions.keys import json_string

# Field name prefix of payload value N in an output record, followed by N counted from 1.
PAYLOAD_FIELD_PREFIX = "stanfordExtraction"

# Output key of a record whose linked document has no URL.
NO_URL_KEY = "noUrlAvailable"


def payload_members(payload: Column, prefix: str = PAYLOAD_FIELD_PREFIX) -> Column:
    """JSON members of the payload values, numbered from 1 over all values so that an empty value, which
    gives null, leaves a gap in the numbering."""
    name = json.dumps(prefix, ensure_ascii=False)[:-1]
    return F.transform(payload, lambda v, i: F.when(
        v != "", F.concat(F.lit(name), (i + 1).cast("string"), F.lit('":'), json_string(v))))


def record_members(
    source_key: Column,
    source_name: Column,
    crawl_key: Column,
    doc_id: Column,
    url: Column,
) -> list[Column]:
    """JSON members of the fixed record fields, null for empty ones."""

    def member(name: str, present: Column, literal: Column) -> Column:
        return F.when(present, F.concat(F.lit(f'"{name}":'), literal))

    return [
        member("sourceId", source_key != "0", source_key),
        member("sourceName", source_name != "", json_string(source_name)),
        member("crawlId", ~crawl_key.isin("0", '""'), crawl_key),
        member("adId", doc_id != 0, doc_id.cast("string")),
        member("url", url != "", json_string(url)),
    ]


def json_object(*members: Column) -> Column:
    """Compact JSON text of an object, from columns of members or of lists of members; null ones are left out."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def record_json(
    source_key: Column,
    source_name: Column,
    crawl_key: Column,
    doc_id: Column,
    url: Column,
    payload: Column,
    prefix: str = PAYLOAD_FIELD_PREFIX,
) -> Column:
    """Compact JSON text of the whole record."""
    return json_object(*record_members(source_key, source_name, crawl_key, doc_id, url), payload_members(payload, prefix))


def record_key(url: Column) -> Column:
    """Output key: the URL, or the placeholder when it is null or empty."""
    return F.coalesce(F.nullif(url, F.lit("")), F.lit(NO_URL_KEY))
