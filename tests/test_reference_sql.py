"""Each query against its reference SQL in DuckDB, at sf0.01 and on the table copy with odd rows."""

import os

import pytest

from crawlink.plans import decoding, document_reports as dr, extraction_reports as er, linking, value_reports as vr
from tests.oracle import assert_same

CASES = [
    ("decode_documents", decoding.decode_documents, decoding.DECODE_DOCUMENTS_SQL),
    ("decode_extractions", decoding.decode_extractions, decoding.DECODE_EXTRACTIONS_SQL),
    ("resolve_source_id", decoding.resolve_source_id, decoding.RESOLVE_SOURCE_ID_SQL),
    ("resolve_source_name", decoding.resolve_source_name, decoding.RESOLVE_SOURCE_NAME_SQL),
    ("link_extractions", linking.link_extractions, linking.LINK_EXTRACTIONS_SQL),
    ("matched_rows", linking.matched_rows, linking.MATCHED_ROWS_SQL),
    ("unmatched_rows", linking.unmatched_rows, linking.UNMATCHED_ROWS_SQL),
    ("link_counts", linking.link_counts, linking.LINK_COUNTS_SQL),
    ("feed_yield", linking.feed_yield, linking.FEED_YIELD_SQL),
    ("per_source_yield", linking.per_source_yield, linking.PER_SOURCE_YIELD_SQL),
    ("unmatched_reasons", linking.unmatched_reasons, linking.UNMATCHED_REASONS_SQL),
    ("output_key_skew", linking.output_key_skew, linking.OUTPUT_KEY_SKEW_SQL),
    ("crawl_id_forms", er.crawl_id_forms, er.CRAWL_ID_FORMS_SQL),
    ("unknown_source_names", er.unknown_source_names, er.UNKNOWN_SOURCE_NAMES_SQL),
    ("duplicate_extraction_lines", er.duplicate_extraction_lines, er.DUPLICATE_EXTRACTION_LINES_SQL),
    ("payload_width_profile", er.payload_width_profile, er.PAYLOAD_WIDTH_PROFILE_SQL),
    ("top_payload_values", er.top_payload_values, er.TOP_PAYLOAD_VALUES_SQL),
    ("hot_link_keys", er.hot_link_keys, er.HOT_LINK_KEYS_SQL),
    ("cross_feed_key_overlap", er.cross_feed_key_overlap, er.CROSS_FEED_KEY_OVERLAP_SQL),
    ("sort_by_key", er.sort_by_key, er.SORT_BY_KEY_SQL),
    ("widen_payload", er.widen_payload, er.WIDEN_PAYLOAD_SQL),
    ("filter_contains", er.filter_contains, er.FILTER_CONTAINS_SQL),
    ("sample_to_limit", er.sample_to_limit, er.SAMPLE_TO_LIMIT_SQL),
    ("document_decode_errors", dr.document_decode_errors, dr.DOCUMENT_DECODE_ERRORS_SQL),
    ("url_key_mismatch", dr.url_key_mismatch, dr.URL_KEY_MISMATCH_SQL),
    ("document_key_fanout", dr.document_key_fanout, dr.DOCUMENT_KEY_FANOUT_SQL),
    ("document_versions", dr.document_versions, dr.DOCUMENT_VERSIONS_SQL),
    ("late_documents", dr.late_documents, dr.LATE_DOCUMENTS_SQL),
    ("orphan_documents", dr.orphan_documents, dr.ORPHAN_DOCUMENTS_SQL),
    ("redelivered_shards", dr.redelivered_shards, dr.REDELIVERED_SHARDS_SQL),
    ("document_feed_profile", vr.document_feed_profile, vr.DOCUMENT_FEED_PROFILE_SQL),
    ("merged_document_record", vr.merged_document_record, vr.MERGED_DOCUMENT_RECORD_SQL, ("value",)),
    ("extraction_value_index", vr.extraction_value_index, vr.EXTRACTION_VALUE_INDEX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, case):
    name, query, sql, *json_cols = case
    folder = os.path.join(data_root, scale)
    assert_same(query(spark, folder), folder, sql, json_cols[0] if json_cols else ())


INCREMENTAL = [
    ("ingest_documents", "ingest_documents", "INGEST_DOCUMENTS_SQL"),
    ("ingest_extractions", "ingest_extractions", "INGEST_EXTRACTIONS_SQL"),
    ("ingest_new_files", "ingest_new_files", "INGEST_EXTRACTIONS_SQL"),
    ("upsert_documents", "upsert_documents", "UPSERT_DOCUMENTS_SQL"),
    ("resume_link_after_stop", "resume_link_after_stop", "RESUME_LINK_AFTER_STOP_SQL"),
]


@pytest.mark.parametrize("case", INCREMENTAL, ids=[c[0] for c in INCREMENTAL])
def test_incremental_job_matches_reference_sql(spark, data_root, case):
    from crawlink.plans import incremental

    name, fn, sql = case
    folder = os.path.join(data_root, "sf0.01")
    json_cols = ("value",) if name == "resume_link_after_stop" else ()
    assert_same(getattr(incremental, fn)(spark, folder), folder, getattr(incremental, sql), json_cols)
