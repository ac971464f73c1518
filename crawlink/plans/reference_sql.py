"""Shared SQL fragments that restate the decoders and the link in plain SQL (DuckDB dialect).

They are written independently of the DataFrame code and serve as reference answers in tests:
each query module builds its own ``*_SQL`` constant from these common table expressions over
views named ``document_lines``, ``extraction_lines``, ``source_catalog`` and ``feed_specs``.
"""

# Current content of every file, decoded: documents, then extractions, then the link and records.
BASE_CTES = r"""
all_docs AS (
    SELECT DISTINCT d.shard, d.line_no, d.landed_at, d.line
    FROM document_lines d
    JOIN (SELECT shard, max(landed_at) AS landed_at FROM document_lines GROUP BY shard) m
      ON d.shard = m.shard AND d.landed_at = m.landed_at
),
cur_docs AS (SELECT * FROM all_docs WHERE {doc_filter}),
doc_split AS (
    SELECT shard, line_no, landed_at, line, string_split(line, chr(9)) AS f
    FROM cur_docs
),
doc_json AS (
    SELECT *, CASE WHEN len(f) = 2 AND json_valid(f[2]) THEN f[2] END AS j FROM doc_split
),
doc_checked AS (
    SELECT *,
        CASE WHEN len(f) <> 2 THEN 'bad_split'
             WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
             WHEN json_extract(j, '$._source.sources_id') IS NULL
               OR json_extract(j, '$._source.incoming_id') IS NULL
               OR json_extract(j, '$._source.id') IS NULL THEN 'missing_field'
             WHEN json_type(j, '$._source.id') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
               OR (json_type(j, '$._source.id') = 'UBIGINT'
                   AND try_cast(json_extract_string(j, '$._source.id') AS BIGINT) IS NULL) THEN 'bad_id'
        END AS error
    FROM doc_json
),
docs AS (
    SELECT shard, line_no, landed_at, line, error,
        CASE WHEN error IS NULL THEN f[1] END AS lead_url,
        CASE WHEN error IS NULL AND json_type(j, '$._source.sources_id') <> 'NULL'
             THEN json_extract(j, '$._source.sources_id')::VARCHAR END AS source_key,
        CASE WHEN error IS NULL AND json_type(j, '$._source.incoming_id') <> 'NULL'
             THEN json_extract(j, '$._source.incoming_id')::VARCHAR END AS crawl_key,
        CASE WHEN error IS NULL AND json_type(j, '$._source.id') IN ('BIGINT', 'UBIGINT')
             THEN json_extract_string(j, '$._source.id')::BIGINT END AS doc_id,
        CASE WHEN error IS NULL THEN json_extract_string(j, '$._source.url') END AS url,
        CASE WHEN error IS NULL
             THEN try_cast(json_extract_string(j, '$._source.crawled_at') AS TIMESTAMPTZ) END AS crawled_at
    FROM doc_checked
),
all_ext AS (
    SELECT DISTINCT e.feed, e.shard, e.line_no, e.landed_at, e.line
    FROM extraction_lines e
    JOIN (SELECT shard, max(landed_at) AS landed_at FROM extraction_lines GROUP BY shard) m
      ON e.shard = m.shard AND e.landed_at = m.landed_at
),
cur_ext AS (SELECT * FROM all_ext WHERE {ext_filter}),
ext_split AS (
    SELECT c.*, string_split(c.line, chr(9))[s.shift + 1:] AS kept
    FROM cur_ext c JOIN feed_specs s ON c.feed = s.feed
    WHERE s.shift IS NOT NULL
),
ext_checked AS (
    SELECT *,
        CASE WHEN len(kept) <> 2 THEN 'bad_split'
             WHEN len(string_split(kept[1], ':')) <> 2 THEN 'bad_key' END AS error
    FROM ext_split
),
ext_parts AS (
    SELECT feed, shard, line_no, landed_at, line, error,
        CASE WHEN error IS NULL THEN string_split(kept[1], ':')[1] END AS source_name,
        CASE WHEN error IS NULL THEN string_split(kept[1], ':')[2] END AS crawl_text,
        CASE WHEN error IS NULL THEN string_split(kept[2], ',') END AS payload
    FROM ext_checked
),
ext AS (
    SELECT x.*,
        CASE WHEN x.error IS NULL
             THEN coalesce(c.source_id::VARCHAR, to_json('unknownsourcename_' || x.source_name)::VARCHAR) END AS source_key,
        CASE WHEN x.error IS NULL
             THEN coalesce(CASE WHEN regexp_full_match(x.crawl_text, '\s*[+-]?[0-9]+\s*')
                                THEN try_cast(regexp_replace(x.crawl_text, '^\s+|\s+$', '', 'g') AS BIGINT)::VARCHAR END,
                           to_json(x.crawl_text)::VARCHAR) END AS crawl_key
    FROM ext_parts x LEFT JOIN source_catalog c ON x.source_name = c.source_name
),
good_docs AS (
    SELECT * FROM docs WHERE error IS NULL AND source_key IS NOT NULL AND crawl_key IS NOT NULL
),
good_ext AS (SELECT * FROM ext WHERE error IS NULL),
linked AS (
    SELECT e.feed, e.shard, e.line_no, e.source_key, e.crawl_key, e.payload, d.doc_id, d.url,
           d.shard IS NOT NULL AS joined
    FROM good_ext e LEFT JOIN good_docs d
      ON e.source_key = d.source_key AND e.crawl_key = d.crawl_key
),
named AS (
    SELECT l.*, coalesce(c.source_name, 'unknownsourceid_' ||
               CASE WHEN l.source_key LIKE '"%' THEN json_extract_string(l.source_key, '$')
                    ELSE l.source_key END) AS source_name_out
    FROM linked l LEFT JOIN source_catalog c ON l.source_key = c.source_id::VARCHAR
),
records AS (
    SELECT feed, shard, line_no, source_key, source_name_out, doc_id, url,
        coalesce(doc_id <> 0, false) AS matched,
        coalesce(nullif(url, ''), 'noUrlAvailable') AS key,
        to_json(map_from_entries(list_filter(
            [('sourceId', CASE WHEN source_key <> '0' THEN source_key::JSON END),
             ('sourceName', CASE WHEN source_name_out <> '' THEN to_json(source_name_out) END),
             ('crawlId', CASE WHEN crawl_key NOT IN ('0', '""') THEN crawl_key::JSON END),
             ('adId', CASE WHEN doc_id <> 0 THEN to_json(doc_id) END),
             ('url', CASE WHEN url <> '' THEN to_json(url) END)]
            || list_transform(payload, lambda v, i: ('stanfordExtraction' || i::VARCHAR,
                                                     CASE WHEN v <> '' THEN to_json(v) END)),
            lambda e: e[2] IS NOT NULL))) AS value
    FROM named
)
"""


def with_base(select: str, ctes: str = "", doc_filter: str = "TRUE", ext_filter: str = "TRUE") -> str:
    """A full statement: the shared CTEs, then ``ctes`` (more ``name AS (...)`` items), then
    ``select``. The filters restrict the current lines (``all_docs``, ``all_ext``) the chain
    decodes."""
    base = BASE_CTES.strip().replace("{doc_filter}", doc_filter).replace("{ext_filter}", ext_filter)
    more = ",\n" + ctes.strip() if ctes.strip() else ""
    return "WITH " + base + more + "\n" + select.strip()


def hash_sample_filter(table: str, limit: int, seed: int, where: str = "TRUE") -> str:
    """Condition keeping a line when the first 8 hex digits of md5(seed ':' line) fall below
    min(1, limit / n) x 2^32, n being the lines of ``table`` matching ``where``."""
    return (f"({where}) AND ('0x' || left(md5('{seed}:' || line), 8))::UBIGINT < "
            f"least(1.0, {limit} / (SELECT count(*) FROM {table} WHERE {where})) * 4294967296")
