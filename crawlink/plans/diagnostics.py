"""Stage diagnostics of the link job: row, key and payload counts per stage, and how the rows of
each stage spread over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.operators.link import KEYS
from crawlink.plans import decoded
from crawlink.plans.link_job import LinkOptions, run_link_job
from crawlink.plans.linking import document_key_counts
from crawlink.plans.reference_sql import with_base
from crawlink.session import fresh_path, shared_dir


def stage_counts(spark: SparkSession, folder: str, feed: str = "phone") -> DataFrame:
    """Rows, rows with both key halves, and payload values at the main stages for one feed.

    The linked and matched figures come from per-key sums of the two sides (lines and payload
    values per key times documents per key), so the hot key's fan-out is counted, not built."""
    inputs = decoded.inputs(spark, folder)
    docs = decoded.valid(decoded.document_rows(inputs.document_lines))
    ext = decoded.valid(decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs,
                                                inputs.source_catalog, [feed]))
    # Each side feeds two aggregates; the narrow decoded rows are checkpointed so that the raw
    # lines are read once.
    shared_dir(spark)
    docs = docs.select("source_key", "crawl_key", "doc_id").checkpoint()
    ext = ext.select("source_key", "crawl_key", "payload").checkpoint()
    keyed = F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull()
    doc_stage = docs.agg(F.lit("document_decoded").alias("stage"), F.count(F.lit(1)).alias("rows"),
                         F.count_if(keyed).alias("keyed_rows"), F.lit(None).cast("bigint").alias("payload_values"))
    ext_stage = ext.agg(F.lit("extraction_decoded").alias("stage"), F.count(F.lit(1)).alias("rows"),
                        F.count_if(keyed).alias("keyed_rows"),
                        F.coalesce(F.sum(F.size("payload")), F.lit(0)).cast("bigint").alias("payload_values"))
    per_key = ext.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines"), F.sum(F.size("payload")).alias("values"))
    joined = per_key.join(document_key_counts(docs), KEYS, "left").fillna(0, ["documents", "good_documents"])
    fan = F.greatest(F.col("documents"), F.lit(1))
    good = F.col("good_documents")

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast("bigint")

    link_stage = joined.agg(F.lit("linked").alias("stage"), total(F.col("lines") * fan).alias("rows"),
                            total(F.col("lines") * fan).alias("keyed_rows"),
                            total(F.col("values") * fan).alias("payload_values"))
    match_stage = joined.agg(F.lit("matched").alias("stage"), total(F.col("lines") * good).alias("rows"),
                             total(F.col("lines") * good).alias("keyed_rows"),
                             total(F.col("values") * good).alias("payload_values"))
    out = doc_stage.unionByName(ext_stage).unionByName(link_stage).unionByName(match_stage)
    return out.select("stage", *[F.col(c).cast("bigint").alias(c) for c in ("rows", "keyed_rows", "payload_values")])


def partition_profile(spark: SparkSession, folder: str, feed: str = "phone") -> DataFrame:
    """How the link job of one feed spread its rows: per stored stage the partitions with rows, all rows,
    and the mean and largest number of rows in a partition. The figures are those of the run itself,
    read from the files that its partitions wrote."""
    run = run_link_job(spark, decoded.inputs(spark, folder), fresh_path(spark, "profiled"), [feed], LinkOptions(debug=1))
    rows = [(stage, parts, rows, rows // max(parts, 1), largest) for stage, parts, rows, largest in run.partitions]
    return spark.createDataFrame(rows, "stage string, partitions int, rows long, mean_rows long, max_rows long")


STAGE_COUNTS_SQL = with_base("""
SELECT 'document_decoded' AS stage, count(*) AS rows,
       count(*) FILTER (WHERE source_key IS NOT NULL AND crawl_key IS NOT NULL) AS keyed_rows,
       NULL::BIGINT AS payload_values
FROM docs WHERE error IS NULL
UNION ALL
SELECT 'extraction_decoded', count(*), count(*), coalesce(sum(len(payload)), 0) FROM good_ext WHERE feed = 'phone'
UNION ALL
SELECT 'linked', count(*), count(*), coalesce(sum(len(payload)), 0) FROM linked WHERE feed = 'phone'
UNION ALL
SELECT 'matched', count(*), count(*), coalesce(sum(len(payload)), 0) FROM linked
WHERE feed = 'phone' AND coalesce(doc_id <> 0, false)""")
