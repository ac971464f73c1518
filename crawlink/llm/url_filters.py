"""Judge page captures by the URL lists that were in force when they were fetched.

List changes become validity intervals: an entry holds from the time it was added until it was
removed. A capture is compared with the entries for its URL, its host and every parent domain, as
of its fetch time. The join runs on entry and month, so a host with a long history or with a large
part of all captures meets only the few intervals of that month, and Spark can split its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PERIOD_SECONDS = 30 * 86_400


def _period(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / PERIOD_SECONDS)


def url_host(url: str) -> Column:
    """Lower-cased host of an absolute URL without user and port; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``kind, value, valid_from, valid_to`` from dated ``changes`` (``kind, value, action, at``).

    ``kind`` is ``domain`` or ``url`` and ``action`` is ``add`` or ``remove``. Of several changes at
    one time a removal wins; adding a listed entry again changes nothing. ``valid_to`` is null
    while the entry is listed. Changes with a null field or other words are ignored.
    """
    entry = ["kind", "value"]
    usable = changes.where("kind IN ('domain', 'url') AND action IN ('add', 'remove') AND value IS NOT NULL AND at IS NOT NULL")
    value = F.when(F.col("kind") == "domain", F.lower("value")).otherwise(F.col("value"))
    once = usable.select("kind", value.alias("value"), "at", "action").groupBy(*entry, "at").agg(
        F.min(F.col("action") == "add").alias("listed"))
    history = Window.partitionBy(*entry).orderBy("at")
    turns = once.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed <> before")
    return turns.withColumn("valid_to", F.lead("at").over(history)).where("listed").select(
        *entry, F.col("at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, blocked, entries`` for every distinct capture.

    ``entries`` are the list entries in force at ``fetched_at`` that match the capture, as sorted
    ``kind:value`` texts; ``blocked`` says whether there are any. An interval includes its start and
    excludes its end. A capture without a URL or time matches nothing. Other columns are ignored.
    """
    pages = captures.select("page_id", "url", "fetched_at").distinct()
    host = F.split(url_host("url"), r"\.")
    keyed = pages.select("page_id", "url", "fetched_at", host.alias("labels")).select(
        "page_id", "url", "fetched_at", F.explode(F.expr("""concat(
            array(struct('url' AS kind, url AS value)),
            transform(sequence(1, size(labels)),
                      i -> struct('domain' AS kind, array_join(slice(labels, i, size(labels)), '.') AS value)))""")).alias("key"),
    ).select("page_id", "url", "fetched_at", "key.*", _period(F.col("fetched_at")).alias("period"))
    last = captures.agg(F.max("fetched_at")).first()[0]
    until = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    listed = validity_intervals(changes).where(F.col("valid_from") <= F.lit(last)).withColumn(
        "period", F.explode(F.sequence(_period(F.col("valid_from")), _period(until))))
    hits = keyed.join(listed, ["kind", "value", "period"]).where(
        "fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
    found = hits.groupBy("page_id", "url", "fetched_at").agg(
        F.array_sort(F.collect_set(F.concat_ws(":", "kind", "value"))).alias("entries"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("page_id", "url", "fetched_at")]
    return pages.alias("p").join(found.alias("f"), same, "left").select(
        "p.page_id", "p.url", "p.fetched_at", F.col("entries").isNotNull().alias("blocked"),
        F.coalesce("entries", F.expr("CAST(array() AS array<string>)")).alias("entries"))
