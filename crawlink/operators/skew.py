"""Heavy link keys, found in one pass with bounded memory per task.

Each task keeps a Misra-Gries summary of at most ``capacity`` counters. A batch of rows is first
counted exactly (one vectorised grouping), merged into the summary, and the merged
summary is cut back to ``capacity`` counters by subtracting the ``capacity + 1``-th largest count
from all of them. Every count then underestimates the true count by at most ``rows / (capacity +
1)`` of that task, and the per-task summaries add up: summing them over tasks (a tiny
``groupBy``) gives estimates with ``true - N / (capacity + 1) <= estimate <= true`` overall.

Only ``capacity`` rows per task cross the shuffle, whatever the data size or skew.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from crawlink.session import shared_dir

DEFAULT_CAPACITY = 2000

# The per-task summary runs in the Python workers; shipping this module's functions by value
# means the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _counted(counts: pa.Table, keys: list[str]) -> pa.Table:
    """Counts of equal keys added up."""
    return counts.group_by(keys).aggregate([("count", "sum")]).rename_columns([*keys, "count"])


def _reduce(counts: pa.Table, capacity: int) -> pa.Table:
    if len(counts) <= capacity:
        return counts
    largest = pc.take(counts["count"], pc.select_k_unstable(counts["count"], capacity + 1, [("count", "descending")]))
    reduced = pc.subtract(counts["count"], largest[-1])
    return counts.set_column(counts.num_columns - 1, "count", reduced).filter(pc.greater(reduced, 0))


def _summaries(batches: Iterator[pa.RecordBatch], keys: list[str], capacity: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    summary: pa.Table | None = None
    rows = 0
    for batch in batches:
        rows += batch.num_rows
        ones = pa.table([*batch.columns, pa.repeat(pa.scalar(1, pa.int64()), batch.num_rows)], [*keys, "count"])
        counts = _counted(ones, keys)
        summary = _reduce(counts if summary is None else _counted(pa.concat_tables([summary, counts]), keys), capacity)
    if summary is not None:
        zeros = pa.repeat(pa.scalar(0, pa.int64()), len(summary))
        yield from summary.append_column("rows", zeros).cast(schema).combine_chunks().to_batches()
    # The row total travels in a row of its own, so cutting the summary cannot lose it.
    yield pa.RecordBatch.from_pylist([{"count": 0, "rows": rows}], schema)


def heavy_key_summary(df: DataFrame, keys: Sequence[str], capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Summed per-task summaries: one row per tracked key with its ``approx_rows`` estimate, plus
    ``total_rows`` (the exact row count, N) on every row."""
    keys = list(keys)
    schema = T.StructType(
        [T.StructField(k, df.schema[k].dataType) for k in keys]
        + [T.StructField("count", T.LongType()), T.StructField("rows", T.LongType())]
    )
    # Rows with a missing key part are counted in N but never reported as a key.
    shared_dir(df.sparkSession)
    arrow = to_arrow_schema(schema)
    per_task = df.select(*keys).mapInArrow(lambda it: _summaries(it, keys, capacity, arrow), schema).checkpoint()
    total = per_task.agg(F.sum("rows")).first()[0] or 0
    merged = per_task.where("count > 0").groupBy(*keys).agg(F.sum("count").alias("approx_rows"))
    return merged.withColumn("total_rows", F.lit(total).cast("long"))


def heavy_keys(df: DataFrame, keys: Sequence[str], share: float, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Keys with at least ``share`` of all rows, each with ``approx_rows``.

    Every key at or above ``share * N`` is reported, since its estimate is at least ``share * N -
    N / (capacity + 1)``; a reported key has at least that many true rows. With ``capacity >= 2 /
    share`` no key under ``share * N / 2`` can appear.
    """
    if capacity < math.ceil(2 / share):
        capacity = math.ceil(2 / share)
    summary = heavy_key_summary(df, keys, capacity)
    slack = F.col("total_rows") / F.lit(capacity + 1)
    cond = F.col("approx_rows") >= F.col("total_rows") * F.lit(share) - slack
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return summary.where(cond & (F.col("approx_rows") > 0)).select(*keys, "approx_rows", "total_rows")
