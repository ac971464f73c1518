"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import datetime
import decimal
import json
import math
import os

import duckdb

TABLES = ("document_lines", "extraction_lines", "source_catalog", "feed_specs")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, json_cols, name):
    if v is None:
        return None
    if name in json_cols and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return round(f, 9) if not math.isnan(f) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, (), "") for x in v)
    return v


def normalise(columns, rows, json_cols=()):
    return sorted(
        (tuple(_norm(v, json_cols, c) for c, v in zip(columns, r)) for r in rows),
        key=lambda t: repr(t),
    )


def assert_same(spark_df, folder, sql, json_cols=()):
    cols = spark_df.columns
    got = normalise(cols, [tuple(r) for r in spark_df.collect()], json_cols)
    dcols, drows = duck(folder, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    want = normalise(cols, drows, json_cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
