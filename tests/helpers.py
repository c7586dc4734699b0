"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os


def normalise(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted((tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def lines_frame(spark, rows):
    """emp_lines-shaped frame from (batch_id, line_no, line) tuples."""
    return spark.createDataFrame(rows, "batch_id BIGINT, line_no INT, line STRING")


def batches_frame(spark, rows):
    """emp_batches-shaped frame from (batch_id, file_name, extracted_at, loaded_at)."""
    return spark.createDataFrame(
        rows, "batch_id BIGINT, file_name STRING, extracted_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    )
