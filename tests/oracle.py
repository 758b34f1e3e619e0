"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_NAMES = ["gp_snapshots", "satcat_snapshots", "state_vectors", "payloads", "screening_history"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, places)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame, places: int = 6) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v, places) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, places: int = 6) -> list[tuple]:
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            cols.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        else:
            cols.append(q)
    wrapped = f"SELECT {', '.join(cols)} FROM ({sql}) AS _q"
    return [tuple(_norm(v, places) for v in r) for r in con.sql(wrapped).fetchall()]


def assert_same_rows(df: DataFrame, con, sql: str, places: int = 6) -> int:
    """Multiset equality of rows, floats rounded to ``places``; returns the row count."""
    left = Counter(spark_rows(df, places))
    right = Counter(duck_rows(con, sql, places))
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"only in Spark: {list(only_spark.items())[:5]}\nonly in DuckDB: {list(only_duck.items())[:5]}"
    )
    return sum(left.values())
