"""Compare a Spark result with DuckDB SQL over the same stored tables, as multisets of rows."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

VIEWS = ("vehicle_messages", "vehicle_ms_messages", "vehicle_history", "vehicle_partition_messages")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def difference(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark rows equal the DuckDB rows; else a short description of the difference."""
    columns, expected = duckdb_rows(data_dir, sql)
    actual = spark_df.select(*columns).collect()
    got, want = normalized(actual), normalized(expected)
    if got == want:
        return None
    from collections import Counter

    extra = list((Counter(got) - Counter(want)).elements())[:limit]
    missing = list((Counter(want) - Counter(got)).elements())[:limit]
    return f"spark rows {len(got)}, expected {len(want)}; extra {extra}; missing {missing}"
