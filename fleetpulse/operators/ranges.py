"""Working through ordered rows in many tasks: consecutive ranges of about equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ranges that an ordered table is cut into.
RANGES = 256


def as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def position(df: DataFrame, column: str) -> Column:
    """An order column as a number; times as microseconds."""
    is_time = isinstance(df.schema[column].dataType, T.TimestampType)
    return F.unix_micros(column) if is_time else F.col(column).cast("long")


def with_range(df: DataFrame, order_by: str | Sequence[str], ranges: int = RANGES) -> DataFrame:
    """``df`` with ``_bucket``: the number of the consecutive range that holds the row.

    Ranges are cut at quantiles of the first order column, so they hold about
    equally many rows however the rows are spread over it. Rows equal in that
    column share a range. Runs a job for the quantiles, of which there are ``ranges - 1``.
    """
    place = position(df, as_list(order_by)[0])
    shares = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(place, shares, 10_000)).first()[0] if shares else None
    if not cuts:
        return df.withColumn("_bucket", F.lit(0))
    passed = F.filter(F.lit(sorted(set(cuts))), lambda cut: cut <= place)
    return df.withColumn("_bucket", F.size(passed))
