"""Stored tables that are kept current by merging batches of rows.

A table is cut into buckets. A merge rewrites only the buckets that its rows fall
into. Each bucket has two sides: a merge writes the older one from the newer one,
so a job that is stopped half-way leaves every bucket complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.session import materialize
from fleetpulse.sources.tables import exists


def _stored_schema(schema: T.StructType) -> T.StructType:
    places = [T.StructField("version", T.LongType()), T.StructField("bucket", T.IntegerType()), T.StructField("side", T.IntegerType())]
    return T.StructType([*schema.fields, *places])


def _current(stored: DataFrame) -> dict[int, tuple[int, int]]:
    """The side and version that hold each bucket's latest rows; one entry per bucket."""
    sides = stored.groupBy("bucket", "side").agg(F.max("version").alias("version"))
    latest = sides.groupBy("bucket").agg(F.max(F.struct("version", "side")).alias("latest")).collect()
    return {row.bucket: (row.latest.side, row.latest.version) for row in latest}


def _rows_of(current: dict[int, tuple[int, int]]) -> Column:
    """Filter on the folders that hold the latest rows of the given buckets."""
    by_side = [[b for b, (side, _) in current.items() if side == n] for n in (0, 1)]
    return (F.col("side") == 0) & F.col("bucket").isin(by_side[0]) | (F.col("side") == 1) & F.col("bucket").isin(by_side[1])


def merge(
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    reduce: Callable[[DataFrame], DataFrame],
    bucket: Column,
    spread: Column | None = None,
) -> None:
    """Merge ``rows`` into the table at ``path``, which is made if it does not exist.

    ``reduce`` turns rows of whole buckets into what the table keeps of them, with
    the columns of ``schema``; it is applied to the new rows, and again to them and
    the stored ones together. ``bucket`` gives a row's bucket and must stay the same
    over the life of a table. Each bucket is written by one task, or by several that
    divide it by ``spread``.
    """
    spark = rows.sparkSession
    came = materialize(reduce(rows).withColumn("bucket", bucket.cast("int")))
    touched = [row.bucket for row in came.select("bucket").distinct().collect()]
    merged, current = came.select(*schema.names), {}
    if exists(spark, path):
        stored = spark.read.schema(_stored_schema(schema)).parquet(path).where(F.col("bucket").isin(touched))
        current = _current(stored)
        merged = reduce(merged.unionByName(stored.where(_rows_of(current)).select(*schema.names)))
    places = [(b, 1 - side, version + 1) for b, (side, version) in current.items()]
    places += [(b, 0, 1) for b in touched if b not in current]
    targets = spark.createDataFrame(places, "bucket int, side int, version long")
    (
        merged.withColumn("bucket", bucket.cast("int"))
        .join(F.broadcast(targets), "bucket")
        .repartition("bucket", *([] if spread is None else [spread]))
        .select(*_stored_schema(schema).names)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "side")
        .parquet(path)
    )


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest rows of every bucket of the table at ``path``."""
    stored = spark.read.schema(_stored_schema(schema)).parquet(path)
    return stored.where(_rows_of(_current(stored))).select(*schema.names)
