"""Tables written by micro-batches, exactly once and in few folders.

A micro-batch that is run again after a stop must leave a table as if it had run
once. So it writes to a place that follows from its number alone, and replaces
what it finds there.

* A *log* keeps the rows of every micro-batch. Each one writes a small slot of its
  own. With the last slot of a cycle, the cycle's rows are written together as one
  folder, and the next micro-batch uses the first slot again.
* A *snapshot* keeps the latest state only. Micro-batches write two sides in turn,
  each from the other, so the last complete state is always there.

Rows carry the number of their micro-batch in ``batch``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.sources.tables import exists

# Micro-batches whose rows end up in one folder of a log.
CYCLE = 64


def append(rows: DataFrame, path: str, batch: int, cycle: int = CYCLE) -> DataFrame:
    """Write the rows of a micro-batch to the log at ``path``; returns them as written."""
    number, slot = divmod(batch, cycle)
    place = f"{path}/recent/slot={slot}"
    rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(place)
    spark = rows.sparkSession
    written = spark.read.parquet(place)
    if slot == cycle - 1:
        recent = spark.read.schema(written.schema).parquet(f"{path}/recent")
        together = recent.where(F.col("batch").between(number * cycle, batch)).select(*written.columns)
        together.write.mode("overwrite").parquet(f"{path}/cycles/cycle={number}")
    return written.drop("batch")


def read_log(spark: SparkSession, path: str, before: int | None = None, cycle: int = CYCLE) -> DataFrame | None:
    """All rows of a log with their ``batch``, or those below ``before``; None if there is no log yet."""
    if not exists(spark, f"{path}/recent"):
        return None
    rows = spark.read.parquet(f"{path}/recent").drop("slot")
    if exists(spark, f"{path}/cycles"):
        cycles = spark.read.parquet(f"{path}/cycles")
        last = cycles.select("cycle").distinct().agg(F.max("cycle")).first()[0]
        if last is not None:
            rows = rows.where(F.col("batch") >= (last + 1) * cycle).unionByName(cycles.drop("cycle"))
    return rows if before is None else rows.where(F.col("batch") < before)


def replace(rows: DataFrame, path: str, batch: int) -> None:
    """Write the state after a micro-batch to the snapshot at ``path``."""
    rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(f"{path}/side={batch % 2}")


def read_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The latest state of a snapshot, or the latest one below micro-batch ``before``; None if there is none."""
    sides = []
    for side in (0, 1):
        if exists(spark, f"{path}/side={side}"):
            rows = spark.read.parquet(f"{path}/side={side}")
            number = rows.agg(F.max("batch")).first()[0]
            if number is not None and (before is None or number < before):
                sides.append((number, rows.drop("batch")))
    return max(sides, key=lambda side: side[0])[1] if sides else None


def latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest micro-batch for each key of a log."""
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank", "batch")
