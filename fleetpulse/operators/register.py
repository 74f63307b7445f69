"""A stored register of each vehicle's first record, and stored totals kept with it.

The register is a Parquet table partitioned by ``batch``: batch 0 holds the
seed (for example the first records of the history backfill) and each later
batch holds only the first records of vehicles never seen before it. The
totals table keeps one version per batch, ``totals/batch=N``, with the
vehicle count per (route, type) after that batch.

Applying batch N reads only the register's earlier batches and the totals of
the latest earlier batch, and overwrites exactly its own partition and
version. Applying the same batch again therefore changes nothing, which makes
the upsert safe to retry after a failure and to call from a streaming
``foreachBatch`` with the micro-batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators.counts import total_traffic
from fleetpulse.operators.vehicles import unique_vehicles
from fleetpulse.schema import PAIR_KEYS, TELEMETRY_COLUMNS, TELEMETRY_SCHEMA, TOTALS_SCHEMA, VEHICLE_KEY
from fleetpulse.session import materialize

REGISTER_SCHEMA = T.StructType(TELEMETRY_SCHEMA.fields + [T.StructField("batch", T.LongType())])
VERSIONED_TOTALS_SCHEMA = T.StructType(TOTALS_SCHEMA.fields + [T.StructField("batch", T.LongType())])


def register_path(root: str) -> str:
    return f"{root}/register"


def totals_path(root: str) -> str:
    return f"{root}/totals"


def read_register(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The stored register (ten telemetry columns and ``batch``); only batches below ``before`` if given.

    The bound on ``batch`` prunes whole partitions at planning time.
    """
    register = spark.read.schema(REGISTER_SCHEMA).parquet(register_path(root))
    if before is not None:
        register = register.where(F.col("batch") < F.lit(before))
    return register


def read_totals(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The latest stored totals version (below ``before`` if given): routeId, vehicleType, vehicle_count."""
    versions = spark.read.schema(VERSIONED_TOTALS_SCHEMA).parquet(totals_path(root))
    if before is not None:
        versions = versions.where(F.col("batch") < F.lit(before))
    latest = versions.agg(F.max("batch")).scalar()
    return versions.where(F.col("batch") == latest).select(*PAIR_KEYS, "vehicle_count")


def add_counts(base: DataFrame, increments: DataFrame) -> DataFrame:
    """Totals per pair: ``base`` plus ``increments``; pairs from either side, null equal to null."""
    keys = list(PAIR_KEYS)
    both = base.select(*keys, "vehicle_count").unionByName(increments.select(*keys, "vehicle_count"))
    return both.groupBy(*keys).agg(F.sum("vehicle_count").cast("long").alias("vehicle_count"))


def seed(root: str, first_records: DataFrame, totals: DataFrame | None = None) -> None:
    """Write batch 0 of the register and its totals from first records (one row per vehicle)."""
    first_records.select(*TELEMETRY_COLUMNS).write.mode("overwrite").parquet(f"{register_path(root)}/batch=0")
    spark = first_records.sparkSession
    stored = spark.read.schema(TELEMETRY_SCHEMA).parquet(f"{register_path(root)}/batch=0")
    counts = totals if totals is not None else total_traffic(stored)
    counts.select(*PAIR_KEYS, "vehicle_count").write.mode("overwrite").parquet(f"{totals_path(root)}/batch=0")


# A batch with at most this many distinct vehicles looks them up in the
# register through a broadcast of their ids (about 100 bytes each), so the
# register is scanned where it lies instead of being shuffled on every batch.
# Larger batches use a shuffle join.
BROADCAST_LOOKUP_KEYS = 1_000_000


def new_first_records(
    known: DataFrame, rows: DataFrame, key: str = VEHICLE_KEY, broadcast_limit: int = BROADCAST_LOOKUP_KEYS
) -> DataFrame:
    """First records of the vehicles in ``rows`` that ``known`` does not hold.

    ``rows`` is reduced to one first record per vehicle before any join, so
    vehicle skew does not reach an exchange. The reduced set is computed once
    and counted: up to ``broadcast_limit`` vehicles, their ids are broadcast
    to filter the register's key column without a shuffle, and the few known
    ids that survive (no more than the batch's own) are broadcast back to the
    anti join. Above the limit, or with a limit of 0, both sides are shuffled
    by vehicle.
    """
    firsts = unique_vehicles(rows, key)
    if broadcast_limit > 0:
        firsts = materialize(firsts)
        if firsts.count() <= broadcast_limit:
            seen = known.select(key).join(F.broadcast(firsts.select(key)), key, "left_semi")
            return firsts.join(F.broadcast(seen), key, "left_anti")
    return firsts.join(known.select(key), key, "left_anti")


def apply_batch(spark: SparkSession, root: str, batch: int, rows: DataFrame) -> DataFrame:
    """Upsert the valid telemetry ``rows`` of batch ``batch`` (> 0); returns the rows it inserted.

    New vehicles are inserted with their first record; vehicles already in
    the register keep theirs. The totals version of the batch adds the new
    vehicles to the latest earlier version.
    """
    if batch <= 0:
        raise ValueError("batch 0 is the seed; live batches start at 1")
    known = read_register(spark, root, before=batch)
    target = f"{register_path(root)}/batch={batch}"
    new_first_records(known, rows.select(*TELEMETRY_COLUMNS)).write.mode("overwrite").parquet(target)
    inserted = spark.read.schema(TELEMETRY_SCHEMA).parquet(target)
    updated = add_counts(read_totals(spark, root, before=batch), total_traffic(inserted))
    updated.write.mode("overwrite").parquet(f"{totals_path(root)}/batch={batch}")
    return inserted


def register_rows(spark: SparkSession, root: str) -> DataFrame:
    """The whole register: one row per vehicle with its ten telemetry columns."""
    return read_register(spark, root).select(*TELEMETRY_COLUMNS)
