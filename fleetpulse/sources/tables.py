"""Readers for the stored tables, each with a fixed schema.

Reading with an explicit schema skips inference, keeps the column types
stable whatever the files hold, and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetpulse.schema import RAW_SCHEMA, TELEMETRY_SCHEMA

# The main topic, raw: one row per message (value, seq, arrival_ts).
MESSAGES = "vehicle_messages"
# The second topic, from devices that send epoch-millisecond time stamps.
MS_MESSAGES = "vehicle_ms_messages"
# A topic with several partitions (see fleetpulse.schema.PARTITION_COLUMNS).
PARTITION_MESSAGES = "vehicle_partition_messages"
# Typed readings from before the live topic.
HISTORY = "vehicle_history"


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a written table to ``target``, where nothing may be yet, so that readers find all of it or nothing."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(target).getParent())
    if files.exists(path(target)) or not files.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")


def spread(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks when the scan yields fewer.

    Like the Kafka source's ``minPartitions``: a table stored as a few large
    row groups would otherwise be parsed by a few tasks. A large table already
    has more splits than that and is left alone, so this never adds a shuffle
    at scale.
    """
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def read_raw(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Raw topic messages stored as Parquet: value, seq, arrival_ts."""
    return spread(spark.read.schema(RAW_SCHEMA).parquet(path), min_partitions)


def read_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Typed telemetry stored as Parquet: the eight fields, seq and arrival_ts."""
    return spark.read.schema(TELEMETRY_SCHEMA).parquet(path)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main topic's stored messages, spread over at least the default parallelism."""
    return read_raw(spark, table_path(data_dir, MESSAGES), spark.sparkContext.defaultParallelism)


def ms_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch-millisecond topic's stored messages, spread like :func:`messages`."""
    return read_raw(spark, table_path(data_dir, MS_MESSAGES), spark.sparkContext.defaultParallelism)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed history backfill."""
    return read_telemetry(spark, table_path(data_dir, HISTORY))
