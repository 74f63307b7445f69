"""Landing raw messages as one typed table, good and bad rows apart.

A payload is costly to parse, and both the typed telemetry and the quarantine need
the outcome. So messages are parsed in one pass and written once, below
``usable=true`` and ``usable=false``. Readers of one kind never open the files of
the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions import wire
from fleetpulse.schema import FIELDS, ORDER_COLUMNS, PARTITION_RAW_SCHEMA, RECORD_SCHEMA


def landed_schema(position: Sequence[str] = ORDER_COLUMNS) -> T.StructType:
    """Columns of a landed table whose messages are placed by the columns ``position``."""
    text = [T.StructField(c, T.StringType()) for c in ("error", "value")]
    placed = [PARTITION_RAW_SCHEMA[c] for c in position]
    return T.StructType([*RECORD_SCHEMA.fields, *placed, *text, T.StructField("usable", T.BooleanType())])


def landed(raw: DataFrame, timestamp_rule: str = "text", position: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Every message parsed, with its ``error``, and ``usable`` to write the table by.

    The payload (``value``) is kept for unusable messages only.
    """
    parsed = wire.parse_payloads(raw, timestamp_rule, keep=(*position, "value"))
    usable = F.col("error").isNull()
    return parsed.select(
        *FIELDS, *position, "error", F.when(~usable, F.col("value")).alias("value"), usable.alias("usable")
    )


def write_landed(parsed: DataFrame, path: str) -> None:
    """Write a landed table, in place of what an earlier run wrote there."""
    parsed.write.mode("overwrite").partitionBy("usable").parquet(path)


def read_usable(spark: SparkSession, path: str, position: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The typed telemetry of a landed table."""
    return spark.read.schema(landed_schema(position)).parquet(path).where("usable").select(*FIELDS, *position)


def read_quarantine(spark: SparkSession, path: str, position: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The unusable messages of a landed table, with payload and error code."""
    return spark.read.schema(landed_schema(position)).parquet(path).where("NOT usable").select(*position, "value", "error")
