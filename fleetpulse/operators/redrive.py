"""Working off the quarantine: unusable messages whose fault can be repaired become telemetry.

Messages are judged again with two faults forgiven: a repeated field takes its last
value, and the time stamp may have another known form. The outcome is a landed
table (:mod:`fleetpulse.operators.landing`) beside the one that holds the quarantine,
always made from the whole quarantine. So a run can be repeated or stopped without
adding a message twice. ``error`` stays the code that the message was set aside for.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import wire
from fleetpulse.operators import landing
from fleetpulse.schema import FIELDS, ORDER_COLUMNS, TELEMETRY_COLUMNS


@contextmanager
def _repeated_fields_allowed(spark: SparkSession) -> Iterator[None]:
    """Payloads parsed by queries that are made and run inside take the last value of a repeated field."""
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_mended(quarantine: DataFrame, path: str) -> None:
    """Judge quarantined messages again and write them to ``path``, in place of an earlier run's outcome."""
    raw = quarantine.withColumnRenamed("error", "_set_aside_for")
    with _repeated_fields_allowed(quarantine.sparkSession):
        judged = wire.parse_payloads(raw, "any", keep=(*ORDER_COLUMNS, "value", "_set_aside_for"))
        usable = F.col("error").isNull()
        landing.write_landed(
            judged.select(
                *FIELDS,
                *ORDER_COLUMNS,
                F.col("_set_aside_for").alias("error"),
                F.when(~usable, F.col("value")).alias("value"),
                usable.alias("usable"),
            ),
            path,
        )


def read_mended(spark: SparkSession, path: str) -> DataFrame:
    """The mended messages as typed telemetry, with the ``error`` they were set aside for."""
    rows = spark.read.schema(landing.landed_schema()).parquet(path)
    return rows.where("usable").select(*TELEMETRY_COLUMNS, "error")
