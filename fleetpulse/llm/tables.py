"""Intermediate results that are read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetpulse.session import new_work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it from there.

    Work behind it is done once and survives lost executors. Unlike a
    checkpoint, a table that is read again carries no constraints or
    partitioning of the plan that made it, which would pile up in loops.
    """
    path = f"{new_work_dir(df.sparkSession, 'step')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
