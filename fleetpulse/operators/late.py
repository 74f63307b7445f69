"""Vehicles whose event time lies behind what was seen before them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import times
from fleetpulse.operators.ranges import RANGES, as_list, with_range
from fleetpulse.schema import PAIR_KEYS, WINDOW_LENGTH
from fleetpulse.session import materialize

# How far event time may run back before a vehicle counts as late.
LATE_DELAY = "1 minute"


def with_watermark(
    vehicles: DataFrame,
    delay: str = LATE_DELAY,
    order_by: str | Sequence[str] = "seq",
    time_col: str = "timestamp",
    start: Column | None = None,
    ranges: int = RANGES,
) -> DataFrame:
    """``vehicles`` with ``watermark``: the largest event time of all earlier rows, less ``delay``.

    The first row has none, unless ``start`` gives the largest event time before
    this table. The rows are cut into consecutive ranges. Each range takes its own
    running maximum in a task of its own, and starts from the largest time of the
    ranges before it, which comes from a table of one row per range. The input is
    computed once into the shared checkpoint folder.
    """
    order = as_list(order_by)
    ranged = with_range(materialize(vehicles), order, ranges)
    highest = ranged.groupBy("_bucket").agg(F.max(time_col).alias("_highest"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earliest = F.lit(None).cast("timestamp") if start is None else start
    reached = highest.select("_bucket", F.greatest(F.max("_highest").over(before), earliest).alias("_reached"))
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.withColumn("_inside", F.max(time_col).over(inside)).join(F.broadcast(reached), "_bucket")
    watermark = F.timestamp_micros(F.unix_micros(F.greatest("_inside", "_reached")) - times.micros(delay))
    return running.select(*vehicles.columns, watermark.alias("watermark"))


def window_closed(length: str = WINDOW_LENGTH, time_col: str = "timestamp") -> Column:
    """True when the watermark had passed the end of the row's window."""
    end = times.later(times.window_start(F.col(time_col), length), length)
    return F.coalesce(end <= F.col("watermark"), F.lit(False))


def late_vehicles(marked: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Vehicles behind their watermark, and whether they were ``dropped`` because their window had closed.

    ``marked`` are first sightings with a ``watermark`` (:func:`with_watermark`).
    """
    return marked.where(F.col("timestamp") < F.col("watermark")).select(
        "vehicleId",
        *PAIR_KEYS,
        "seq",
        "arrival_ts",
        "timestamp",
        "watermark",
        times.window_start(F.col("timestamp"), length).alias("window_start"),
        window_closed(length).alias("dropped"),
    )
