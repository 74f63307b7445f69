"""Congestion: when a route's traffic was much slower than usual."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import times
from fleetpulse.schema import VEHICLE_KEY

CONGESTION_WINDOW = "5 minutes"
# Traffic is slow below this share of the usual speed.
SLOW_SHARE = 0.5


def vehicle_speeds(telemetry: DataFrame, length: str = CONGESTION_WINDOW) -> DataFrame:
    """``speed`` of each vehicle per route and arrival window: that of its last reading there.

    Readings without a route or a finite speed are left out. Tasks reduce a
    vehicle's readings before they are exchanged.
    """
    finite = F.col("speed").isNotNull() & ~F.isnan("speed") & (F.abs("speed") < math.inf)
    last = (
        telemetry.where(F.col("routeId").isNotNull() & finite)
        .groupBy("routeId", times.window_start(F.col("arrival_ts"), length).alias("start"), VEHICLE_KEY)
        .agg(F.max(F.struct("seq", "speed")).alias("last"))
    )
    return last.select("routeId", "start", F.col("last.speed").alias("speed"))


def slow_periods(
    history: DataFrame, live: DataFrame, length: str = CONGESTION_WINDOW, slow_share: float = SLOW_SHARE
) -> DataFrame:
    """Runs of adjoining windows in which a route's live traffic was slow, measured by its history.

    A window without readings ends a run. Routes without history give no row.
    Only windows, not readings, are put in order.
    """
    usual = vehicle_speeds(history, length).groupBy("routeId").agg(F.avg("speed").alias("usual_speed"))
    windows = vehicle_speeds(live, length).groupBy("routeId", "start").agg(F.avg("speed").alias("speed"))
    slow = windows.join(usual, "routeId").where(F.col("speed") < slow_share * F.col("usual_speed"))
    end = times.later(F.col("start"), length)
    in_order = Window.partitionBy("routeId").orderBy("start")
    begins = F.coalesce(F.lag(end).over(in_order) != F.col("start"), F.lit(True))
    numbered = slow.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(in_order))
    return numbered.groupBy("routeId", "_run").agg(
        F.min("start").alias("slow_from"),
        F.max(end).alias("slow_to"),
        F.min("speed").alias("lowest_speed"),
        F.first("usual_speed").alias("usual_speed"),
    ).drop("_run")
