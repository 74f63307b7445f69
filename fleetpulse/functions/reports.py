"""Report lines printed by the traffic job for each count it produces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two report formats of the traffic job. The window line has two spaces
# before "per" and does not mention the window itself.
TOTAL_LINE = "Total Count for Key::: routeId='%s', vehicleType='%s' Count:: %d"
WINDOW_LINE = "Total Count  per Window for Key::: routeId='%s', vehicleType='%s' Count:: %d"


def total_line(route: Column, vehicle_type: Column, count: Column) -> Column:
    """The report line of one running-total update."""
    return F.format_string(TOTAL_LINE, route, vehicle_type, count)


def window_line(route: Column, vehicle_type: Column, count: Column) -> Column:
    """The report line of one window count."""
    return F.format_string(WINDOW_LINE, route, vehicle_type, count)


def total_traffic_report(running: DataFrame) -> DataFrame:
    """``running`` (seq, routeId, vehicleType, vehicle_count) with its report ``line`` added."""
    return running.withColumn("line", total_line(F.col("routeId"), F.col("vehicleType"), F.col("vehicle_count")))


def window_traffic_report(windows: DataFrame) -> DataFrame:
    """``windows`` (window_start, routeId, vehicleType, vehicle_count, ...) with its report ``line`` added."""
    return windows.withColumn("line", window_line(F.col("routeId"), F.col("vehicleType"), F.col("vehicle_count")))
