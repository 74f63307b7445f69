"""Vehicle counts per route and type: pairs, totals, running totals and windows.

All counts take the first sightings of :func:`fleetpulse.operators.vehicles.unique_vehicles`
(one row per vehicle), so a vehicle is counted once, under the route and type
of its first record, and never again in a later window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.ranges import RANGES, as_list, with_range
from fleetpulse.schema import PAIR_KEYS, WINDOW_LENGTH
from fleetpulse.session import materialize


def route_type_pairs(vehicles: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Each vehicle as its (route, type) pair with ``n = 1``; pairs are not merged."""
    return vehicles.select(*keys, F.lit(1).cast("long").alias("n"))


def total_traffic(vehicles: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Number of vehicles per (route, type); a null key part forms its own group.

    Partial aggregation on the map side means only one row per pair and map
    task crosses the exchange, however skewed the pairs are.
    """
    return vehicles.groupBy(*keys).agg(F.count(F.lit(1)).alias("vehicle_count"))


def window_traffic(
    vehicles: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    time_col: str = "arrival_ts",
    length: str = WINDOW_LENGTH,
    delay: str | None = None,
) -> DataFrame:
    """New vehicles per tumbling window of ``time_col`` and (route, type).

    Windows are aligned to the Unix epoch and half-open. Empty windows give no
    row. On a stream, ``delay`` sets the watermark on ``time_col``; it must be
    applied after the first-sighting step, never before it, so that a late
    vehicle is still remembered as seen.
    """
    if delay is not None and vehicles.isStreaming:
        vehicles = vehicles.withWatermark(time_col, delay)
    window = F.window(F.col(time_col), length)
    counted = vehicles.groupBy(window.alias("w"), *keys).agg(F.count(F.lit(1)).alias("vehicle_count"))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "vehicle_count"
    )


def _with_null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add plain-equality surrogates of possibly-null key columns.

    ``(isnull(k), coalesce(k, ''))`` compares equal exactly when ``k`` is
    null-safe equal, and lets joins and window partitions share one hash
    partitioning instead of a rewritten null-safe join key.
    """
    names = []
    for i, k in enumerate(keys):
        df = df.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(f"_ks{i}", F.coalesce(F.col(k), F.lit("")))
        names += [f"_kn{i}", f"_ks{i}"]
    return df, names


def running_traffic(
    vehicles: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    order_by: str | Sequence[str] = "seq",
    start: DataFrame | None = None,
    buckets: int = RANGES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The running count of each (route, type) pair, one row per vehicle.

    Columns: ``order_by``, the keys, those named in ``carry``, and
    ``vehicle_count``. Within a pair, in the order of ``order_by``, counts run
    1, 2, 3, ... A plain running window over the pair would put all vehicles of a
    busy pair in one task. Instead the vehicles are cut into ``buckets`` ranges of equal
    size and numbered within (pair, range), which spreads a busy pair over many
    tasks. Each range adds the sizes of the pair's earlier ranges, taken from a
    small (pairs x ranges) table of counts.

    ``start`` optionally gives counts already reached (keys and
    ``vehicle_count``), for continuing a running count over a new batch.

    The narrow input is read three times (range bounds, range sizes, numbering),
    so it is computed once into the shared checkpoint folder first; this runs a
    job when the function is called.
    """
    keys, order = list(keys), as_list(order_by)
    base = materialize(vehicles.select(*keys, *order, *carry))
    ranged, surrogate = _with_null_safe_keys(with_range(base, order, buckets), keys)
    part = [*surrogate, "_bucket"]
    ranked = ranged.withColumn("_rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))

    sizes = ranged.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*surrogate).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if start is not None:
        prior, prior_keys = _with_null_safe_keys(start.select(*keys, F.col("vehicle_count").alias("_prior")), keys)
        offsets = offsets.join(prior.drop(*keys), prior_keys, "left").withColumn(
            "_offset", F.col("_offset") + F.coalesce(F.col("_prior"), F.lit(0))
        )
    counted = ranked.join(offsets.select(*part, "_offset"), part, "inner")
    return counted.select(
        *order, *keys, *carry, (F.col("_rank") + F.col("_offset")).cast("long").alias("vehicle_count")
    )


def window_total_reconcile(
    totals: DataFrame, windows: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Per pair of ``totals``: its count, the sum and number of its window counts, and whether they agree."""
    keys = list(keys)
    sums = windows.groupBy(*keys).agg(
        F.sum("vehicle_count").cast("long").alias("window_sum"), F.count(F.lit(1)).alias("windows")
    )
    left, left_keys = _with_null_safe_keys(totals, keys)
    right, right_keys = _with_null_safe_keys(sums, keys)
    joined = left.join(right.drop(*keys), left_keys, "left")
    window_sum = F.coalesce(F.col("window_sum"), F.lit(0)).cast("long")
    return joined.select(
        *keys,
        "vehicle_count",
        window_sum.alias("window_sum"),
        F.coalesce(F.col("windows"), F.lit(0)).cast("long").alias("windows"),
        (F.col("vehicle_count") == window_sum).alias("matches"),
    )


def traffic_result(totals: DataFrame, windows: DataFrame) -> DataFrame:
    """Window counts beside the total of the same pair: the final result of the traffic job."""
    keyed = windows.withColumnRenamed("vehicle_count", "window_count")
    joined = keyed.join(totals, [keyed[k].eqNullSafe(totals[k]) for k in PAIR_KEYS], "inner")
    return joined.select(
        "window_start", "window_end", *[keyed[k] for k in PAIR_KEYS], "window_count", totals["vehicle_count"]
    )
