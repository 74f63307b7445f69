"""Per-vehicle operators: first sightings and what the counts ignore.

A vehicle is counted once, under the record that arrived first (smallest
``seq``), and its later records never change that. These operators are built
so that no single task ever receives all rows of one vehicle: one vehicle may
send a large share of all messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.schema import FIELDS, PAIR_KEYS, VEHICLE_KEY
from fleetpulse.session import materialize


def _order(order_by: str | Sequence[str]) -> list[str]:
    return [order_by] if isinstance(order_by, str) else list(order_by)


def unique_vehicles(telemetry: DataFrame, key: str = VEHICLE_KEY, order_by: str | Sequence[str] = "seq") -> DataFrame:
    """The first record of each vehicle: one row per ``key``, the row with the smallest ``order_by``.

    Batch plan: ``row_number() = 1`` over the vehicle becomes a
    ``WindowGroupLimit`` on both sides of the exchange, so each map task keeps
    only its first row per vehicle before shuffling; a vehicle that sends a
    third of all rows still moves one row per map task. Exact copies (same
    ``seq``) are interchangeable, so ties give one of them. Columns pass
    through unchanged. For streams use ``fleetpulse.streaming.jobs``.
    """
    order = _order(order_by)
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return telemetry.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


# Up to this many vehicles, the ``seq`` values of their first arrivals (about
# 20 bytes each in a broadcast hash table) are broadcast, so the rows being
# flagged are not shuffled at all. More vehicles use a shuffle join by seq.
BROADCAST_FIRST_SEQS = 2_000_000


def first_seen_flag(
    telemetry: DataFrame, key: str = VEHICLE_KEY, order_by: str = "seq", broadcast_limit: int = BROADCAST_FIRST_SEQS
) -> DataFrame:
    """Every row with ``is_first``: true exactly for its vehicle's first arrival.

    Needs a column ``order_by`` that identifies a row (``seq``). The first
    sightings are found with the map-side-reduced plan of
    :func:`unique_vehicles`, computed once and counted. Up to
    ``broadcast_limit`` of them, their ``seq`` values are broadcast and the
    rows are flagged where they lie. Above the limit (or with a limit of 0)
    they are matched back to all rows by ``seq``, which spreads rows evenly
    over the exchange whatever the vehicle skew (a join on the vehicle would
    send all of a hot vehicle's rows to one task).
    """
    firsts = unique_vehicles(telemetry.select(key, order_by), key, order_by).select(
        F.col(order_by).alias("_first_seq"), F.lit(True).alias("is_first")
    )
    if broadcast_limit > 0:
        firsts = materialize(firsts)
        if firsts.count() <= broadcast_limit:
            firsts = F.broadcast(firsts)
    flagged = telemetry.join(firsts, telemetry[order_by] == firsts["_first_seq"], "left")
    return flagged.select(*telemetry.columns, F.coalesce(F.col("is_first"), F.lit(False)).alias("is_first"))


# A vehicle holding more than this share of the rows is split over several
# join tasks. At most 1 / HOT_SHARE vehicles can exceed it, which bounds the
# broadcast list of hot vehicles (100,000 ids) whatever the data size, and
# each split holds at most this share of the rows.
HOT_SHARE = 1e-5
# A split is never made smaller than this many rows: below it a key fits one task.
MIN_SPLIT_ROWS = 100_000


def per_vehicle_summary(telemetry: DataFrame, key: str = VEHICLE_KEY, order_by: str = "seq") -> DataFrame:
    """One row per vehicle: ``_rows`` (its number of rows) and ``_first`` (its first record as a struct).

    ``min`` over a struct led by ``order_by`` picks the first record; with
    partial aggregation a vehicle sending a third of all rows still moves one
    row per map task. The result is computed once into the shared checkpoint
    folder because callers read it several times.
    """
    fields = [c for c in FIELDS if c != key]
    summary = telemetry.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.struct(F.col(order_by).alias("_order"), *[F.col(c) for c in fields])).alias("_first"),
    )
    return materialize(summary)


def hot_splits(
    counts: DataFrame,
    key: str | Sequence[str] = VEHICLE_KEY,
    hot_share: float = HOT_SHARE,
    min_split_rows: int = MIN_SPLIT_ROWS,
) -> DataFrame:
    """Keys with more rows than one split holds, and the number of splits each needs.

    ``counts`` has the key column(s) and ``_rows``. A split holds
    ``max(hot_share x all rows, min_split_rows)`` rows, so at most
    ``1 / hot_share`` keys qualify and the result is safe to broadcast.
    """
    keys = _order(key)
    total = counts.agg(F.sum("_rows")).scalar()
    fair = F.greatest(total * F.lit(hot_share), F.lit(float(max(min_split_rows, 1))))
    splits = F.ceil(F.col("_rows") / fair).cast("int")
    return counts.select(*keys, splits.alias("_splits")).where(F.col("_splits") > 1)


def join_per_vehicle(
    rows: DataFrame,
    per_vehicle: DataFrame,
    splits: DataFrame,
    key: str | Sequence[str] = VEHICLE_KEY,
    order_by: str = "seq",
) -> DataFrame:
    """Inner join of ``rows`` (many per vehicle) with ``per_vehicle`` (one row per vehicle).

    Rows of a hot vehicle (listed in ``splits``, which is broadcast) are
    spread over ``_splits`` salt values by a hash of ``order_by``, and that
    vehicle's row on the other side is copied once per salt value, so no task
    joins more than its share of a hot vehicle. Other vehicles join as usual.
    """
    keys = _order(key)
    listed = F.broadcast(splits)
    salted_rows = rows.join(listed, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(order_by), F.coalesce(F.col("_splits"), F.lit(1))).cast("int")
    ).drop("_splits")
    copies = per_vehicle.join(listed, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1))
    ).drop("_splits")
    return salted_rows.join(copies, [*keys, "_salt"], "inner").drop("_salt")


def first_record_carry(
    telemetry: DataFrame,
    key: str = VEHICLE_KEY,
    order_by: str = "seq",
    hot_share: float = HOT_SHARE,
    min_split_rows: int = MIN_SPLIT_ROWS,
) -> DataFrame:
    """For every row, its vehicle's first record with the row's own ``seq`` and ``arrival_ts``.

    N rows in, N rows out. First records and per-vehicle row counts come from
    one aggregation (:func:`per_vehicle_summary`); rows are then joined back
    on the vehicle with hot vehicles split over several tasks
    (:func:`join_per_vehicle`). The input is read twice in all.
    """
    fields = [c for c in FIELDS if c != key]
    summary = per_vehicle_summary(telemetry, key, order_by)
    firsts = summary.select(key, *[F.col(f"_first.{c}").alias(f"_first_{c}") for c in fields])
    others = [c for c in telemetry.columns if c not in FIELDS]
    splits = hot_splits(summary, key, hot_share, min_split_rows)
    carried = join_per_vehicle(telemetry.select(key, *others), firsts, splits, key, order_by)
    return carried.select(
        *[F.col(key) if c == key else F.col(f"_first_{c}").alias(c) for c in FIELDS], *others
    )


def reassigned_vehicles(
    telemetry: DataFrame, key: str = VEHICLE_KEY, keys: Sequence[str] = PAIR_KEYS, order_by: str = "seq"
) -> DataFrame:
    """Vehicles whose later rows report another route or type than their first row.

    One row per such vehicle: the first row's ``routeId`` and ``vehicleType``
    and ``other_messages``, the number of its rows whose pair differs (exact
    text, null equal to null). Rows are first aggregated per (vehicle, pair)
    with map-side partial aggregation, so the ranking afterwards sees only a
    few rows per vehicle, however many messages a vehicle sends.
    """
    keys = list(keys)
    per_pair = telemetry.groupBy(key, *keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(order_by).alias("_first")
    )
    w = Window.partitionBy(key).orderBy(F.col("_first").asc_nulls_last())
    ranked = per_pair.withColumn("_rank", F.row_number().over(w)).withColumn(
        "other_messages", F.sum("_rows").over(Window.partitionBy(key)) - F.col("_rows")
    )
    return ranked.where((F.col("_rank") == 1) & (F.col("other_messages") > 0)).select(
        key, *keys, F.col("other_messages").cast("long").alias("other_messages")
    )


def first_records_by_key(frames: Sequence[DataFrame], key: str = VEHICLE_KEY, order_by: str = "seq") -> DataFrame:
    """First record per vehicle across several tables with the same columns (e.g. backfill then live)."""
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame)
    return unique_vehicles(combined, key, order_by)
