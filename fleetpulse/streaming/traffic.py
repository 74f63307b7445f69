"""The traffic job on a stream: new vehicles, running totals, window counts and report lines.

Two checkpointed queries do the work, without Python on executors:

1. ``messages``: every message is parsed once and landed in a typed table, the
   unusable ones apart (:mod:`fleetpulse.operators.landing`).
2. ``counts``: a streaming aggregation keeps each vehicle's first record, forever.
   Tasks reduce a vehicle's messages before they are exchanged, so one that sends a
   third of all messages moves one row per task. The vehicles that are new in a
   micro-batch are stored, and every count is raised by them.

Both run again from their checkpoints after a stop. Outputs are stored by
micro-batch number (:mod:`fleetpulse.streaming.batches`), so a micro-batch that is
run twice counts once:

===================  ==============================================================
``vehicles``         log: the first record of each vehicle
``running``          log: one running count and report line for each new vehicle
``windows``          log: each changed window count, with its report line
``totals``           snapshot: vehicles per route and type
``total_lines``      the report lines of ``running`` as text files
``window_lines``     the report lines of ``windows`` as text files
===================  ==============================================================

Micro-batches must follow each other in arrival order; inside one, rows may come
in any order. ``position`` names the columns that place a message on the topic, and
``order_by`` orders them: ``seq``, or arrival time, partition and offset for a topic
with several partitions.

``trigger`` defaults to a 5-second processing-time trigger (a checkpoint per
trigger); pass ``{"availableNow": True}`` to process what is available and stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import reports, times
from fleetpulse.operators import counts, landing, late, register, vehicles
from fleetpulse.schema import FIELDS, ORDER_COLUMNS, PAIR_KEYS, VEHICLE_KEY, WINDOW_LENGTH
from fleetpulse.streaming import batches

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
AVAILABLE_NOW = {"availableNow": True}
WINDOW_KEYS = ("window_start", *PAIR_KEYS)


def start_landing(
    raw: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    timestamp_rule: str = "text",
    position: Sequence[str] = ORDER_COLUMNS,
) -> StreamingQuery:
    """Parse every message of the stream once, into ``out_dir/messages``."""
    return (
        landing.landed(raw, timestamp_rule, position)
        .writeStream.format("parquet")
        .partitionBy("usable")
        .option("path", f"{out_dir}/messages")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/messages")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def new_vehicles(valid: DataFrame, position: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """First records of vehicles that a stream of valid telemetry had not shown before the micro-batch.

    For update mode. The state of a vehicle also holds the times of the first and
    the last micro-batch with messages of it. They are equal only in its first
    one, also if the clock is set back in between.
    """
    record = F.struct(*order_by, *[c for c in (*FIELDS, *position) if c not in order_by])
    seen = (
        valid.withColumn("_now", F.current_timestamp())
        .groupBy(F.col(VEHICLE_KEY).alias("_vehicle"))
        .agg(F.min(record).alias("_first"), F.min("_now").alias("_since"), F.max("_now").alias("_until"))
    )
    return seen.where("_since = _until").select(*[F.col(f"_first.{c}").alias(c) for c in (*FIELDS, *position)])


def start_new_vehicles(
    spark: SparkSession,
    out_dir: str,
    process: Callable[[DataFrame, int], None],
    name: str = "counts",
    trigger: dict | None = None,
    position: Sequence[str] = ORDER_COLUMNS,
    order_by: Sequence[str] = ("seq",),
) -> StreamingQuery:
    """Store the new vehicles of each micro-batch in ``out_dir/vehicles``, and call ``process`` with them.

    ``process`` gets the stored rows and the number of the micro-batch.
    """
    valid = spark.readStream.schema(landing.landed_schema(position)).parquet(f"{out_dir}/messages").where("usable")

    def store(found: DataFrame, batch: int) -> None:
        process(batches.append(found, f"{out_dir}/vehicles", batch), batch)

    return (
        new_vehicles(valid, position, order_by)
        .writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def write_lines(spark: SparkSession, log: str, target: str, batch: int, order_by: Sequence[str]) -> None:
    """Write the report lines that a log has gained in the micro-batch's cycle as text below ``target``.

    They take the place of the cycle's lines written so far.
    """
    cycle = batch // batches.CYCLE
    rows = batches.read_log(spark, log).where(F.col("batch") >= cycle * batches.CYCLE)
    rows.orderBy("batch", *order_by).select("line").write.mode("overwrite").text(f"{target}/cycle={cycle}")


def count_windows(found: DataFrame, out_dir: str, batch: int, name: str = "windows", **window: str) -> None:
    """Raise the stored window counts by new vehicles, and log each changed count with its report line."""
    added = counts.window_traffic(found, **window)
    before = batches.read_log(found.sparkSession, f"{out_dir}/{name}", before=batch)
    if before is not None:
        touched = added.agg(F.min("window_start")).first()[0]
        if touched is not None:
            old = batches.latest(before.where(F.col("window_start") >= F.lit(touched)), WINDOW_KEYS)
            changed = added.select(*[F.col(c).alias(f"_{c}") for c in WINDOW_KEYS])
            same = [old[c].eqNullSafe(changed[f"_{c}"]) for c in WINDOW_KEYS]
            both = added.unionByName(old.join(changed, same, "left_semi").select(*added.columns))
            added = both.groupBy("window_start", "window_end", *PAIR_KEYS).agg(F.sum("vehicle_count").alias("vehicle_count"))
    batches.append(reports.window_traffic_report(added), f"{out_dir}/{name}", batch)


def start_counts(
    spark: SparkSession,
    out_dir: str,
    trigger: dict | None = None,
    position: Sequence[str] = ORDER_COLUMNS,
    order_by: Sequence[str] = ("seq",),
) -> StreamingQuery:
    """Count the new vehicles of ``out_dir/messages``: running totals, totals, windows and report lines."""

    def count(found: DataFrame, batch: int) -> None:
        session = found.sparkSession
        before = batches.read_snapshot(session, f"{out_dir}/totals", before=batch)
        running = counts.running_traffic(
            found, order_by=order_by, start=before, carry=[c for c in (VEHICLE_KEY, *position) if c not in order_by]
        )
        batches.append(reports.total_traffic_report(running), f"{out_dir}/running", batch)
        write_lines(session, f"{out_dir}/running", f"{out_dir}/total_lines", batch, order_by)
        count_windows(found, out_dir, batch)
        write_lines(session, f"{out_dir}/windows", f"{out_dir}/window_lines", batch, WINDOW_KEYS)
        added = counts.total_traffic(found)
        batches.replace(added if before is None else register.add_counts(before, added), f"{out_dir}/totals", batch)

    return start_new_vehicles(spark, out_dir, count, "counts", trigger, position, order_by)


def start_event_windows(
    spark: SparkSession, out_dir: str, trigger: dict | None = None, delay: str = late.LATE_DELAY
) -> StreamingQuery:
    """Count new vehicles per window of event time into ``out_dir/event_windows``.

    A vehicle whose window had closed when it appeared is not counted but logged in
    ``out_dir/late`` (:func:`fleetpulse.operators.late.late_vehicles`).
    """

    def count(found: DataFrame, batch: int) -> None:
        session = found.sparkSession
        clock = batches.read_snapshot(session, f"{out_dir}/event_clock", before=batch)
        reached = None if clock is None else F.timestamp_micros(F.lit(clock.first()["reached"]))
        marked = late.with_watermark(found, delay, start=reached)
        batches.append(late.late_vehicles(marked), f"{out_dir}/late", batch)
        count_windows(marked.where(~late.window_closed()), out_dir, batch, "event_windows", time_col="timestamp")
        newest = F.max("timestamp") if reached is None else F.greatest(F.max("timestamp"), reached)
        batches.replace(found.agg(F.unix_micros(newest).alias("reached")), f"{out_dir}/event_clock", batch)

    return start_new_vehicles(spark, out_dir, count, "event_counts", trigger)


def start_traffic_job(
    raw: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    timestamp_rule: str = "text",
    position: Sequence[str] = ORDER_COLUMNS,
    order_by: Sequence[str] = ("seq",),
) -> list[StreamingQuery]:
    """Start the whole traffic job on a raw message stream; returns its two queries.

    With an ``availableNow`` trigger both have stopped when this returns. With a
    continuous trigger, counting starts once the messages available at the start
    have been landed.
    """
    landed = start_landing(raw, out_dir, trigger, timestamp_rule, position)
    once = bool(trigger and trigger.get("availableNow"))
    landed.awaitTermination() if once else landed.processAllAvailable()
    counted = start_counts(raw.sparkSession, out_dir, trigger, position, order_by)
    if once:
        counted.awaitTermination()
    return [landed, counted]


def first_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first record of every vehicle seen so far."""
    return batches.read_log(spark, f"{out_dir}/vehicles").drop("batch")


def totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of vehicles per route and type."""
    return batches.read_snapshot(spark, f"{out_dir}/totals")


def windows(spark: SparkSession, out_dir: str, name: str = "windows") -> DataFrame:
    """The latest count and report line of every window, route and type."""
    return batches.latest(batches.read_log(spark, f"{out_dir}/{name}"), WINDOW_KEYS)


def traffic_job_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest window counts beside the latest totals of the same pair."""
    return counts.traffic_result(totals(spark, out_dir), windows(spark, out_dir).drop("line"))


def counted_vehicles(spark: SparkSession, out_dir: str, length: str = WINDOW_LENGTH) -> DataFrame:
    """Every vehicle seen so far: its first message, the window of its arrival, and the running count it made."""
    rows = batches.read_log(spark, f"{out_dir}/running").drop("batch", "line")
    return rows.withColumn("window_start", times.window_start(F.col("arrival_ts"), length))


def total_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report line of every running count, with the ``seq`` of the vehicle that raised it."""
    return batches.read_log(spark, f"{out_dir}/running").select("seq", "line")


def flagged_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every valid message landed so far, and whether it is its vehicle's first (``is_first``).

    Messages are matched with the stored first records by ``seq``, so a busy
    vehicle's messages stay spread over all tasks.
    """
    firsts = first_records(spark, out_dir).select("seq", F.lit(True).alias("is_first"))
    valid = landing.read_usable(spark, f"{out_dir}/messages")
    return valid.join(firsts, "seq", "left").select(*valid.columns, F.coalesce("is_first", F.lit(False)).alias("is_first"))


def carried_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages of all vehicles counted so far, each as its vehicle's first record with its own place.

    Messages meet the stored first records by vehicle, and a busy vehicle's
    messages are split over several tasks.
    """
    valid = landing.read_usable(spark, f"{out_dir}/messages").select(VEHICLE_KEY, *ORDER_COLUMNS)
    splits = vehicles.hot_splits(valid.groupBy(VEHICLE_KEY).agg(F.count(F.lit(1)).alias("_rows")))
    firsts = first_records(spark, out_dir).select(*FIELDS)
    return vehicles.join_per_vehicle(valid, firsts, splits).select(*FIELDS, *ORDER_COLUMNS)
