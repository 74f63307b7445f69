"""Checkpointed streaming jobs beside the traffic job: copies, parsing, window release, register and publishing.

File sinks commit through their metadata log, and the other jobs store their
output by micro-batch number (:mod:`fleetpulse.streaming.batches`), so every row
is written exactly once across restarts.

``trigger`` defaults to a 5-second processing-time trigger (a checkpoint per
trigger); pass ``{"availableNow": True}`` to process what is available and stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import times
from fleetpulse.operators import landing, quality, register, telemetry
from fleetpulse.schema import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA, WINDOW_LENGTH
from fleetpulse.sources import topic
from fleetpulse.sources.tables import exists
from fleetpulse.streaming import batches
from fleetpulse.streaming.traffic import AVAILABLE_NOW, DEFAULT_TRIGGER

# How far arrival time may run back before its windows are released.
WATERMARK_DELAY = "1 minute"


def _checkpoint(out_dir: str, name: str) -> str:
    return f"{out_dir}/_checkpoints/{name}"


def _start_files(df: DataFrame, out_dir: str, name: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", f"{out_dir}/{name}")
        .option("checkpointLocation", _checkpoint(out_dir, name))
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    return writer.start()


def _start_batches(df: DataFrame, out_dir: str, name: str, process, trigger: dict | None, mode: str) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", _checkpoint(out_dir, name))
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    return writer.start()


def wait(queries: Sequence[StreamingQuery], timeout: float | None = None) -> None:
    """Block until every query has stopped (for ``availableNow`` runs); re-raise a query's failure."""
    for query in queries:
        query.awaitTermination(timeout)


def start_copy(raw: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the raw messages unchanged in ``out_dir/messages`` (value, seq, arrival_ts)."""
    return _start_files(raw.select("value", "seq", "arrival_ts"), out_dir, "messages", trigger)


def start_parse(raw: DataFrame, out_dir: str, trigger: dict | None = None, timestamp_rule: str = "text") -> StreamingQuery:
    """Parse every message into ``out_dir/parsed``: typed telemetry with its error code."""
    return _start_files(telemetry.telemetry_parse(raw, timestamp_rule), out_dir, "parsed", trigger)


def start_event_time(raw: DataFrame, out_dir: str, trigger: dict | None = None, delay: str = "0 seconds") -> StreamingQuery:
    """Attach ``event_ts`` (with a watermark) to every message into ``out_dir/event_time``; no row is dropped."""
    return _start_files(telemetry.event_time_watermark(raw, delay), out_dir, "event_time", trigger)


def start_distinct_estimate(raw: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a running distinct-vehicle estimate in the snapshot ``out_dir/estimate``; the state is one HLL++ sketch."""
    valid = telemetry.valid_telemetry(telemetry.telemetry_parse(raw))

    def store(estimate: DataFrame, batch: int) -> None:
        batches.replace(estimate, f"{out_dir}/estimate", batch)

    return _start_batches(quality.approx_unique_vehicles(valid), out_dir, "estimate", store, trigger, "complete")


def start_window_release(
    raw: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    time_col: str = "arrival_ts",
    length: str = WINDOW_LENGTH,
    delay: str = WATERMARK_DELAY,
    timestamp_rule: str = "text",
) -> StreamingQuery:
    """Hold messages per window of ``time_col`` and release them as typed records once the window closes.

    A window closes when the largest ``time_col`` read so far, less ``delay``,
    reaches its end. Messages wait in the log ``out_dir/waiting``, not in the
    stream's state, so a busy window is limited by storage only. Released records
    go to the log ``out_dir/released``. A record that comes after its window was
    released follows at once, and is also listed in ``out_dir/late``.
    """
    start = times.window_start(F.col(time_col), length)
    end = times.later(start, length)
    messages = landing.landed(raw, timestamp_rule).select(
        start.alias("window_start"), end.alias("window_end"), F.unix_micros(end).alias("closes"), "*"
    )
    columns = ["window_start", "window_end", *TELEMETRY_COLUMNS]

    def release(found: DataFrame, batch: int) -> None:
        spark = found.sparkSession
        came = batches.append(found, f"{out_dir}/waiting", batch)
        clock = batches.read_snapshot(spark, f"{out_dir}/clock", before=batch)
        before = None if clock is None else clock.first()["closed"]
        now = came.agg(F.unix_micros(F.max(time_col)) - times.micros(delay)).first()[0]
        closed = max((t for t in (before, now) if t is not None), default=None)
        due = F.col("closes") <= F.lit(closed)
        late = came.where("usable").where(F.col("closes") <= F.lit(before)).select(*columns)
        if before is not None:
            due &= F.col("closes") > F.lit(before)
        waiting = batches.read_log(spark, f"{out_dir}/waiting", before=batch + 1)
        batches.append(waiting.where("usable").where(due).select(*columns).unionByName(late), f"{out_dir}/released", batch)
        batches.append(late, f"{out_dir}/late", batch)
        batches.replace(spark.range(1).select(F.lit(closed).cast("long").alias("closed")), f"{out_dir}/clock", batch)

    return _start_batches(messages, out_dir, "release", release, trigger, "append")


def released_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records released so far, with their window."""
    return batches.read_log(spark, f"{out_dir}/released").drop("batch")


def ensure_register(spark: SparkSession, root: str, seed_rows: DataFrame | None = None) -> None:
    """Create the register at ``root`` (batch 0) unless it exists; ``seed_rows`` are first records."""
    if exists(spark, register.register_path(root)):
        return
    register.seed(root, seed_rows if seed_rows is not None else spark.createDataFrame([], TELEMETRY_SCHEMA))


def start_register_upsert(
    raw: DataFrame, root: str, trigger: dict | None = None, seed_rows: DataFrame | None = None
) -> StreamingQuery:
    """Upsert each micro-batch's first sightings into the register at ``root``.

    Micro-batch ``i`` becomes register batch ``i + 1``; a replayed micro-batch
    rewrites the same partition from the same earlier batches.
    """
    spark = raw.sparkSession
    ensure_register(spark, root, seed_rows)
    valid = telemetry.valid_telemetry(telemetry.telemetry_parse(raw))

    def process(rows: DataFrame, batch_id: int) -> None:
        register.apply_batch(rows.sparkSession, root, batch_id + 1, rows)

    return _start_batches(valid, root, "register", process, trigger, "append")


def start_publish(telemetry_stream: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish a typed telemetry stream as wire messages to ``out_dir/topic``, exactly once."""
    return topic.telemetry_publish(
        telemetry_stream, f"{out_dir}/topic", checkpoint=_checkpoint(out_dir, "publish"), trigger=trigger or DEFAULT_TRIGGER
    )
