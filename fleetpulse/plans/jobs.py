"""Batch jobs that write tables: ingest, backfill, publish, replay and upserts.

Each job writes below a new folder in the shared checkpoint root (see
:func:`fleetpulse.session.new_work_dir`) unless ``out_dir`` is given, and
returns its result read back from what it wrote, so the returned DataFrame
has a short lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import assignments, counts, landing, redrive, register, status, telemetry, vehicles
from fleetpulse.schema import TELEMETRY_SCHEMA
from fleetpulse.session import new_work_dir
from fleetpulse.sources import tables, topic

# Number of seq ranges the live topic is merged in by the upsert jobs.
UPSERT_BATCHES = 3
# Number of seq ranges a stored table is published in.
PUBLISH_PARTS = 4


def run_traffic_backfill(raw: DataFrame, out_dir: str) -> DataFrame:
    """The whole traffic job as one batch over stored messages.

    Writes ``messages`` (all messages parsed, the unusable ones apart), ``vehicles``
    (first records), ``totals`` and ``windows`` below ``out_dir``. Messages are
    parsed once. First records are written once and both counts read them back,
    so the per-vehicle exchange runs a single time.
    """
    spark = raw.sparkSession
    landing.write_landed(landing.landed(raw), f"{out_dir}/messages")
    firsts = vehicles.unique_vehicles(landing.read_usable(spark, f"{out_dir}/messages"))
    firsts.write.mode("overwrite").parquet(f"{out_dir}/vehicles")
    staged = spark.read.schema(TELEMETRY_SCHEMA).parquet(f"{out_dir}/vehicles")
    counts.total_traffic(staged).write.mode("overwrite").parquet(f"{out_dir}/totals")
    counts.window_traffic(staged).write.mode("overwrite").parquet(f"{out_dir}/windows")
    return counts.traffic_result(spark.read.parquet(f"{out_dir}/totals"), spark.read.parquet(f"{out_dir}/windows"))


def vehicle_traffic_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the traffic job once over the whole stored main topic."""
    out_dir = out_dir or new_work_dir(spark, "traffic-backfill")
    return run_traffic_backfill(tables.messages(spark, data_dir), out_dir)


def run_ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    """Land raw messages in ``out_dir/messages``: typed telemetry, and the unusable messages in a quarantine apart.

    Each payload is parsed once. The table is overwritten, so running again on
    the same input leaves it unchanged. Returns the typed telemetry; read the
    quarantine with :func:`fleetpulse.operators.landing.read_quarantine`.
    """
    landing.write_landed(landing.landed(raw), f"{out_dir}/messages")
    return landing.read_usable(raw.sparkSession, f"{out_dir}/messages")


def telemetry_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the main topic as typed telemetry with unusable messages quarantined."""
    out_dir = out_dir or new_work_dir(spark, "telemetry-ingest")
    return run_ingest(tables.messages(spark, data_dir), out_dir)


def telemetry_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the history as wire messages to a folder and read them back."""
    out_dir = out_dir or new_work_dir(spark, "telemetry-publish")
    topic.telemetry_publish(tables.history(spark, data_dir), f"{out_dir}/topic")
    return topic.telemetry_source(spark, f"{out_dir}/topic")


def run_publish_job(spark: SparkSession, records: DataFrame, out_dir: str, parts: int = PUBLISH_PARTS) -> DataFrame:
    """Publish typed telemetry to the message folder ``out_dir/topic`` in ``seq`` order.

    The records are cut into consecutive ``seq`` ranges, and each range is
    sorted and written by many tasks, out of readers' sight, and moved to the
    topic as a whole. The cuts are kept below ``out_dir``. A run after a stop goes
    on with the first range that is not on the topic, so no message is missing,
    and no reader sees one twice. Moving takes one step on HDFS and local disks;
    on an object store, publish as a stream instead.
    """
    if not tables.exists(spark, f"{out_dir}/cuts"):
        cuts = [(n, lo, hi) for n, (lo, hi) in enumerate(seq_ranges(records, parts))]
        spark.createDataFrame(cuts, "part int, lo long, hi long").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/cuts")
    for part, lo, hi in spark.read.parquet(f"{out_dir}/cuts").orderBy("part").collect():
        part_dir = f"{out_dir}/topic/part={part:05d}"
        if not tables.exists(spark, part_dir):
            staged = f"{out_dir}/staged/{uuid.uuid4().hex}"
            topic.telemetry_publish(in_range(records, lo, hi).orderBy("seq"), staged)
            tables.move(spark, staged, part_dir)
    return topic.telemetry_source(spark, f"{out_dir}/topic")


def telemetry_publish_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the stored history onto a message folder for the traffic job to consume."""
    out_dir = out_dir or new_work_dir(spark, "telemetry-publish-job")
    return run_publish_job(spark, tables.history(spark, data_dir), out_dir)


def history_replay_total_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals the live job computes from the history after a round trip through the wire format."""
    out_dir = out_dir or new_work_dir(spark, "history-replay")
    topic.telemetry_publish(tables.history(spark, data_dir), f"{out_dir}/topic")
    replayed = topic.telemetry_source(spark, f"{out_dir}/topic")
    firsts = vehicles.unique_vehicles(telemetry.valid_telemetry(telemetry.telemetry_parse(replayed)))
    return counts.total_traffic(firsts)


def seq_ranges(df: DataFrame, parts: int, column: str = "seq") -> list[tuple[int | None, int | None]]:
    """Split ``seq``, or another whole number, into ``parts`` consecutive half-open ranges of about equal row counts.

    Only ``parts - 1`` approximate quantiles reach the driver. The first range
    is open below and the last open above, so together they cover every row.
    """
    if parts <= 1:
        return [(None, None)]
    probabilities = [i / parts for i in range(1, parts)]
    cuts = df.select(F.percentile_approx(column, probabilities, 10_000).alias("q")).first()["q"] or []
    bounds = sorted(set(int(c) for c in cuts if c is not None))
    edges: list[int | None] = [None, *bounds, None]
    return list(zip(edges[:-1], edges[1:]))


def in_range(df: DataFrame, lo: int | None, hi: int | None, column: str = "seq") -> DataFrame:
    """Rows with ``lo <= column < hi`` (an open end is unbounded); pushed down to the scan."""
    if lo is not None:
        df = df.where(F.col(column) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(column) < F.lit(hi))
    return df


def run_register_upsert(
    spark: SparkSession, history: DataFrame, raw: DataFrame, out_dir: str, batches: int = UPSERT_BATCHES
) -> str:
    """Seed the register from the history's first records, then merge the live topic in seq ranges."""
    seed = vehicles.unique_vehicles(history)
    register.seed(out_dir, seed)
    for number, (lo, hi) in enumerate(seq_ranges(raw, batches), start=1):
        rows = telemetry.valid_telemetry(telemetry.telemetry_parse(in_range(raw, lo, hi)))
        register.apply_batch(spark, out_dir, number, rows)
    return out_dir


def vehicle_register_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored register of each vehicle's first record, seeded from history and upserted from live."""
    out_dir = out_dir or new_work_dir(spark, "vehicle-register")
    run_register_upsert(spark, tables.history(spark, data_dir), tables.messages(spark, data_dir), out_dir)
    return register.register_rows(spark, out_dir)


def total_traffic_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored totals per route and type, seeded from history and raised only by never-seen vehicles."""
    out_dir = out_dir or new_work_dir(spark, "totals-upsert")
    run_register_upsert(spark, tables.history(spark, data_dir), tables.messages(spark, data_dir), out_dir)
    return register.read_totals(spark, out_dir)


def fleet_status_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored table of each vehicle's newest reading, seeded from history and updated from the live topic."""
    path = f"{out_dir or new_work_dir(spark, 'fleet-status')}/status"
    status.merge_readings(tables.history(spark, data_dir), path)
    raw = tables.messages(spark, data_dir)
    for lo, hi in seq_ranges(raw, UPSERT_BATCHES):
        status.merge_readings(telemetry.valid_telemetry(telemetry.telemetry_parse(in_range(raw, lo, hi))), path)
    return status.read_status(spark, path)


def vehicle_assignment_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored history of each vehicle's route and type, built from the backfill and corrected by the live topic."""
    path = f"{out_dir or new_work_dir(spark, 'assignments')}/assignments"
    assignments.merge_assignments(tables.history(spark, data_dir), path)
    raw = tables.messages(spark, data_dir)
    for lo, hi in seq_ranges(raw, UPSERT_BATCHES):
        assignments.merge_assignments(telemetry.valid_telemetry(telemetry.telemetry_parse(in_range(raw, lo, hi))), path)
    return assignments.read_periods(spark, path)


def run_redrive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Mend what can be mended of the quarantine in ``out_dir/messages``; returns the messages gained.

    They are written to ``out_dir/mended``, and what stays unusable beside them.
    """
    redrive.write_mended(landing.read_quarantine(spark, f"{out_dir}/messages"), f"{out_dir}/mended")
    return redrive.read_mended(spark, f"{out_dir}/mended")


def all_telemetry(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed telemetry below ``out_dir`` after a redrive: messages that were usable at once, and mended ones."""
    return landing.read_usable(spark, f"{out_dir}/messages").unionByName(landing.read_usable(spark, f"{out_dir}/mended"))


def quarantine_redrive_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the main topic, then work off its quarantine; returns the mended messages."""
    out_dir = out_dir or new_work_dir(spark, "redrive")
    run_ingest(tables.messages(spark, data_dir), out_dir)
    return run_redrive(spark, out_dir)
