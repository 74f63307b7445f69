"""Topics: reading raw telemetry messages and publishing wire messages.

A topic is either a Kafka topic or a folder of message files (Parquet by
default) with the same three columns: ``value`` (payload text), ``seq``
(arrival order) and ``arrival_ts`` (arrival time). Both can be read as a
batch table or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.telemetry import telemetry_encode
from fleetpulse.schema import PARTITION_RAW_SCHEMA, RAW_SCHEMA


def kafka_messages(records: DataFrame, partitioned: bool = False) -> DataFrame:
    """Map Kafka records (``value`` bytes, ``offset``, ``timestamp``) to raw messages.

    The offset orders messages within one partition. With several partitions,
    ask for ``partitioned`` messages, which keep the ``partition`` too, and order
    them by ``fleetpulse.schema.PARTITION_ORDER``.
    """
    partition = [F.col("partition").cast("long").alias("partition")] if partitioned else []
    return records.select(
        *partition,
        F.col("value").cast("string").alias("value"),
        F.col("offset").cast("long").alias("seq"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
    )


def telemetry_source(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    streaming: bool = False,
    partitioned: bool = False,
    **options: str,
) -> DataFrame:
    """Raw messages of a topic: ``value``, ``seq``, ``arrival_ts``, with a fixed schema.

    ``format="kafka"`` subscribes to the topic named ``source`` (pass
    ``kafka.bootstrap.servers`` and other settings as options); any file
    format reads the folder ``source``. ``streaming=True`` returns a stream
    whose position is recorded in the checkpoint of the query that consumes
    it, so a restarted query resumes without gaps or repeats. For file
    streams, ``maxFilesPerTrigger`` bounds each micro-batch. ``partitioned``
    adds the ``partition`` column of a topic with several partitions.
    """
    reader = spark.readStream if streaming else spark.read
    if format == "kafka":
        kafka = reader.format("kafka").option("subscribe", source)
        if not streaming:
            kafka = kafka.option("startingOffsets", "earliest")
        return kafka_messages(kafka.options(**options).load(), partitioned)
    schema = PARTITION_RAW_SCHEMA if partitioned else RAW_SCHEMA
    loaded = reader.schema(schema).format(format).options(**options).load(source)
    return loaded.select("value", "seq", "arrival_ts", *(["partition"] if partitioned else []))


def publish_messages(
    messages: DataFrame,
    target: str,
    format: str = "parquet",
    checkpoint: str | None = None,
    trigger: dict | None = None,
    mode: str = "append",
    **options: str,
) -> StreamingQuery | None:
    """Write raw messages (``value``, ``seq``, ``arrival_ts``) to a topic or folder.

    Kafka messages are keyless (no ``key`` column) and written with
    leader-only acknowledgement (``acks=1``). Folder output keeps ``seq`` and
    ``arrival_ts`` beside the payload. A streaming input needs ``checkpoint``;
    the file sink then writes each message exactly once across restarts, and
    the started query is returned.
    """
    if format == "kafka":
        out = messages.select("value")
        settings = {"topic": target, "kafka.acks": "1", **options}
    else:
        out = messages.select("value", "seq", "arrival_ts")
        settings = {"path": target, **options}
    if messages.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint folder")
        writer = out.writeStream.format(format).options(**settings).option("checkpointLocation", checkpoint)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()
    out.write.format(format).mode(mode).options(**settings).save()
    return None


def telemetry_publish(
    telemetry: DataFrame,
    target: str,
    format: str = "parquet",
    checkpoint: str | None = None,
    trigger: dict | None = None,
    mode: str = "append",
    **options: str,
) -> StreamingQuery | None:
    """Encode typed telemetry as wire payloads and publish one keyless message per record."""
    return publish_messages(telemetry_encode(telemetry), target, format, checkpoint, trigger, mode, **options)
