"""Exact copies of documents, found through an extendible-hash index on shared files.

The index holds one entry for each different text, under a 64-bit hash of it.

1. Copies are merged into entries by comparing the bytes of texts with the same
   hash. Tasks merge the copies they hold before anything is exchanged, so a text
   that makes up a third of all rows moves once per task.
2. A directory maps the leading bits of a hash to a bucket. It starts with as
   many bits as the number of entries calls for. While a bucket holds too many
   entries, the directory doubles: it reads one more bit, and the overfull
   buckets split in two. The others stay as they are.
3. A bucket is a range of hashes with one owner task, which writes its entries in
   order. Different texts with the same hash are chained: they follow each other,
   numbered.
4. Documents look up their entry by hash, and in a chain also by SHA-256 digest.

Of equal texts, the row with the largest ``doc_id`` stays. Null text is empty
text. A row without an id stays only if no copy has one. If the row that stays is
repeated with its id, one of the repeats stays. An empty table gives an empty
result, and other columns of the table are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored
from fleetpulse.operators.vehicles import hot_splits, join_per_vehicle

# Most entries of a bucket.
BUCKET_ENTRIES = 1_000_000
# Up to this many slots or chained hashes are sent to every task; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def _small(df: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def slot(key: Column, bits: int) -> Column:
    """The leading ``bits`` of a hash, as a number."""
    return F.shiftrightunsigned(key, 64 - bits)


def directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> dict[int, DataFrame]:
    """The buckets' slots (``slot``), by the number of leading bits that the hashes of a bucket share.

    ``keys`` has each hash once, as ``key``.
    """
    bits = max(1, (keys.count() // bucket_entries).bit_length())
    unplaced, buckets = keys, {}
    while True:
        sized = stored(unplaced.groupBy(slot(F.col("key"), bits).alias("slot")).agg(F.count(F.lit(1)).alias("n")))
        buckets[bits] = sized.where(F.col("n") <= bucket_entries).select("slot")
        overfull = sized.where(F.col("n") > bucket_entries).select("slot")
        if overfull.isEmpty():
            return buckets
        unplaced = unplaced.join(_small(overfull), slot(F.col("key"), bits) == F.col("slot"), "left_semi")
        bits += 1


def with_buckets(entries: DataFrame, buckets: dict[int, DataFrame]) -> DataFrame:
    """``entries`` with the ``bucket`` that holds each: the leading bits of its hash, as text."""
    placed = []
    for bits, slots in buckets.items():
        held = entries.join(_small(slots), slot(F.col("key"), bits) == F.col("slot"))
        placed.append(held.withColumn("bucket", F.lpad(F.bin("slot"), bits, "0")).drop("slot"))
    return reduce(DataFrame.union, placed)


def build_index(
    docs: DataFrame, key: Callable[[Column], Column] = F.xxhash64, bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """The stored index: one row for each different text.

    ``bucket``, ``key``, ``chain`` (place among texts with the same hash, from 1),
    ``digest`` (empty where the hash has one text only), ``text_sha256``, ``keep_id``
    and ``group_size``.
    """
    merged = (
        docs.select("doc_id", _text().alias("text"), key(_text()).alias("key"))
        .groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    entries = stored(merged.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    buckets = directory(entries.select("key").distinct(), bucket_entries)
    owned = with_buckets(entries, buckets).repartition("bucket")
    same_hash = Window.partitionBy("bucket", "key")
    chained = F.count(F.lit(1)).over(same_hash) > 1
    return stored(
        owned.withColumn("chain", F.row_number().over(same_hash.orderBy("text_sha256")))
        .withColumn("digest", F.when(chained, F.col("text_sha256")).otherwise(F.lit("")))
        .sortWithinPartitions("bucket", "key", "chain")
    )


def look_up(docs: DataFrame, index: DataFrame, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """The entry of every row of ``docs``, which must be the indexed ones.

    Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    chains = _small(stored(index.where("chain = 2").select("key", F.lit(True).alias("chained"))))
    rows = docs.select("doc_id", _text().alias("text"), key(_text()).alias("key")).join(chains, "key", "left")
    # Rows that repeat both id and text are counted, and told apart again at the end.
    counted = (
        rows.select("doc_id", "key", F.when(F.col("chained"), F.sha2("text", 256)).otherwise(F.lit("")).alias("digest"))
        .groupBy("doc_id", "key", "digest")
        .agg(F.count(F.lit(1)).cast("int").alias("repeats"))
    )
    names = ["key", "digest"]
    hot = hot_splits(index.select(*names, F.col("group_size").alias("_rows")), names)
    found = join_per_vehicle(counted, index.select(*names, "keep_id", "group_size", "text_sha256"), hot, names, "doc_id")
    return found.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats"))).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        "text_sha256",
    )


def exact_copies(docs: DataFrame, key: Callable[[Column], Column] = F.xxhash64, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Index all texts and look every document up; columns as in :func:`look_up`.

    ``key`` hashes a text to 64 bits, and ``bucket_entries`` limits a bucket.
    """
    return look_up(docs, build_index(docs, key, bucket_entries), key)
