"""Mixing sources to target weights by repeating or dropping whole documents.

Sources share the corpus size in proportion to their weights. No source may be
repeated more than ``max_repeats`` times: what a source would get beyond that
is shared out again among the others by weight, until none is above.

A source's rate is its target over its size. Each document is taken
floor(rate) times, and once more with a probability equal to the fraction,
decided by a seeded hash of its id and text, so reruns agree.

Null is a source of its own, ordered last. A null text has size 0. Repeated
rows get equal decisions. An empty table gives an empty mix. Other columns pass
through unchanged, whatever their names. Sources that reach their limit at the
same level all stay at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3.0
SEED = 17
# Up to this many sources (their names cut to a digest) are sent to every task.
BROADCAST_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cycling_weight(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by position in source order, from 1."""
    return (F.pmod(position - 1, F.lit(3)) + 1).cast("double")


def source_targets(sizes: DataFrame, weight=cycling_weight, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source: ``source``, ``source_size``, ``weight``, ``target`` and ``rate``.

    ``sizes`` has ``source`` and ``size`` per document. A source's share is the
    smaller of its limit and a common level times its weight. With sources in
    order of limit over weight, each gives the level that results if all before it
    stay at their limits and the rest divide what is left. The windows
    run over one row per source, never over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_limit = Window.orderBy((F.col("source_size") / F.col("weight")), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(max_repeats)
    ranked = totals.withColumn("weight", weight(F.row_number().over(by_name)))
    levelled = ranked.select(
        "source",
        "source_size",
        "weight",
        (
            (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
            / F.sum("weight").over(later)
        ).alias("_level"),
    )
    # Too few sources held at their limits, or too many, leave less for the others: the right level is the largest.
    level = F.max("_level").over(everything)
    target = F.least(limit, F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return levelled.select(
        "source",
        "source_size",
        "weight",
        target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate"),
    )


def copies_taken(rate: Column, *identity: Column, seed: int = SEED) -> Column:
    """floor(rate), plus one where the seeded hash of ``identity`` falls below the fraction."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("long")


def with_copies(docs: DataFrame, weight=cycling_weight, max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``docs`` with the struct ``_mix``: ``size``, ``source_size``, ``target`` and ``copies`` (times the mix takes the row).

    Documents stay where they lie: the table of sources is sent to every task
    after its rows have been counted, and joined by shuffle if it is larger.
    """
    sizes = docs.select("source", word_count().alias("size"))
    found = source_targets(sizes, weight, max_repeats)
    targets = stored(found.select(F.col("source").alias("_source"), F.struct("source_size", "target", "rate").alias("_mix")))
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    copies = copies_taken(F.col("_mix.rate"), F.col("doc_id"), F.crc32("text"), seed=seed)
    mix = F.struct(word_count().alias("size"), "_mix.source_size", "_mix.target", copies.alias("copies"))
    return docs.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").select(*docs.columns, mix.alias("_mix"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with the columns of ``docs``."""
    taken = with_copies(docs, **options)
    times = F.array_repeat(F.lit(True), F.col("_mix.copies").cast("int"))
    return taken.select(*docs.columns, F.explode(times).alias("_taken")).drop("_taken")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    mix = with_copies(docs.select("doc_id", "source", "text"))
    return mix.select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target", (F.col("_mix.copies") * F.col("_mix.size")).alias("taken")
    )
