"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

Two documents are linked if their sets of five-word shingles overlap by at
least a given percentage, 80 by default (size of the intersection over that of
the union).

1. Each document's shingles are hashed, and their set digested. Documents with
   equal sets form a class, of which one document goes on.
2. Tensored banding: two small collections of MinHash bands are made, and every
   band of the first is combined with every band of the second into a table
   key. 14 and 14 bands of 3 minima give 196 keys of 6 minima from 84 minima
   instead of 1,176. There are as many bands as it takes for sets that just
   overlap enough to share no key less than once in 10,000 pairs; the more
   alike sets are, the less often that happens. Sets that overlap by a fifth, as
   texts with the same boilerplate do, share a key in 1 of 100 pairs.
3. Documents sharing keys, directly or through others, form a group. A group too
   large for one task is formed anew, by shingles that few of its documents use.
   Whole shingle sets are sent to their group and compared exactly. A group that
   is still too large is cut into blocks, and every two blocks meet in one task,
   so no pair is left out at any size.
4. Confirmed links are followed to the smallest document id reachable.

A text with fewer than five words has one shingle, its whole word sequence. A
text without words, or null, has an empty set and is linked with nothing. A row
without an id is linked with nothing and kept. Repeated rows fall into one
class, and each copy of the smallest id is marked as kept. Dropping documents
(:func:`without_near_duplicates`) goes by rows instead: one row of each group
stays, also of rows without an id, and of rows that share an id by mistake.
Texts are read whole, however long, and other columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.links import components
from fleetpulse.llm.rows import lower_words, map_rows
from fleetpulse.llm.tables import stored
from fleetpulse.operators.vehicles import hot_splits, join_per_vehicle

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
MINIMA_PER_BAND = 3
# Most pairs of the least overlap that may share no table key.
MISSED_PAIRS = 1e-4
# Most documents, and most shingles, of a group that one task compares.
BLOCK_DOCUMENTS = 1_500
BLOCK_SHINGLES = 4_000_000
# Counts by which shingles of large groups are ordered from rare to common.
SHINGLE_COUNTS = 1 << 17
# Up to this many documents to compare, their ids are sent to where the texts lie; beyond, texts are shuffled by id.
BROADCAST_IDS = 2_000_000

_random = np.random.default_rng(20_240_304)
_MIX = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_JOIN = _random.integers(1, 1 << 63, MINIMA_PER_BAND, dtype=np.uint64) | np.uint64(1)


def minima_factors(percent: int) -> np.ndarray:
    """One random factor for each minimum of the two collections of bands that find overlaps of ``percent``."""
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    unlike = 1 - (percent / 100) ** MINIMA_PER_BAND
    bands = math.ceil(math.log(MISSED_PAIRS / 2) / math.log(unlike)) if unlike else 1
    random = np.random.default_rng(20_240_305)
    return random.integers(1, 1 << 63, (2 * bands * MINIMA_PER_BAND, 1), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles."""
    tokens = lower_words(text)
    n = len(tokens)
    if n < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens), n)] if n else [], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, n)
    size = n - SHINGLE_WORDS + 1
    joined = hashed[:size] * _MIX[0]
    for shift in range(1, SHINGLE_WORDS):
        joined += hashed[shift : shift + size] * _MIX[shift]
    joined ^= joined >> np.uint64(32)
    return np.unique(joined * _MIX[0])


def band_hashes(shingles: np.ndarray, factors: np.ndarray) -> tuple[list[int], list[int]]:
    """The bands of the two collections; each band joins ``MINIMA_PER_BAND`` minima."""
    minima = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        mixed = shingles[start : start + 4096] * factors
        mixed ^= mixed >> np.uint64(29)
        minima = np.minimum(minima, mixed.min(axis=1))
    bands = (minima.reshape(-1, MINIMA_PER_BAND) * _JOIN).sum(axis=1, dtype=np.uint64).view(np.int64).tolist()
    return bands[: len(bands) // 2], bands[len(bands) // 2 :]


def signatures(docs: DataFrame, percent: int) -> DataFrame:
    """Per document: ``n_shingles``, digest of the set, and its two collections of bands."""
    factors = minima_factors(percent)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = shingle_set(text)
            left, right = band_hashes(shingles, factors) if len(shingles) else ([], [])
            yield doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), left, right

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), "text"),
        run,
        "doc_id long, n_shingles long, digest binary, `left` array<long>, `right` array<long>",
    )


def joined_by_keys(keys: DataFrame) -> DataFrame:
    """``node`` and ``component`` of documents that share a ``key``, directly or through others."""
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    shared = stored(shared)
    members = join_per_vehicle(keys, shared.select("key", "head"), hot_splits(shared, "key"), "key", "doc_id")
    return components(members.select(F.col("doc_id").alias("a"), F.col("head").alias("b")))


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of documents that share table keys, directly or through others."""
    bands = classes.select("doc_id", F.explode("left").alias("l"), "right")
    return joined_by_keys(bands.select("doc_id", F.explode(F.transform("right", lambda r: F.xxhash64("l", r))).alias("key")))


def load(members: DataFrame) -> DataFrame:
    """Per ``component``, its comparisons as a share of what one task takes."""
    documents, shingles = F.count(F.lit(1)) / F.lit(BLOCK_DOCUMENTS), F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)
    return members.groupBy("component").agg(F.greatest(documents, shingles).alias("load"))


def rarest(shingles: np.ndarray, used: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set: so many that every set overlapping by ``percent`` has one of them among its own.

    ``used`` counts documents by shingle, several shingles sharing a count. That
    makes the order rough, but it is the same for every document.
    """
    order = np.lexsort((shingles, used[(shingles % np.uint64(len(used))).astype(np.int64)]))
    return shingles[order[: len(shingles) - -(-percent * len(shingles) // 100) + 1]]


def smaller_groups(docs: DataFrame, groups: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``groups``, with those too large for one task cut along shingles that only few documents use.

    Boilerplate can join much of a corpus by chance. Linked documents share one of
    the rarest shingles of each, so large groups are formed anew by these alone.
    """
    members = stored(groups.join(sizes.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
    large = load(members).where("load > 1").select("component")
    inside = stored(members.join(large, "component", "left_semi").select(F.col("node").alias("doc_id")))
    if inside.isEmpty():
        return members
    ids = F.broadcast(inside) if inside.count() <= BROADCAST_IDS else inside
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id")

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        used = np.zeros(SHINGLE_COUNTS, np.int64)
        for (text,) in rows:
            used[(shingle_set(text) % np.uint64(SHINGLE_COUNTS)).astype(np.int64)] += 1
        yield from ((slot, int(used[slot])) for slot in np.flatnonzero(used).tolist())

    used = np.zeros(SHINGLE_COUNTS, np.int64)
    for slot, documents in map_rows(texts.select("text"), count, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect():
        used[slot] = documents

    def keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield from ((doc_id, key) for key in rarest(shingle_set(text), used, percent).view(np.int64).tolist())

    cut = joined_by_keys(map_rows(texts.select("doc_id", "text"), keys, "doc_id long, key long", rows_together=8192))
    cut = cut.join(sizes.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    return stored(members.join(large, "component", "left_anti").unionByName(cut))


def exact_links(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the documents as all links of at least ``percent`` would.

    Documents come in order of size. A linked pair must share one of the rarest
    shingles of each, so only documents listed under those are looked at, and
    only while they are not yet joined.
    """
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    lengths = np.array([len(s) for s in sets])
    _, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ranked = rank[where]
    ends = np.cumsum(lengths)
    label = np.arange(len(ids))
    marked = np.zeros(len(counts), bool)
    listed: dict[int, list[int]] = {}
    sets = [np.sort(ranked[end - size : end]) for end, size in zip(ends, lengths, strict=True)]
    for i, tokens in enumerate(sets):
        size = len(tokens)
        rarest = tokens[: size - -(-percent * size // 100) + 1].tolist()
        near = [listed[t] for t in rarest if t in listed]
        if near:
            others = np.unique(np.concatenate([np.array(x) for x in near]))
            others = others[(label[others] != label[i]) & (100 * lengths[others] >= percent * size)]
            marked[tokens] = True
            for j in others.tolist():
                if label[j] != label[i]:
                    common = int(np.count_nonzero(marked[sets[j]]))
                    if 100 * common >= percent * (size + int(lengths[j]) - common):
                        label[label == label[j]] = label[i]
                        yield ids[i], ids[j]
            marked[tokens] = False
        for t in rarest:
            listed.setdefault(t, []).append(i)


def confirmed_links(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` within candidate groups, from the whole shingle sets of their documents."""
    # Two blocks meet in one task, so each holds half of what a task takes.
    cut = F.when(F.col("load") <= 1, 1).otherwise(F.ceil(2 * F.col("load"))).cast("int")
    blocks = load(groups).select("component", cut.alias("blocks"))
    placed = stored(
        groups.join(blocks, "component").select(
            F.col("node").alias("doc_id"),
            F.col("component").alias("part"),
            "blocks",
            F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"),
        )
    )
    ids = F.broadcast(placed) if placed.count() <= BROADCAST_IDS else placed

    def sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, blocks, block, doc_id, text in rows:
            yield part, blocks, block, doc_id, shingle_set(text).tobytes()

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, itemgetter(0, 1, 2)):
            found = {row[3]: np.frombuffer(row[4], np.uint64) for row in members}
            yield from exact_links(list(found), list(found.values()), percent)

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id")
    shingled = map_rows(
        texts.select("part", "blocks", "block", "doc_id", "text"), sets, "part long, blocks int, block int, doc_id long, shingles binary"
    )
    # A group of one block is compared as it is; of more, every two blocks meet.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    cells = shingled.withColumn("other", F.explode(others)).select(
        "part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "shingles"
    )
    dealt = cells.repartition("part", "low", "high").sortWithinPartitions("part", "low", "high")
    return map_rows(dealt, compare, "a long, b long")


def near_duplicate_components(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``; overlaps of ``percent`` link."""
    signed = stored(signatures(docs, percent))
    classes = stored(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("left").alias("left"),
            F.first("right").alias("right"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    groups = stored(candidate_groups(classes))
    linked = components(confirmed_links(docs, smaller_groups(docs, groups, classes, percent), percent))
    joined = classes.join(linked, classes["doc_id"] == linked["node"], "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id")
    )
    placed = join_per_vehicle(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").select("digest", "doc_id", "n_shingles"),
        joined,
        hot_splits(classes, "digest"),
        "digest",
        "doc_id",
    ).select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near copies. Rows are numbered for this and stored once."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    rows = numbered.select(F.col("_row").alias("doc_id"), "text")
    dropped = stored(near_duplicate_components(rows, percent).where(~F.col("kept")).select(F.col("doc_id").alias("_row")))
    dropped = F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped
    return numbered.join(dropped, "_row", "left_anti").select(*docs.columns)
