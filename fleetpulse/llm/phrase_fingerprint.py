"""Document fingerprints from the phrases of a Lempel-Ziv parse.

A text's bytes are cut into the shortest phrases not yet in its dictionary, as
a Lempel-Ziv compressor does. Texts that would compress well together share
many phrases, so the smallest hashes of the phrase set serve as a fingerprint,
and the share of common ones among the smallest of two fingerprints estimates
how alike the texts are: 0 to 1, and 1 for equal texts.

Null text is empty text, whose fingerprint is empty; two empty fingerprints are
alike (1), an empty and another one are not (0).

Each document is also compared with its successor by id and with an edited copy
of itself, which ends in the beginning of the successor's text. That shows how
well fingerprints tell an edit from another document. The parse of the part that
both copies share is done once. Rows that repeat an id follow each other in an
order given by their text. Rows without an id come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.rows import map_rows

# Smallest phrase hashes that a fingerprint keeps.
KEPT_HASHES = 64
# Bytes of a text whose phrases are hashed together.
SLICE_BYTES = 1 << 20


class PhraseParse:
    """The phrases of a text, which can be taken back to an earlier point and go on with another ending.

    A phrase is an earlier one and one more byte. ``phrases`` maps the number of
    the earlier one, times 256, plus that byte, to the new number times 256.
    """

    def __init__(self) -> None:
        self.phrases: dict[int, int] = {}
        self.node = 0
        self.ends: list[int] = [0]

    def extend(self, data: bytes, start: int) -> None:
        """Go on with ``data[start:]``; what comes before ``start`` has been parsed."""
        phrases, node, ends = self.phrases, self.node, self.ends
        longer = phrases.get
        for end, byte in enumerate(memoryview(data)[start:], start + 1):
            phrase = node | byte
            node = longer(phrase)
            if node is None:
                phrases[phrase] = len(ends) << 8
                ends.append(end)
                node = 0
        self.node = node

    def rewind(self, phrases: int, node: int) -> None:
        """Forget all but the first ``phrases`` phrases; ``node`` is where the parse stood."""
        while len(self.phrases) > phrases:
            self.phrases.popitem()
        del self.ends[phrases + 1 :]
        self.node = node

    def fingerprint(self, data: bytes) -> str:
        """The smallest phrase hashes in order, 8 hexadecimal digits each."""
        hashed = phrase_hashes(data, np.array(self.ends))
        return np.unique(hashed)[:KEPT_HASHES].astype(">u4").tobytes().hex()


def phrase_hashes(data: bytes, ends: np.ndarray, slice_bytes: int = SLICE_BYTES) -> np.ndarray:
    """32-bit hashes of the pieces of ``data`` between ``ends``, the same for equal pieces anywhere.

    Pieces are hashed in slices of about ``slice_bytes``, which bounds the memory for very long texts.
    """
    hashed, at = [np.empty(0, np.uint32)], 0
    while at < len(ends) - 1:
        until = max(at + 1, int(np.searchsorted(ends, ends[at] + slice_bytes, "right")) - 1)
        hashed.append(_hashes(data[ends[at] : ends[until]], ends[at : until + 1] - ends[at]))
        at = until
    return np.concatenate(hashed)


def _hashes(data: bytes, ends: np.ndarray) -> np.ndarray:
    """Hashes of the pieces of one slice.

    A running sum of bytes times powers of an odd base gives every piece as a
    difference, which the inverse power moves to the front.
    """
    powers, inverses = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    pieces = (sums[ends[1:]] - sums[ends[:-1]]) * inverses[ends[:-1]]
    pieces ^= pieces >> np.uint64(32)
    return (pieces * np.uint64(BASE) >> np.uint64(32)).astype(np.uint32)


BASE = 0x9E3779B97F4A7C15
_TABLES = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64, at least ``size`` + 1 of each."""
    if len(_TABLES[0]) <= size:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(2 * size + 1, base, np.uint64)
            factors[0] = 1
            _TABLES[i] = np.cumprod(factors, dtype=np.uint64)
    return _TABLES


def likeness(a: str, b: str) -> float:
    """Share of common phrases of two texts, estimated from their fingerprints."""
    if a == b:
        return 1.0
    left, right = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (a, b))
    smallest = np.union1d(left, right)[:KEPT_HASHES]
    return float(np.isin(smallest, np.intersect1d(left, right)).mean())


def fingerprint(text: str | None) -> str:
    data = (text or "").encode("utf-8", "surrogatepass")
    parse = PhraseParse()
    parse.extend(data, 0)
    return parse.fingerprint(data)


def fingerprints(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint`` of every row."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_key, text in rows:
            yield row_key, fingerprint(text)

    return map_rows(docs.select(key, "text"), run, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint string")


def _range_of(key: Column, firsts: list[int]) -> Column:
    """Number of the range that holds ``key``; ``firsts`` are the ranges' first ids. Looks at about 2 sqrt(n) of them."""
    step = max(1, round(len(firsts) ** 0.5))
    groups = [firsts[i : i + step] for i in range(0, len(firsts), step)]

    def reached(ids: Column) -> Column:
        return F.size(F.filter(ids, lambda first: first <= key))

    group = F.greatest(reached(F.lit([g[0] for g in groups])), F.lit(1))
    inside = F.element_at(F.array(*[F.lit(g) for g in groups]), group)
    return F.greatest((group - 1) * step + reached(inside) - 1, F.lit(0))


def compare_with_successors(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, its edited copy's, and the likeness to that copy and to the successor.

    The edited copy has the last quarter of the characters replaced by as many
    from the start of the successor's text, or all of it if it is shorter. The
    last document's successor is the first. Texts are shuffled once, into ranges
    of ids; the first document of each range is also sent to the range before.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), "doc_id", "text")
    ranges = 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    shares = [i / ranges for i in range(ranges)]
    # Quantiles are rounded, so they only cut; each range's first id comes from the table.
    cuts = sorted(set(texts.agg(F.percentile_approx("key", shares, 100 * ranges)).first()[0] or [0]))
    firsts = sorted(row[1] for row in texts.groupBy(_range_of(F.col("key"), cuts)).agg(F.min("key")).collect()) or [0]
    number = _range_of(F.col("key"), firsts)
    before = F.when(F.col("key").isin(firsts), F.struct(F.pmod(number - 1, F.lit(len(firsts))).alias("range"), F.lit(True).alias("borrowed")))
    dealt = (
        texts.withColumn("to", F.explode(F.array_compact(F.array(F.struct(number.alias("range"), F.lit(False).alias("borrowed")), before))))
        .select("to.range", "to.borrowed", "key", "doc_id", "text")
        .repartition("range")
        .sortWithinPartitions("range", "borrowed", "key", F.xxhash64("text"))
    )

    def finished(row: tuple, following: str, next_print: str) -> tuple:
        doc_id, text, cut, parse, phrases, node, own = row
        edited = text[:cut] + following[: len(text) - cut]
        data = edited.encode("utf-8", "surrogatepass")
        parse.rewind(phrases, node)
        parse.extend(data, len(text[:cut].encode("utf-8", "surrogatepass")))
        other = parse.fingerprint(data)
        digest = hashlib.sha256(data).hexdigest()
        return doc_id, len(text), digest, own, other, likeness(own, other), likeness(own, next_print)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, itemgetter(0)):
            held = None
            for _, borrowed, _, doc_id, text in members:
                text = text or ""
                data = text.encode("utf-8", "surrogatepass")
                cut = len(text) - len(text) // 4
                parse = PhraseParse()
                parse.extend(text[:cut].encode("utf-8", "surrogatepass"), 0)
                phrases, node = len(parse.phrases), parse.node
                parse.extend(data, len(text[:cut].encode("utf-8", "surrogatepass")))
                own = parse.fingerprint(data)
                if held is not None:
                    yield finished(held, text, own)
                held = None
                if borrowed:
                    break
                held = doc_id, text, cut, parse, phrases, node, own

    return map_rows(
        dealt,
        run,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )
