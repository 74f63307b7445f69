"""Byte-level BPE: texts to token ids and back, from a file of merge ranks.

A text is cut into pre-tokens by the split pattern. Inside a pre-token, the
adjacent pair whose joined bytes have the lowest rank is merged first, the
leftmost one among equals, until no pair has a rank. The pairs wait in a queue
of one bucket per rank, and a bitmap of two levels finds the lowest bucket in use
in a few steps, so a pre-token of n bytes costs O(n log n) even when it is
megabytes long. Words that are new to a worker share one such queue, and a bucket
is then emptied for all of them together.

Null text encodes like empty text, to no tokens. Repeated rows are encoded
each for itself.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import chain, islice

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.rows import map_rows

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Characters of text that are encoded together, and the token ids that a worker remembers before it forgets rare words.
TOGETHER_CHARS = 4_000_000
REMEMBERED_IDS = 2_000_000
# Bytes from which on a pre-token has a queue of its own.
LONG_BYTES = 100
SPACE_AFTER_SPACE = regex.compile(r"\s ").search
SPACE_AFTER_WORD = regex.compile(r"(?<=\S)(?= )").split


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions waiting in one bucket per rank, lowest rank first.

    ``words`` is the bitmap of ranks in use in words of 256 bits, and ``top``
    the bitmap of words in use.
    """

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def push(self, ranks: Iterable[int], positions: Iterable[int]) -> None:
        buckets = self.buckets
        for rank, position in zip(ranks, positions, strict=True):
            if rank in buckets:
                heappush(buckets[rank], position)
                continue
            buckets[rank] = [position]
            word = rank >> 8
            self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
            self.top |= 1 << word

    def lowest(self) -> int:
        """The lowest rank in use."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        return word << 8 | (bits & -bits).bit_length() - 1

    def take(self, rank: int) -> list[int]:
        """All that waits under ``rank``, in no order."""
        word = rank >> 8
        self.words[word] ^= 1 << (rank & 255)
        if not self.words[word]:
            self.top ^= 1 << word
        return self.buckets.pop(rank)

    def take_first(self, rank: int) -> int:
        """The leftmost position under ``rank``."""
        return heappop(self.buckets[rank]) if len(self.buckets[rank]) > 1 else self.take(rank)[0]


class Runs:
    """Numbered runs of values, held behind each other in one array."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values = values
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The values of the runs ``numbers``, one run after the other."""
        lengths = self.lengths[numbers]
        shift = self.starts[numbers] - np.cumsum(lengths) + lengths
        return self.values[np.repeat(shift, lengths) + np.arange(lengths.sum())]

    def regrouped(self, numbers: np.ndarray, sizes: np.ndarray) -> Runs:
        """New runs, each of as many of the runs ``numbers`` as ``sizes`` says."""
        return Runs(self.joined(numbers), _sums(self.lengths[numbers], sizes))

    def followed_by(self, other: Runs) -> Runs:
        return Runs(np.concatenate((self.values, other.values)), np.concatenate((self.lengths, other.lengths)))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values``."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


class Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: object) -> int:
        self[key] = number = len(self)
        return number


class ByteBpe:
    """Encoder and decoder for one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.none = none = max(ranks.values(), default=0) + 1
        tokens = {rank: token for token, rank in ranks.items()}
        spelled = [tokens.get(rank, b"") for rank in range(none)]
        self.tokens = Runs(np.frombuffer(b"".join(spelled), np.uint8), np.array([len(t) for t in spelled]))
        self.single = np.array([ranks.get(bytes([b]), none) for b in range(256)], np.int32)
        # Ranks of joined tokens by the ids of both, with an end that no pair reaches.
        pairs = {
            ranks[token[:cut]] * (none + 1) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        } | {(none + 1) ** 2: none}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int32)
        # Numbers of the parts known, their ids, and how often each was looked up.
        self.numbers = Numbers()
        self.known = Runs(np.zeros(0, np.int32), np.zeros(0, np.int64))
        self.uses = np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the quarter of the known parts that was looked up most since the last time."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: len(self.uses) // 4])
        parts = list(self.numbers)
        self.numbers = Numbers((parts[at], number) for number, at in enumerate(kept.tolist()))
        self.known = self.known.regrouped(kept, np.ones(len(kept), np.int64))
        self.uses = np.zeros(len(kept), np.int64)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The token ids of whole texts.

        No pre-token holds a space behind another character that is not white
        space, so a text may be cut before each such space and its parts be
        looked up or encoded by themselves. Parts are known by what follows
        their space; the first part has none, and is known by a tuple.
        """
        if len(self.known.values) > REMEMBERED_IDS:
            self._forget_rare()
        number = self.numbers.__getitem__
        parts, sizes = array("q"), []
        for text in texts:
            before = len(parts)
            if text:
                if SPACE_AFTER_SPACE(text):
                    first, *rest = SPACE_AFTER_WORD(text)
                    rest = [part[1:] for part in rest]
                else:
                    first, *rest = text.split(" ")
                parts.append(number((first,)))
                parts.extend(map(number, rest))
            sizes.append(len(parts) - before)
        self._learn(list(islice(self.numbers, len(self.known.lengths), None)))
        looked_up = np.frombuffer(parts, np.int64)
        uses = np.bincount(looked_up, minlength=len(self.numbers))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        found = self.known.regrouped(looked_up, np.array(sizes, np.int64))
        return np.split(found.values, found.starts[1:])[: len(sizes)]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.tokens.joined(ids).tobytes()

    def _learn(self, parts: list[str | tuple[str]]) -> None:
        """Add the ids of new parts to those known."""
        number = Numbers()
        pieces, sizes = array("q"), []
        for part in parts:
            if isinstance(part, str) and part.isascii() and part.isalpha():
                found = [" " + part]
            else:
                found = self.split(part[0] if isinstance(part, tuple) else " " + part)
            pieces.extend(map(number.__getitem__, found))
            sizes.append(len(found))
        data = [piece.encode("utf-8", "surrogatepass") for piece in number]
        is_long = np.array([len(piece) >= LONG_BYTES for piece in data], bool)
        merged = self._merge_together([piece for piece in data if len(piece) < LONG_BYTES])
        alone = [self._merge_alone(piece) for piece in data if len(piece) >= LONG_BYTES]
        merged = merged.followed_by(Runs(np.array(list(chain.from_iterable(alone)), np.int32), np.array(list(map(len, alone)), np.int64)))
        place = np.empty(len(data), np.int64)
        place[np.argsort(is_long, kind="stable")] = np.arange(len(data))
        self.known = self.known.followed_by(merged.regrouped(place[np.frombuffer(pieces, np.int64)], np.array(sizes, np.int64)))

    def _joined_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or ``none``."""
        keys = left.astype(np.int64) * (self.none + 1) + right
        at = self.pair_keys.searchsorted(keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], np.int32(self.none))

    def _merge_together(self, pieces: list[bytes]) -> Runs:
        """The ids of many pre-tokens, which wait in one queue.

        The pieces lie behind each other with a gap after each. The lowest rank
        of all is also the lowest of every piece that has it, so each of those
        merges its leftmost such pair at once; its further ones wait again, as
        the merge may have made a pair of lower rank. A position whose parts
        were merged meanwhile is skipped when its turn comes.
        """
        none = self.none
        lengths = np.array([len(piece) + 1 for piece in pieces], np.int64)
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        token = self.single[np.frombuffer(b"".join(piece + b" " for piece in pieces), np.uint8)]
        token[np.cumsum(lengths) - 1] = none
        after = np.arange(1, len(token) + 1, dtype=np.int32)  # start of the next part
        before = after - 2
        joined = self._joined_ranks(token, np.append(token[1:], none)[: len(token)])
        order = np.argsort(joined, kind="stable").astype(np.int32)
        starts = np.searchsorted(joined[order], np.arange(none + 1))
        used = np.flatnonzero(np.diff(starts))
        queue = RankQueue()
        queue.push(used.tolist(), order[starts[used]].tolist())
        # The others that wait from the beginning join the first one when its turn comes.
        others = {rank: order[starts[rank] + 1 : starts[rank + 1]] for rank in used.tolist()}
        while queue.top:
            rank = queue.lowest()
            at = np.array(queue.take(rank), np.int32)
            if rank in others:
                at = np.concatenate((at, others.pop(rank)))
            at = at[joined[at] == rank]
            if len(at) > 1:
                at.sort()
                owners = owner[at]
                again = np.flatnonzero(owners[1:] == owners[:-1]) + 1
                if len(again):
                    queue.push([rank] * len(again), at[again].tolist())
                    at = np.delete(at, again)
            middle = after[at]
            stop = after[middle]
            left = before[at]
            token[at] = rank
            token[middle] = joined[middle] = none
            after[at] = stop
            before[stop] = at
            changed = np.concatenate((at, left))
            joined[changed] = ranks = self._joined_ranks(token[changed], token[np.concatenate((stop, at))])
            ranked = np.flatnonzero(ranks != none)
            queue.push(ranks[ranked].tolist(), changed[ranked].tolist())
        kept = np.flatnonzero(token != none)
        return Runs(token[kept], np.bincount(owner[kept], minlength=len(pieces)))

    def _merge_alone(self, data: bytes) -> list[int]:
        """The ids of one long pre-token, merged pair by pair."""
        rank_of = self.ranks.get
        end = len(data)
        after = list(range(1, end + 1))
        before = list(range(-1, end))
        # Rank of each part joined with the next; None if they have none, or the part is gone.
        joined = [rank_of(data[at : at + 2]) for at in range(end - 1)] + [None]
        queue = RankQueue()
        for at, rank in enumerate(joined):
            if rank is not None:
                queue.push((rank,), (at,))
        while queue.top:
            rank = queue.lowest()
            at = queue.take_first(rank)
            if joined[at] != rank:
                continue
            middle = after[at]
            stop = after[middle]
            joined[middle] = None
            after[at], before[stop] = stop, at
            joined[at] = rank_of(data[at : after[stop]]) if stop < end else None
            left = before[at]
            if left >= 0:
                joined[left] = rank_of(data[left:stop])
            for changed in (at, left):
                if changed >= 0 and joined[changed] is not None:
                    queue.push((joined[changed],), (changed,))
        ids, at = [], 0
        while at < end:
            ids.append(rank_of(data[at : after[at]]))
            at = after[at]
        return ids


_CODERS: dict[int, ByteBpe] = {}


def _coder(shared) -> ByteBpe:
    """One coder per Python worker and rank table, kept between tasks with the pieces it remembers."""
    if shared.value["key"] not in _CODERS:
        _CODERS.clear()
        _CODERS[shared.value["key"]] = ByteBpe(shared.value["ranks"])
    return _CODERS[shared.value["key"]]


def share_ranks(spark: SparkSession, ranks: dict[bytes, int]):
    """The rank table sent once to every executor; its size is that of the vocabulary, not of the data."""
    return spark.sparkContext.broadcast({"key": hash(frozenset(ranks.items())), "ranks": ranks})


def _together(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows in lists whose texts, which come first, have about ``TOGETHER_CHARS`` characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[0] or "") + 1
        if chars >= TOGETHER_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def encode_texts(docs: DataFrame, shared, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``token_ids`` (array of int) of every row; no rows are moved between tasks."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        coder = _coder(shared)
        for held in _together(rows):
            for (_, *kept), ids in zip(held, coder.encode(text for text, *_ in held), strict=True):
                yield *kept, ids

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return map_rows(docs.select("text", *keep), run, f"{kinds}token_ids array<int>")


def decode_ids(encoded: DataFrame, shared) -> DataFrame:
    """The columns of ``encoded``, with ``decoded``, the bytes its ``token_ids`` stand for, in place of these."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        coder = _coder(shared)
        for ids, *kept in rows:
            yield *kept, b"" if ids is None else coder.decode(ids)

    kept = [f for f in encoded.schema if f.name != "token_ids"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return map_rows(encoded.select("token_ids", *[f.name for f in kept]), run, f"{schema}decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: token count, digest of its ids, and digest of the bytes that they decode to."""
    shared = share_ranks(docs.sparkSession, ranks)
    encoded = encode_texts(docs, shared).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
    )
    decoded = decode_ids(encoded, shared)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
