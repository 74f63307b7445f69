"""Language-model scores from a weighted backoff automaton.

All words, pairs and triples of the training documents are counted, and every
count is used. They form an automaton: a word or a pair is a state, with an arc
for every word seen after it, and a failure arc to the state that remembers one
word less. A failure arc weighs ``k / (n + k)`` for a state seen ``n`` times. An
arc weighs as much as the failure arc would give its word, and in addition the
share ``m / (n + k)`` of a word seen ``m`` times after the state. So probabilities
after a state add up to one. A text is read once, from left to right. The walk
keeps a state, takes the arc of the next word or failure arcs until there is one,
and adds up the logarithms of their weights.

No task holds the automaton. Documents are taken together in chunks, and each
chunk sends its distinct n-grams to where they are counted and gets the counts
over the whole corpus back. An n-gram that every text uses moves once per chunk.
With the counts, the part of the automaton that the chunk's texts walk through is
built.

A text is its words in lower case (A-Z), then one end token. Null text is empty
text: just the end. N-grams are told apart by hashes, as long as it takes for
fewer than one in a million to share one. Repeated rows are scored each for
itself, and other columns are ignored. With no training text, every token is
unknown, with probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.labels import in_fold
from fleetpulse.llm.rows import lower_words, map_rows
from fleetpulse.llm.tables import stored

FOLDS = 10
# Occurrences that the shorter context's opinion is worth.
PRIOR_WEIGHT = 2.0
# Added to every count in the plain unigram score.
BASE_ADDED = 0.1
# Tokens of a chunk; a longer document is a chunk by itself.
CHUNK_TOKENS = 1_000_000
# N-grams are dealt by ranges of their hashes: this many at least, and one more for so many tokens.
LEAST_RANGES = 256
TOKENS_PER_RANGE = 2_000_000
# Tokens that one task counts or scores, about.
TOKENS_PER_TASK = 8_000_000
# Tokens whose part of the automaton is built at once; a longer document has its own.
WALKED_TOKENS = 100_000
# Bits of an n-gram's hash beyond those that number all n-grams.
SPARE_BITS = 24
# No word contains a line feed, so this stands for the end of a text.
END = xxhash.xxh3_64_intdigest(b"\n")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def token_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's tokens, the end included."""
    tokens = lower_words(text)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    return np.append(hashed, np.uint64(END))


def packed(array: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones, and so on, compressed."""
    raw = array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def key_bits(tokens: int) -> int:
    """Length of the keys of so many tokens' n-grams."""
    return min(64, (3 * tokens).bit_length() + SPARE_BITS)


def ngram_keys(tokens: np.ndarray, bits: int = 64) -> np.ndarray:
    """Three rows: keys of the word, the pair and the triple that end at each token, 0 where a text has none.

    A key has ``bits`` bits; the last two are the number of its words.
    """
    keys = np.zeros((3, len(tokens)), np.uint64)
    keys[0] = tokens
    inside = tokens != np.uint64(END)
    for row, shorter in ((1, tokens), (2, keys[1])):
        mixed = shorter[:-1] * _MIX + tokens[1:]
        mixed ^= mixed >> np.uint64(32)
        mixed *= _MIX
        keys[row, 1:] = mixed ^ (mixed >> np.uint64(29))
    keys = keys >> np.uint64(64 - bits) & ~np.uint64(3) | np.array([[1], [2], [3]], np.uint64)
    keys[1:, :1] = 0
    keys[2, 1:2] = 0
    keys[1:, 1:][:, ~inside[:-1]] = 0
    keys[2, 2:][~inside[:-2]] = 0
    return keys


def equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, where each run of equal ones starts in it, and the distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return order, starts, ordered[starts]


class Totals(NamedTuple):
    """Totals of the training tokens, and the part of a count that is set aside for unknown words."""

    tokens: int
    distinct: int
    discount: float

    def probability(self, n: np.ndarray) -> np.ndarray:
        """Probability of words counted ``n`` times; all unknown words together are one."""
        if not self.tokens:
            return np.ones(len(n))
        return np.where(n > 0, n - self.discount, self.discount * self.distinct) / self.tokens

    def base_log(self, n: np.ndarray) -> np.ndarray:
        return np.log10((n + BASE_ADDED) / (self.tokens + BASE_ADDED * (self.distinct + 1)))


def chunked(docs: DataFrame) -> DataFrame:
    """Documents taken together: ``chunk``, ``ids``, ``held_out``, their ``sizes`` in tokens, and the tokens.

    Tokens are positions (``places``) in the chunk's distinct ``words``.
    """

    def chunk(held: list[tuple]) -> tuple:
        ids, folds, tokens = zip(*held, strict=True)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        sizes = np.array([len(t) for t in tokens])
        return list(ids), list(folds), int(sizes.sum()), packed(sizes), packed(words), packed(places.astype(np.uint32))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for doc_id, fold, text in rows:
            tokens = token_hashes(text)
            if held and size + len(tokens) > CHUNK_TOKENS:
                yield chunk(held)
                held, size = [], 0
            held.append((doc_id, fold, tokens))
            size += len(tokens)
        if held:
            yield chunk(held)

    made = map_rows(
        docs.select("doc_id", in_fold(FOLDS).alias("held_out"), "text"),
        run,
        f"ids array<{docs.schema['doc_id'].dataType.simpleString()}>, held_out array<boolean>, n_tokens long, "
        "sizes binary, words binary, places binary",
        rows_together=1,
    )
    return stored(made.withColumn("chunk", F.monotonically_increasing_id()))


class Automaton:
    """The part of the automaton that some texts walk through.

    ``words`` numbers the texts' tokens one after another, ``inside`` is false at the
    end of a text, and ``n`` counts the word, the pair and the triple that end at each
    token. State 0 remembers nothing, the next ones a word each, and the last ones a pair.
    """

    def __init__(self, words: np.ndarray, inside: np.ndarray, n: np.ndarray, totals: Totals):
        _, words = np.unique(words, return_inverse=True)
        self.words, self.width = words.tolist(), int(words.max()) + 1
        before = np.append(self.width, words[:-1])
        _, pairs = np.unique(before * self.width + words, return_inverse=True)
        word_states, pair_states = words + 1, pairs + self.width + 1
        remembers = np.append(False, inside[:-1])
        word_before = np.where(remembers, np.append(0, word_states[:-1]), 0)
        pair_before = np.append(0, pair_states[:-1])

        # Weights of the arcs that end at each token, from the shortest memory to the longest.
        seen = np.where(remembers, np.append(0, n[0, :-1]), 0), np.where(remembers, np.append(0, n[1, :-1]), 0)
        single = totals.probability(n[0])
        double = (n[1] + PRIOR_WEIGHT * single) / (seen[0] + PRIOR_WEIGHT)
        triple = (n[2] + PRIOR_WEIGHT * double) / (seen[1] + PRIOR_WEIGHT)
        # Only what was seen is remembered. Where keys collide, an n-gram can be counted without its parts.
        known = n[0] > 0
        after_known = remembers & np.append(False, known[:-1])
        keeps_pair = after_known & known & (n[1] > 0)
        longest = [(n[2] > 0) & remembers & np.append(False, keeps_pair[:-1]), (n[1] > 0) & after_known]
        source = np.select(longest, [pair_before, word_before], 0)
        self.arcs = dict(zip((source * self.width + words).tolist(), range(len(words)), strict=True))
        self.weights = np.log10(np.select(longest, [triple, double], single)).tolist()
        self.targets = np.select([keeps_pair, known], [pair_states, word_states], 0).tolist()

        fail_weights = np.zeros(int(pair_states.max()) + 1)
        fail_weights[word_states] = np.log10(PRIOR_WEIGHT / (n[0] + PRIOR_WEIGHT))
        fail_weights[pair_states] = np.log10(PRIOR_WEIGHT / (n[1] + PRIOR_WEIGHT))
        fails = np.zeros(len(fail_weights), np.int64)
        fails[pair_states] = word_states
        self.fail_weights, self.fails = fail_weights.tolist(), fails.tolist()

    def walk(self, start: int, end: int) -> float:
        """Log10 probability of the text that fills the tokens from ``start`` to ``end``."""
        arcs, width, state, total = self.arcs, self.width, 0, 0.0
        for word in self.words[start:end]:
            while (arc := arcs.get(state * width + word)) is None:
                total += self.fail_weights[state]
                state = self.fails[state]
            total += self.weights[arc]
            state = self.targets[arc]
        return total


def walk_texts(words: np.ndarray, sizes: np.ndarray, n: np.ndarray, totals: Totals) -> Iterator[float]:
    """The log10 probability of each text of a chunk, taking texts of about ``WALKED_TOKENS`` together."""
    ends = np.cumsum(sizes)
    inside = np.ones(len(words), bool)
    inside[ends - 1] = False
    first = 0
    while first < len(sizes):
        start = int(ends[first] - sizes[first])
        last = max(first + 1, int(np.searchsorted(ends, start + WALKED_TOKENS, "right")))
        part = slice(start, int(ends[last - 1]))
        automaton = Automaton(words[part], inside[part], n[:, part], totals)
        for end, size in zip((ends[first:last] - start).tolist(), sizes[first:last].tolist(), strict=True):
            yield automaton.walk(end - size, end)
        first = last


def tasks_for(df: DataFrame, tokens: int) -> int:
    """Number of tasks to deal so many tokens to: that of the session, or more for a large corpus."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), tokens // TOKENS_PER_TASK)


def corpus_counts(chunks: DataFrame, tokens: int) -> DataFrame:
    """Per chunk and range of hashes, the training ``counts`` of the chunk's distinct n-grams in order of their keys.

    ``tokens``, ``distinct``, ``once`` and ``twice`` add up to the number of
    training tokens, and of words seen at all, once and twice.
    """
    ranges, bits = max(LEAST_RANGES, tokens // TOKENS_PER_RANGE), key_bits(tokens)
    bounds = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << bits) // ranges)

    def deal(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk, held_out, sizes, words, places in rows:
            keys = ngram_keys(unpacked(words, np.uint64)[unpacked(places, np.uint32)], bits)
            trained = np.repeat(~np.array(held_out), unpacked(sizes, np.int64))
            order, starts, distinct = equal_runs(keys.ravel())
            times = np.add.reduceat((trained & (keys > 0)).ravel()[order], starts, dtype=np.uint32)
            cuts = [0, *np.searchsorted(distinct, bounds).tolist(), len(distinct)]
            for number, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                if a < b:
                    yield number, chunk, packed(np.diff(distinct[a:b], prepend=np.uint64(0))), packed(times[a:b])

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        for number, members in groupby(rows, itemgetter(0)):
            chunks, keys, times = [], [], []
            for _, chunk, steps, seen in members:
                chunks.append(chunk)
                keys.append(np.cumsum(unpacked(steps, np.uint64), dtype=np.uint64))
                times.append(unpacked(seen, np.uint32))
            order, starts, distinct = equal_runs(np.concatenate(keys))
            n = np.add.reduceat(np.concatenate(times)[order], starts, dtype=np.int64)
            counts = np.empty(len(order), np.int64)
            counts[order] = np.repeat(n, np.diff(starts, append=len(order)))
            words = n[distinct & np.uint64(3) == 1]
            totals = [int(x) for x in (words.sum(), (words > 0).sum(), (words == 1).sum(), (words == 2).sum())]
            for chunk, part in zip(chunks, np.split(counts, np.cumsum([len(k) for k in keys])[:-1]), strict=True):
                yield chunk, number, packed(part), *totals
                totals = [0] * 4

    dealt = map_rows(
        chunks.select("chunk", "held_out", "sizes", "words", "places"), deal, "range int, chunk long, steps binary, times binary"
    )
    return stored(
        map_rows(
            dealt.repartition(tasks_for(dealt, tokens), "range").sortWithinPartitions("range"),
            count,
            "chunk long, range int, counts binary, tokens long, distinct long, once long, twice long",
        )
    )


def score_held_out(docs: DataFrame) -> DataFrame:
    """Scores of all documents, from a model of those that are not held out.

    Per row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (single words only) and ``score``, both sums of log10 probabilities.
    """
    chunks = chunked(docs)
    all_tokens = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    counted, bits = corpus_counts(chunks, all_tokens), key_bits(all_tokens)
    sums = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct", "once", "twice")]).first()
    tokens, distinct, once, twice = sums
    totals = Totals(tokens, distinct, min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5)

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, itemgetter(0)):
            _, _, _, ids, held_out, sizes, words, places = next(members)
            counts = np.concatenate([unpacked(row[2], np.int64) for row in members])
            places, sizes = unpacked(places, np.uint32).astype(np.int64), unpacked(sizes, np.int64)
            n = _spread(ngram_keys(unpacked(words, np.uint64)[places], bits), counts)
            starts = np.cumsum(sizes) - sizes
            known, base = (np.add.reduceat(x, starts).tolist() for x in ((n[0] > 0).astype(int), totals.base_log(n[0])))
            walked = walk_texts(places, sizes, n, totals)
            yield from zip(ids, held_out, sizes.tolist(), known, [tokens] * len(ids), base, walked, strict=True)

    texts = ("ids", "held_out", "sizes", "words", "places")
    parts = chunks.select("chunk", F.lit(-1).alias("range"), F.lit(None).cast("binary").alias("counts"), *texts).unionByName(
        counted.select("chunk", "range", "counts"), allowMissingColumns=True
    )
    return map_rows(
        parts.repartition(tasks_for(parts, all_tokens), "chunk").sortWithinPartitions("chunk", "range"),
        score,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )


def _spread(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of every key, from ``counts`` of the distinct ones in order."""
    order, starts, _ = equal_runs(keys.ravel())
    n = np.empty(keys.size, np.int64)
    n[order] = np.repeat(counts, np.diff(starts, append=keys.size))
    return n.reshape(keys.shape)
