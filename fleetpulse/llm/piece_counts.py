"""Token counts under a unigram vocabulary, without making the tokens.

A text is segmented into vocabulary pieces with the highest total score. For a
count only, dynamic programming carries two numbers to every position: the best
score so far and how many pieces it took. An Aho-Corasick automaton lists the
pieces that end at each position.

Ties follow the tokenizer: of equally good ways to reach a position, the one
whose last piece starts first wins. A character that is no piece by itself may
be passed at a score 10 below the lowest, and counts one token per UTF-8 byte.
Spaces become the mark that begins a word, and a text gets one more in front.

Null and empty texts have no tokens. Repeated rows are counted each for itself.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from fleetpulse.llm.rows import map_rows

PIECE_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Words whose counts a task remembers, and the longest one it remembers.
REMEMBERED = 500_000
REMEMBERED_CHARS = 40


def read_pieces(folder: str | None = None, name: str = PIECE_FILE) -> dict[str, float]:
    """Pieces and scores of a sentencepiece file; ``folder`` defaults to the variable TOKENIZER_DIR.

    The file orders pieces by how early they were merged, not by probability.
    Scores follow Zipf's law by that order, in steps of 1/1024, so that sums are
    exact in any order of adding and ties are real ties.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): -round(math.log(place + 2) * 1024) / 1024 for place, i in enumerate(plain)}


class PieceCounter:
    """Counts pieces of texts; remembers the counts of words."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        if pieces:
            self.automaton.make_automaton()
        self.pieces = pieces
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        # No piece goes on into another word, so words can be segmented one by one.
        self.by_word = not any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in pieces)
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        marked = WORD_MARK + text.replace(" ", WORD_MARK)
        if not self.by_word:
            return self._segment(marked)
        if WORD_MARK * 2 in marked or marked[-1] == WORD_MARK:
            parts = re.findall(f"{WORD_MARK}+[^{WORD_MARK}]*", marked)
        else:
            parts = marked.split(WORD_MARK)[1:]
            counts = list(map(self.known.get, parts))
            if None not in counts:
                return sum(counts)
            return sum(self._word(part) if n is None else n for n, part in zip(counts, parts, strict=True))
        return sum(self._word(part[1:]) for part in parts)

    def _word(self, part: str) -> int:
        """Pieces of a word given without its first mark."""
        n = self.known.get(part)
        if n is None:
            n = self._segment(WORD_MARK + part)
            if len(part) <= REMEMBERED_CHARS and len(self.known) < REMEMBERED:
                self.known[part] = n
        return n

    def _segment(self, text: str) -> int:
        best, counts = [0.0], [0]
        matches = self.automaton.iter(text) if self.pieces else iter(())
        end, found = next(matches, (-1, None))
        for at, character in enumerate(text):
            top, n, single = None, 0, False
            while end == at:
                length, score = found
                start = at + 1 - length
                single = single or length == 1
                if top is None or best[start] + score > top:
                    top, n = best[start] + score, counts[start] + 1
                end, found = next(matches, (-1, None))
            if not single and (top is None or best[at] + self.unknown > top):
                top, n = best[at] + self.unknown, counts[at] + len(character.encode("utf-8", "surrogatepass"))
            best.append(top)
            counts.append(n)
        return counts[-1]


_COUNTERS: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast((hash(frozenset(pieces.items())), pieces))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        key, vocabulary = shared.value
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = PieceCounter(vocabulary)
        for doc_id, text in rows:
            yield doc_id, _COUNTERS[key].count(text)

    return map_rows(docs.select("doc_id", "text"), run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")
