"""Fill-in-the-middle rewriting of texts, cut between lines.

A text is cut into prefix, middle and suffix, and written so that a model that
reads from left to right sees the middle last:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle,
* ``plain``: the text as it is.

Where to cut, and which form to write, comes from a seeded hash of the document
id, so reruns agree. Lines (with their line feed) are never cut.

To find a line's end, the text is laid out in blocks of fixed size. A Fenwick
tree over the blocks holds how many lines end in them and how many characters
begin in them. A descent by halved steps leads to the block that holds the
wanted line's end, and only that block is searched. So the second cut costs
next to nothing, also in very long texts.

Null text is empty text. An empty text, and one that contains a marker, stays
plain. A null id is hashed as the word ``null``. Repeated rows are cut alike. An
empty table gives an empty result, and other columns of the table are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.rows import map_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SEED = 7
# Of 100 documents, how many are rewritten, and how many of these with the suffix first.
REWRITTEN_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
BLOCK_BYTES = 4096


class LineIndex:
    """Where the lines of a UTF-8 text end, and how many characters lie before a place in it."""

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES):
        self.text = np.frombuffer(text, np.uint8)
        self.block_bytes = block_bytes
        starts = np.arange(0, len(text), block_bytes)
        ends = self.text == ord("\n")
        # Bytes 10xxxxxx continue a character.
        begins = self.text & 0xC0 != 0x80
        self.lines = int(np.count_nonzero(ends)) + bool(text and not text.endswith(b"\n"))
        # Row i of the tree covers the i & -i blocks that end with block i, counted from 1.
        self.tree = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            self.tree[1:, 0] = np.add.reduceat(ends, starts, dtype=np.int64)
            self.tree[1:, 1] = np.add.reduceat(begins, starts, dtype=np.int64)
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] += self.tree[i]

    def cut_after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the text's first ``lines`` lines."""
        if lines <= 0:
            return 0, 0
        block, ended, characters = 0, 0, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            ahead = block + step
            if ahead < len(self.tree) and ended + self.tree[ahead, 0] < lines:
                block = ahead
                ended += int(self.tree[ahead, 0])
                characters += int(self.tree[ahead, 1])
        start = block * self.block_bytes
        here = self.text[start : start + self.block_bytes]
        ends = np.flatnonzero(here == ord("\n"))
        if lines - ended > len(ends):  # the last line, without a line feed
            return len(self.text), characters
        size = int(ends[lines - ended - 1]) + 1
        return start + size, characters + int(np.count_nonzero(here[:size] & 0xC0 != 0x80))


def draws(doc_id: object, seed: int = SEED) -> list[int]:
    """Four numbers below 2**32 from the seeded hash of a document id."""
    name = "null" if doc_id is None else doc_id
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rewrite(
    doc_id: object, text: str | None, seed: int, rewritten_percent: int, suffix_first_percent: int
) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, characters of prefix and middle (None if plain), and the rewritten text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    index = LineIndex(data)
    first, second, form, order = draws(doc_id, seed)
    if not text or form % 100 >= rewritten_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.lines, PLAIN, None, None, text
    low, high = sorted((first % (index.lines + 1), second % (index.lines + 1)))
    (_, a), (_, b) = index.cut_after(low), index.cut_after(high)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        return index.lines, SPM, a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return index.lines, PSM, a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame,
    seed: int = SEED,
    rewritten_percent: int = REWRITTEN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Per document: ``doc_id``, its lines ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, *rewrite(doc_id, text, seed, rewritten_percent, suffix_first_percent)

    return map_rows(
        docs.select("doc_id", "text"),
        run,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def restored(output: Column, form: Column) -> Column:
    """The text that was rewritten to ``output``. Markers stand only where rewriting put them."""
    parts = F.split(output, "<[PSM]>", -1)
    in_order = F.when(form == PSM, F.concat(parts[1], parts[3], parts[2])).when(
        form == SPM, F.concat(parts[2], parts[3], parts[1])
    )
    return F.when(form == PLAIN, output).otherwise(in_order)


def rewrite_digests(docs: DataFrame) -> DataFrame:
    """:func:`fill_in_middle` with SHA-256 digests of the output and of the text restored from it."""
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
