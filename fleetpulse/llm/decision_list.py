"""Quality rules learned as a decision list over text statistics.

Sequential covering: grow a conjunction of threshold conditions that picks out
poor documents, cut it back on documents it was not grown on, keep it if it is
precise enough there, set aside what it covers, and start again. The result is
an ordered list of readable rules that becomes one conditional Spark expression.

Null and empty texts have no words and fail the base rules. Without labelled
rows the list is empty and only the base rules reject.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.labels import labelled_sample
from fleetpulse.llm.rows import map_rows, words

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
# Base rules: too few words, or too many in passages that the text repeats.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# Labelled documents whose statistics the rules are learned from, at most.
SAMPLE_ROWS = 20_000
MAX_CONDITIONS = 4
MAX_RULES = 12
LEAST_PRECISION = 0.95
LEAST_COVERED = 5
CUTS = 64

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_distinct", "n_doubled"
)


def text_counts(text: str | None) -> tuple[int, ...]:
    """The numbers named in ``COUNTS``, over the whole text."""
    tokens = words(text)
    n = len(tokens)
    if not n:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "surrogatepass")
    lines = [line for line in data.split(b"\n") if line.strip()]
    hashed = np.fromiter(map(hash, tokens), np.int64, n)
    repeated = 0
    if n > WINDOW:
        windows = hashed[: n - WINDOW + 1].copy()
        for shift in range(1, WINDOW):
            windows = windows * 1_000_003 ^ hashed[shift : n - WINDOW + 1 + shift]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            covered = np.zeros(n + 1, np.int64)
            starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + WINDOW, -1)
            repeated = int((np.cumsum(covered)[:n] > 0).sum())
    return (
        n,
        len(text) - (len(data) - len(data.translate(None, BLANKS))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(data) - len(data.translate(None, CAPITALS)),
        len(set(tokens)),
        int((hashed[1:] == hashed[:-1]).sum()),
    )


def text_statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` and the counts of ``COUNTS`` for every row."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, *kept in rows:
            yield *kept, *text_counts(text)

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return map_rows(docs.select("text", *keep), run, ", ".join([*kinds, *[f"{c} long" for c in COUNTS]]))


def ratios() -> dict[str, Column]:
    """The statistics that rules set thresholds on; none depends on the length of a text by itself."""

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols_per_character": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "characters_per_word": share("word_chars", "n_words"),
        "capitals_per_character": share("n_capitals", "word_chars"),
        "distinct_words": share("n_distinct", "n_words"),
        "doubled_words": share("n_doubled", "n_words"),
        "words_per_line": share("n_words", "n_lines"),
    }


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


class Condition(NamedTuple):
    """A ratio at or above, or at or below, a cut."""

    ratio: str
    above: bool
    cut: float


Rule = tuple[Condition, ...]


def _covered(rule: Sequence[Condition], data: dict[str, np.ndarray], n: int) -> np.ndarray:
    held = np.ones(n, bool)
    for c in rule:
        held &= data[c.ratio] >= c.cut if c.above else data[c.ratio] <= c.cut
    return held


def _grow(data: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until no good document is covered."""
    rule: list[Condition] = []
    held = np.ones(len(poor), bool)
    while len(rule) < MAX_CONDITIONS and held.any() and not poor[held].all():
        p, n = poor[held].sum(), held.sum()
        best = (1e-9, None)
        for name, values in data.items():
            inside, hit = values[held], poor[held]
            for cut in np.unique(np.quantile(inside, np.linspace(0, 1, CUTS), method="nearest")):
                for above in (True, False):
                    kept = inside >= cut if above else inside <= cut
                    good_p = (kept & hit).sum()
                    if good_p:
                        gain = good_p * (np.log2(good_p / kept.sum()) - np.log2(p / n))
                        best = max(best, (gain, Condition(name, above, float(cut))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        held = _covered(rule, data, len(poor))
    return tuple(rule)


def learn_rules(data: dict[str, np.ndarray], poor: np.ndarray) -> list[Rule]:
    """Ordered rules that pick out poor documents; every third document only judges and prunes rules."""
    rules: list[Rule] = []
    judge = np.arange(len(poor)) % 3 == 0
    left = np.ones(len(poor), bool)
    while len(rules) < MAX_RULES:
        grown, pruned = left & ~judge, left & judge
        if not poor[grown].any():
            break
        rule = _grow({k: v[grown] for k, v in data.items()}, poor[grown])

        def worth(part: Rule, at=pruned) -> tuple[float, int]:
            held = _covered(part, data, len(poor)) & at
            return (poor[held].sum() + 1) / (held.sum() + 2), -len(part)

        best = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        held = _covered(best, data, len(poor)) & left
        if not best or held.sum() < LEAST_COVERED or poor[held].mean() < LEAST_PRECISION:
            break
        rules.append(best)
        left &= ~held
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from the statistics of at most ``rows`` labelled documents that pass the base rules."""
    sample = text_statistics(labelled_sample(docs, labels, "quality", rows), ("doc_id", "label"))
    table = sample.where(~base_failed()).select("doc_id", "label", *[c.alias(k) for k, c in ratios().items()]).toPandas()
    table = table.sort_values(["doc_id", "label"])
    return learn_rules({k: table[k].to_numpy(float) for k in ratios()}, table["label"].to_numpy() == 0)


def passes(rules: Sequence[Rule]) -> Column:
    """The decision list as one conditional expression: false at the first rule that fits, else true."""
    columns, verdict = ratios(), F.lit(True)
    for rule in reversed(rules):
        fits = F.lit(True)
        for c in rule:
            fits = fits & (columns[c.ratio] >= c.cut if c.above else columns[c.ratio] <= c.cut)
        verdict = F.when(fits, F.lit(False)).otherwise(verdict)
    return verdict


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its counts, ``base_failed`` and ``kept``."""
    rules = fit_rules(docs, labels)
    judged = text_statistics(docs).withColumn("base_failed", base_failed())
    return judged.select(
        "doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & passes(rules)).alias("kept")
    )


def passing(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the decision list, with the columns of ``docs``."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    numbered = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    judged = text_statistics(numbered, names).where(~base_failed() & passes(rules))
    return judged.select(*names).toDF(*docs.columns)
