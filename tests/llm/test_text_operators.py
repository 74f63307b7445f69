"""Operators that read texts one by one, on texts made up for the test: odd, empty, repeated and long ones."""

import hashlib
import math
import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from fleetpulse.llm import byte_bpe, decision_list, license_scan, phrase_fingerprint, piece_counts, quality_classifier

SCHEMA = "doc_id long, text string, lang string, source string, score double, size string"
TEXTS = [
    None, "", " ", "a  b \n\n c ", "it's 12,345 naïve cafés…  \t x", "日本語のテキスト 😀😀", "x" * 3000, "ab" * 5000, "one two three four five " * 40,
    "one two three four five " * 40, "\x1c\x85​  z", "▁▁ mark ▁",
]


@pytest.fixture()
def docs(spark):
    """Odd texts, in a table with columns that share names with results."""
    return spark.createDataFrame([(i, t, None, None, None, "s") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_ids_equal_the_library_and_decode_to_the_text(docs, empty):
    ranks = byte_bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.token_digests(docs, ranks).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.token_digests(empty, ranks).count() == 0


def test_words_merged_together_get_the_ids_of_the_library():
    ranks = byte_bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Made up: few different parts, so that pairs repeat and overlap inside words and spaces meet.
    draw = random.Random(1)
    parts = ["a", "b", "aa", " ", "  ", "\n", "'s", "é", "日", "1", "23", "...", "the", "ing", "\t", "😀", "==", "A", "\x85"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 300))) for _ in range(2000)]
    coder = byte_bpe.ByteBpe(ranks)
    for some in (texts[:1000], [], texts[500:]):
        found = coder.encode(some)
        assert [ids.tolist() for ids in found] == [library.encode_ordinary(text) for text in some]
        assert [coder.decode(ids).decode() for ids in found] == some


def test_words_in_use_stay_known_when_rare_ones_are_forgotten(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_IDS", 2000)
    ranks = byte_bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe.ByteBpe(ranks)
    for i in range(20):
        # Made up: two words that all texts share, and numbers that come once.
        texts = [f"the common words {i * 100 + j}x" for j in range(100)]
        assert [ids.tolist() for ids in coder.encode(texts)] == [library.encode_ordinary(text) for text in texts]
        if len(coder.known.values) > byte_bpe.REMEMBERED_IDS:
            coder.encode([])
            assert {"common", "words"} <= set(coder.numbers)
            assert len(coder.known.values) <= byte_bpe.REMEMBERED_IDS / 2
            break
    else:
        pytest.fail("nothing was forgotten")
    assert coder.encode(["the common words"])[0].tolist() == library.encode_ordinary("the common words")


def test_memory_for_encoding_does_not_grow_with_the_number_of_texts():
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks())
    text = "internationalisation " * 1000
    tracemalloc.start()
    try:
        for held in byte_bpe._together((text,) for _ in range(800)):
            coder.encode(text for text, in held)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20e6


def test_piece_counts_equal_the_library(docs, empty):
    pieces = piece_counts.read_pieces()
    entries = [("<unk>", -1.0), *[(f"<0x{i:02X}>", -1.0) for i in range(256)], *pieces.items()]
    library = Tokenizer(models.Unigram(entries, 0, True))
    mark = piece_counts.WORD_MARK
    found = {r.doc_id: r.n_tokens for r in piece_counts.count_tokens(docs, pieces).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i] == (len(library.encode(mark + text.replace(" ", mark)).ids) if text else 0)
    assert piece_counts.count_tokens(empty, pieces).count() == 0


def test_fingerprints_tell_an_edit_from_the_next_document(docs, empty):
    found = phrase_fingerprint.compare_with_successors(docs).orderBy("doc_id").collect()
    texts = [t or "" for t in TEXTS]
    for i, (row, text) in enumerate(zip(found, texts, strict=True)):
        following, quarter = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        own, other = phrase_fingerprint.fingerprint(text), phrase_fingerprint.fingerprint(following)
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (own, phrase_fingerprint.fingerprint(edited))
        assert row.near_next == phrase_fingerprint.likeness(own, other)
    assert found[8].near_next == 1.0
    assert phrase_fingerprint.compare_with_successors(empty).count() == 0


def test_fingerprints_of_documents_with_large_ids(spark):
    ids = [(1 << 60) + 1_000_003 * i for i in range(-20, 40)] + [(1 << 63) - 1, 1 - (1 << 63)]
    rows = spark.createDataFrame([(i, f"text {i} " * 9) for i in ids], "doc_id long, text string")
    found = {r.doc_id: r for r in phrase_fingerprint.compare_with_successors(rows).collect()}
    assert sorted(found) == sorted(ids)
    prints = [found[i].fingerprint for i in sorted(ids)]
    for i, own, after in zip(sorted(ids), prints, [*prints[1:], prints[0]], strict=True):
        assert found[i].near_next == phrase_fingerprint.likeness(own, after)


def test_notices_are_found_in_any_case_and_with_a_word_missing(spark, empty):
    apache = license_scan.NOTICES["Apache-2.0"]
    texts = [
        f"some words.\n{apache}\nmore of the words", f"{apache}\n{apache}", apache.upper().replace("THE ", ""),
        "the license of the version is under review", None, "",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(rows).collect()}
    assert found == {(i, "Apache-2.0") for i in range(3)}
    assert license_scan.scan_licenses(empty).count() == 0


def plain_counts(text):
    """Word counts straight from their definitions."""
    blanks = " \t\n\v\f\r"
    words = "".join(" " if c in blanks else c for c in text or "").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = (text or "").split("\n")
    copies = sum(1 for i, line in enumerate(lines) if line.strip(blanks) and line in lines[:i])
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), copies, len(inside)


@pytest.mark.parametrize("text", [*TEXTS, "a b c d e\na b c d e\n\n \na b c d e", "a a a a a a", "<b>&amp;|#*$%</b> é"])
def test_text_counts_follow_their_definitions(text):
    found = decision_list.text_counts(text)[:5]
    assert found == plain_counts(text) or not found[0] and not plain_counts(text)[0]


def test_rules_and_classifier_work_without_labels_or_documents(docs, empty, spark):
    labels = spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r for r in decision_list.judge_documents(docs, labels).collect()}
    assert len(judged) == len(TEXTS) and judged[0].base_failed and not judged[0].kept
    assert not judged[8].kept  # its passages repeat
    scored = quality_classifier.quality_scores(docs, labels).collect()
    assert {r.score for r in scored} == {0.5} and len(scored) == len(TEXTS)
    assert decision_list.judge_documents(empty, labels).count() == 0
    assert quality_classifier.quality_scores(empty, labels).count() == 0


def test_held_out_documents_are_classified_and_clean_ones_kept(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.quality_scores(docs, labels).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.93
    judged = decision_list.judge_documents(docs, labels).join(labels, "doc_id").where("NOT base_failed")
    assert judged.where("quality = 1").agg(F.avg(F.col("kept").cast("int"))).first()[0] >= 0.97
    assert judged.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0] <= 0.2


def test_related_licenses_are_told_apart():
    notices = {name: license_scan.plain_words(text) for name, text in license_scan.NOTICES.items()}

    def found(text):
        return {name for name, _, _ in license_scan.notices_in(text, notices)}

    assert found("Licensed under CC BY 4.0.") == {"CC-BY-4.0"}
    assert found("This work is licensed under the GNU General Public License, version 2.") == {"GPL-2.0"}
    for name, text in license_scan.NOTICES.items():
        assert name in found(f"Some words before. {text} And some after."), name
    assert found(license_scan.NOTICES["GPL-3.0-header"]) == {"GPL-3.0-header"}


SHORT_NOTICES = {
    "// SPDX-License-Identifier: MIT\nint main()": {"MIT"},
    "# SPDX-License-Identifier: GPL-2.0-or-later": {"GPL-2.0-or-later"},
    "SPDX-License-Identifier: GPL-2.0": {"GPL-2.0"},
    "The MIT License (MIT)": {"MIT"},
    "license: GPL-2.0-or-later": {"GPL-2.0-or-later"},
    "Distributed under the Boost Software License, Version 1.0.": {"BSL-1.0"},
    "under a Creative Commons Attribution 4.0 International License": {"CC-BY-4.0"},
    "under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
    "Our MIT colleagues license nothing; attribution matters, 4.0 or not": set(),
}


def test_tags_and_names_of_licenses(spark):
    rows = spark.createDataFrame(list(enumerate(SHORT_NOTICES)), "doc_id long, text string")
    found = {(r.doc_id, r.license_id) for r in license_scan.scan_licenses(rows).collect()}
    assert found == {(i, name) for i, names in enumerate(SHORT_NOTICES.values()) for name in names}


def plain_phrases(data):
    """Phrases of a text by a plain Lempel-Ziv parse: each is the shortest one not seen before."""
    seen, phrase = set(), b""
    for byte in data:
        phrase += bytes([byte])
        if phrase not in seen:
            seen.add(phrase)
            phrase = b""
    return seen | ({phrase} if phrase else set())


def test_phrases_and_their_hashes_equal_a_plain_parse():
    dice = random.Random(2)
    for size in (0, 1, 2, 50, 3000):
        data = bytes(dice.choices(b"abc", k=size))
        parse = phrase_fingerprint.PhraseParse()
        parse.extend(data, 0)
        ends = np.array(parse.ends)
        pieces = [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        assert set(pieces) | {data[ends[-1] :]} - {b""} == plain_phrases(data)
        hashes = phrase_fingerprint.phrase_hashes(data, ends)
        assert len(set(hashes.tolist())) == len(pieces)
        for slice_bytes in (1, 7, 100):
            assert np.array_equal(phrase_fingerprint.phrase_hashes(data, ends, slice_bytes), hashes)


def test_alignment_of_distinct_words_is_the_longest_common_order():
    dice = random.Random(4)
    for _ in range(300):
        left, right = (dice.sample(range(14), dice.randint(0, 12)) for _ in range(2))
        longest = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        words = [[b"%d" % x for x in side] for side in (left, right)]
        assert license_scan.aligned_words(*words) == longest[-1][-1]


def test_updates_equal_plain_follow_the_regularised_leader():
    dice = random.Random(6)
    model = quality_classifier.FtrlRegression()
    z, n = {}, {}
    bias = quality_classifier.BUCKETS

    def weight(i):
        at = z.get(i, 0.0)
        if abs(at) <= model.l1:
            return 0.0
        return -(at - math.copysign(model.l1, at)) / ((model.beta + math.sqrt(n[i])) / model.alpha + model.l2)

    for _ in range(100):
        row = {i: dice.random() for i in dice.sample(range(12), 4)}
        label = int(3 in row)
        model.update(np.array(list(row)), np.array(list(row.values())), label)
        row[bias] = 1.0
        weights = {i: weight(i) for i in row}
        error = 1 / (1 + math.exp(-sum(weights[i] * x for i, x in row.items()))) - label
        for i, x in row.items():
            before, gradient = n.get(i, 0.0), error * x
            n[i] = before + gradient**2
            z[i] = z.get(i, 0.0) + gradient - (math.sqrt(n[i]) - math.sqrt(before)) / model.alpha * weights[i]
    assert np.allclose([model.weights()[i] for i in (*range(12), bias)], [weight(i) if i in z else 0.0 for i in (*range(12), bias)])


def test_each_condition_of_a_rule_has_the_highest_gain():
    draw = np.random.default_rng(5)
    data = {"a": draw.random(40).round(2), "b": draw.random(40).round(2)}
    names = list(data)
    poor = (data["a"] > 0.5) & (data["b"] < 0.6)
    rows = list(zip(data["a"].tolist(), data["b"].tolist(), poor.tolist(), strict=True))

    def fits(row, ratio, above, cut):
        value = row[names.index(ratio)]
        return value >= cut if above else value <= cut

    def gain(*condition):
        kept = [r for r in rows if fits(r, *condition)]
        hits = sum(r[-1] for r in kept)
        return hits * (math.log2(hits / len(kept)) - math.log2(sum(r[-1] for r in rows) / len(rows))) if hits else 0.0

    rule = decision_list._grow(data, poor)
    assert len(rule) >= 2
    for condition in rule:
        best = max(gain(name, above, row[i]) for i, name in enumerate(names) for above in (True, False) for row in rows)
        assert gain(*condition) == pytest.approx(best)
        rows = [r for r in rows if fits(r, *condition)]
    assert rows and all(r[-1] for r in rows)


def test_planted_rules_are_found_and_hold_on_other_rows():
    def table(seed):
        draw = np.random.default_rng(seed)
        data = {name: draw.random(3000) for name in "abc"}
        return data, (data["a"] > 0.8) & (data["b"] < 0.4) | (data["c"] > 0.9)

    rules = decision_list.learn_rules(*table(1))
    data, poor = table(2)
    found = np.any([decision_list._covered(rule, data, len(poor)) for rule in rules], axis=0)
    assert found[poor].mean() >= 0.9 and found[~poor].mean() <= 0.01
