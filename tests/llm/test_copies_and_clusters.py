"""Fill-in-the-middle, exact copies and clustering, against plain versions, on inputs made up for the test."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import centroid_clusters, exact_copies, fill_middle

TEXTS = [
    None, "", "one line", "a\nb\nc\n", "a\n\n\nb", "\n", "naïve\n日本語\n😀 last", "has <P> inside\nx", "line\n" * 5000 + "end",
    "é" * 9000 + "\n" + "x" * 5000, "a\nb\nc\n", "tail\n\n",
]


@pytest.fixture()
def docs(spark):
    """Odd texts, in a table with columns that share names with results."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no id\nat all", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int")


def plain_rewrite(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rewritten_texts_equal_a_plain_version_and_are_restored(docs):
    rewritten = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restored(F.col("output"), F.col("form")))
    texts = {**dict(enumerate(TEXTS)), None: "no id\nat all"}
    found = rewritten.collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_rewrite(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")


def test_every_cut_is_found_through_blocks_of_any_size():
    text = "ab\n\nnaïve 日本\nlonger line here\n\n\nend"
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    for size in (1, 2, 3, 7, 4096):
        index = fill_middle.LineIndex(text.encode(), size)
        assert index.lines == len(units)
        for n in range(len(units) + 1):
            before = "".join(units[:n])
            assert index.cut_after(n) == (len(before.encode()), len(before))


def test_share_of_rewritten_texts_is_a_parameter(docs):
    assert {r.form for r in fill_middle.fill_in_middle(docs, rewritten_percent=0).collect()} == {"plain"}
    assert "psm" not in {r.form for r in fill_middle.fill_in_middle(docs, suffix_first_percent=100).collect()}


def test_copies_equal_a_plain_grouping(spark):
    texts = ["same", "same", "other", None, "", "Same", "same ", "long " * 20_000, "long " * 20_000, *["hot"] * 40]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "same", 1), (None, "lost", 1), (None, "lost", 1), (1, "same", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for place, doc_id in enumerate(ids):
            first = doc_id == keep and doc_id not in ids[:place]
            expected.append((doc_id, keep, len(ids), first, hashlib.sha256(text.encode()).hexdigest()))
    # Lengths as hashes put different texts into one chain; small buckets make the directory double.
    for key, entries in ((F.xxhash64, 1_000_000), (F.xxhash64, 1), (lambda t: F.length(t).cast("long"), 2)):
        found = [tuple(r) for r in exact_copies.exact_copies(docs, key, entries).collect()]
        assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_overfull_buckets_split_and_others_stay(spark):
    keys = [0, 1, 2, 3, 1 << 62, -(1 << 63)]  # as bits: four begin with 00, one with 01, one with 10
    table = spark.createDataFrame([(k,) for k in keys], "key long")
    buckets = exact_copies.directory(table, 4)
    assert {bits: sorted(r.slot for r in slots.collect()) for bits, slots in buckets.items()} == {1: [1], 2: [0, 1]}
    placed = {r.key: r.bucket for r in exact_copies.with_buckets(table, buckets).collect()}
    assert placed == {0: "00", 1: "00", 2: "00", 3: "00", 1 << 62: "01", -(1 << 63): "1"}


def test_copies_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.exact_copies(empty).count() == 0
    assert fill_middle.rewrite_digests(empty).count() == 0


def plain_clusters(vectors, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:k]]
    for step in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in kept]
        nearest = [d.index(min(d)) for d in distances]
        if step == rounds:
            return {i: (n, d[n], hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for (i, _), n, d in zip(kept, nearest, distances, strict=True)}
        for c in range(k):
            members = [v for (_, v), n in zip(kept, nearest, strict=True) if n == c]
            if members:
                centroids[c] = [sum(x) // len(members) for x in zip(*members, strict=True)]


def test_clusters_equal_plain_k_means(spark):
    rng = random.Random(3)
    # Coarse values give many equal distances.
    vectors = [(i, [rng.choice((-0.5, -0.25, 0.0, 0.25, 1.0)) for _ in range(8)]) for i in range(400)]
    vectors += [(i + 400, v) for i, v in vectors[:30]]
    vectors += [(900, None), (901, []), (902, [0.1] * 7), (903, [None] + [0.1] * 7), (904, [float("nan")] * 8), (905, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<float>, cluster string")
    expected = plain_clusters(vectors, 12, 3)
    found = centroid_clusters.centroid_clusters(table.repartition(3), k=12, dimensions=8).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d, _ in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d, _ in expected.values() if c == r.cluster)


def test_search_finds_the_two_nearest_with_bounds_from_moved_centroids():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 20, (500, 4))
    before = rng.integers(-20, 20, (9, 4))
    start = centroid_clusters.Bounds(np.zeros(500, int), np.ones(500, int), np.full(500, np.inf), np.zeros(500))
    bounds = centroid_clusters.search(vectors, start, centroid_clusters.Centroids(before))
    for shift in (0, 1, 3):
        after = before + rng.integers(-shift, shift + 1, before.shape)
        bounds = centroid_clusters.search(vectors, centroid_clusters.moved(bounds, before, after), centroid_clusters.Centroids(after))
        squared = ((vectors[:, None] - after[None]) ** 2).sum(axis=2)
        assert (bounds.nearest == squared.argmin(axis=1)).all()
        before = after


def test_few_or_no_vectors_give_few_or_no_clusters(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroid_clusters.centroid_clusters(spark.createDataFrame([], schema)).count() == 0
    two = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64)], schema)
    assert [(r.cluster, r.distance) for r in centroid_clusters.centroid_clusters(two).collect()] == [(0, 0), (0, 0)]
    one = spark.createDataFrame([(None, [0.5] * 64)], schema)
    assert [r.distance for r in centroid_clusters.centroid_clusters(one).collect()] == [0]
