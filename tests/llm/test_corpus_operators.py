"""Operators that compare or weigh documents, against plain versions, on texts made up for the test."""

import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetpulse.llm import backoff_lm, near_duplicates, source_mix, url_reputation
from fleetpulse.llm.labels import in_fold
from fleetpulse.llm.links import components


def near_copies():
    """Texts with few and many changed words, short ones, exact copies and empty ones."""
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(120)] for _ in range(4)]
    texts = []
    for words in base:
        for changes in (0, 0, 1, 1, 2, 3, 4, 6, 12):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return [*texts, "a b", "A B", "a b c", "", None, " \n", texts[0].upper()]


def plain_components(texts, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label, strict=True)]


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    texts = near_copies()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for block, percent in ((1500, 85), (3, 85), (1500, 80)):  # one task for a group, and many blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
        found = near_duplicates.near_duplicate_components(docs, percent).orderBy("doc_id").collect()
        assert [(r.n_shingles, r.component_id) for r in found] == plain_components(texts, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == sum(r.kept for r in found)


def test_one_row_of_repeats_stays_and_a_clean_text_with_a_repeated_id(spark):
    """Ids are repeated or missing by mistake."""
    text, other = (" ".join(f"{c}{i}" for i in range(50)) for c in "ab")
    rows = [(3, text, "x"), (3, other, "x"), (4, text, "y"), (None, text, "z"), (5, None, "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    left = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted((r.text or "")[:2] for r in left) == ["", "", "a0", "b0"]


def test_shared_boilerplate_forms_no_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    boilerplate = [f"same{i}" for i in range(30)]
    texts = [" ".join([*boilerplate, *(f"w{d % 290}x{i}" for i in range(60))]) for d in range(300)]  # ten copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = near_duplicates.signatures(docs, 80)
    groups = signed.select(F.col("doc_id").alias("node"), F.lit(0).cast("long").alias("component"))  # all joined by chance
    cut = near_duplicates.smaller_groups(docs, groups, signed, 80)
    assert cut.groupBy("component").count().agg({"count": "max"}).first()[0] == 2


def test_copies_that_are_four_fifths_alike_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    changed = [*words[:50], "new", *words[51:90], "other", *words[91:]]  # 90 of 110 shingles are common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in near_duplicates.without_near_duplicates(docs).collect()] == [1]
    assert near_duplicates.without_near_duplicates(docs, percent=85).count() == 2


def test_near_duplicates_of_nothing_and_of_rows_without_ids(spark):
    rows = [(None, "a b c"), (None, None), (3, "a b c"), (3, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert len(found) == 4 and all(r.kept for r in found)
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    links = spark.createDataFrame([*chain, *[(7, i) for i in range(10, 40)], (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert {found[i] for i in range(100, 401)} == {100} and {found[i] for i in range(10, 40)} == {7}


def plain_probability(grams, discount, before, word):
    """Probability of ``word`` after the words ``before`` it, from counts of all n-grams up to three words."""
    words = {g: n for g, n in grams.items() if len(g) == 1}
    n = words.get((word,), 0)
    p = (n - discount if n else discount * len(words)) / sum(words.values())
    for size in range(1, min(len(before), 2) + 1):
        state = tuple(before[-size:])
        p = (grams[(*state, word)] + 2 * p) / (grams[state] + 2)
    return p


def test_language_model_scores(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("The cat sat on a mat and ran off".split()) for _ in range(rng.randrange(30))) for _ in range(60)]
    texts += [None, "", "unseen Words only", "cat cat"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    trained = [i for i in [*range(len(texts)), 0] if zlib.crc32(str(i).encode()) % 10]
    counts = Counter(w for i in trained for w in tokens[i])
    total = sum(counts.values())
    grams = Counter(tuple(tokens[i][at : at + n]) for i in trained for n in (1, 2, 3) for at in range(len(tokens[i]) - n + 1))
    once, twice = (sum(n == times for n in counts.values()) for times in (1, 2))
    discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
    for before in ([], ["the"], ["cat", "sat"], ["mat", "unseen"], ["never", "cat"]):
        assert math.isclose(sum(plain_probability(grams, discount, before, w) for w in [*counts, None]), 1, rel_tol=1e-9)
    found = backoff_lm.score_held_out(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        words = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        score = sum(math.log10(plain_probability(grams, discount, words[:i], w)) for i, w in enumerate(words))
        assert math.isclose(row.score, score, rel_tol=1e-9, abs_tol=1e-9)
    monkeypatch.setattr(backoff_lm, "CHUNK_TOKENS", 40)  # many chunks
    again = backoff_lm.score_held_out(docs).collect()
    assert all(math.isclose(a.score, b.score, rel_tol=1e-9) for a, b in zip(sorted(found), sorted(again), strict=True))
    assert backoff_lm.score_held_out(docs.limit(0)).count() == 0


def test_language_model_knows_pairs_of_rare_words(spark):
    rows = [(i, "a b c d e f g h i j " * 100) for i in range(30)] + [(i, "northern lights") for i in range(100, 104)]
    new = next(i for i in range(200, 300) if zlib.crc32(str(i).encode()) % 10 == 0)  # held out
    docs = spark.createDataFrame([*rows, (new, "lights northern")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in backoff_lm.score_held_out(docs).collect()}
    assert score[100] > score[new] + 1


def plain_targets(sizes):
    """Share by weight; hold sources at three times their size; share again what is left."""
    names = sorted((s for s in sizes if s is not None), key=str) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    held, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in held]
        shares = {s: (left - sum(held.values())) * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if shares[s] > 3 * sizes[s] + 1e-9]
        if not above:
            return held | shares
        held |= {s: 3 * sizes[s] for s in above}


def test_source_targets_and_copies(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(40), rng.choice(["a", "a", "a", "b", "é", "Z", None]), None) for i in range(3000)]
    rows += [(9000, "w w", "tiny", None), (9001, None, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = source_mix.mix_report(docs).collect()
    source = {r[0]: r[2] for r in rows}
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size
    want = plain_targets(sizes)
    for r in found:
        assert math.isclose(r.target, want[source[r.doc_id]], rel_tol=1e-9, abs_tol=1e-9)
        assert r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - want[s]) <= 0.1 * want[s] for s in sizes if sizes[s] > 1000)
    assert sorted(found) == sorted(source_mix.mix_report(docs).collect())
    mixed = source_mix.mixed(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert source_mix.mix_report(docs.limit(0)).count() == 0


def test_tied_sources_share_all_sizes_and_other_columns_stay(spark):
    for sizes in ({"a": 100, "b": 200}, {"a": 5, "b": 10, "c": 15, "d": 1000}, {"a": 7}, {"a": 0, "b": 0, "c": 9}):
        table = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in source_mix.source_targets(table).collect()}
        want = plain_targets(Counter(sizes))
        assert all(math.isclose(found[s], want.get(s, 0), rel_tol=1e-9, abs_tol=1e-9) for s in sizes)
        assert math.isclose(sum(found.values()), sum(sizes.values()))
    names = "doc_id long, text string, source string, size string, rate double, weight int, target string, copies long"
    docs = spark.createDataFrame([(i, "w " * (i % 7), "ab"[i % 2], f"s{i}", i / 2, i, None, -i) for i in range(200)], names)
    rows = {tuple(r) for r in docs.collect()}
    mixed = source_mix.mixed(docs).collect()
    assert mixed and {tuple(r) for r in mixed} <= rows


def test_url_rules_and_reputation(spark):
    urls = {
        "https://A.Example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12?x=/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#a": ("example.org", "/en/2", "org/", "allow"),
        "http://x.com/de/a": ("x.com", "/de/a", "com/de/", "block"),
        "http://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://xcom/fr/": ("xcom", "/fr/", None, "allow"),
        "no host": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://bad.test.net/1": ("bad.test.net", "/1", None, "block"),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = [("bad.test.net", 0)] * 60 + [(f"h{i}.fine.net", 1) for i in range(60)] * 5 + [("", 1), ("xcom", None)]
    outcomes += [(h, 1) for h in ("a.example.org", "example.org", "x.com", "com")]
    labelled = spark.createDataFrame(outcomes, "host string, good int")
    found = url_reputation.judge_urls(pages, labelled).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())
    odd = spark.createDataFrame([(1, None, None), (2, "http://a.b/", "")], "page_id long, url string, html string")
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, 1), (2, 0), (None, 1), (3, None)]):
        known = spark.createDataFrame(labels, "doc_id long, quality int")
        assert url_reputation.judge_urls(odd, url_reputation.page_outcomes(odd, docs, known)).count() == 2
        assert url_reputation.judge_urls(odd.limit(0), url_reputation.page_outcomes(odd.limit(0), docs, known)).count() == 0


def test_a_host_whose_pages_read_like_poor_documents_is_blocked(spark):
    # Made up: good texts are plain sentences, poor ones end words in marks.
    dice = random.Random(3)

    def text(good):
        return " ".join("".join(dice.choices("abcdeio", k=dice.randint(2, 7))) + ("" if good else "$$%") for _ in range(30))

    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    hosts = [f"h{i % 20}.net" for i in range(200)] + ["poor.net"] * 30
    pages = spark.createDataFrame(
        [(i, f"http://{h}/{i}", f"<html><b>{text(h != 'poor.net')}</b></html>") for i, h in enumerate(hosts)], "page_id long, url string, html string"
    )
    found = url_reputation.judge_urls(pages, url_reputation.page_outcomes(pages, docs, labels)).collect()
    assert {r.host for r in found if r.verdict == "block"} == {"poor.net"} and len(found) == 230


def test_posterior_rates_equal_a_plain_version(spark):
    counts = {"a.x.com": (9, 10), "b.x.com": (1, 4), "y.com": (5, 5), "z.org": (0, 3), "w.z.org": (2, 2)}
    rows = [(h, int(i < good)) for h, (good, n) in counts.items() for i in range(n)]
    found = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    good, total = (sum(c[i] for c in counts.values()) for i in (0, 1))
    mean = (good + 1) / (total + 2)
    chance = mean * (1 - mean)
    between = sum(n * (g / n - mean) ** 2 for g, n in counts.values())
    excess = (between - len(counts) * chance) / (total - len(counts))
    weight = max(1.0, min(100.0, chance / max(excess, 1e-6) - 1))

    def tally(ending):
        return [sum(c[i] for h, c in counts.items() if h == ending or h.endswith("." + ending)) for i in (0, 1)]

    for host, own in counts.items():
        domain, suffix = ".".join(host.split(".")[-2:]), host.split(".")[-1]
        rate = mean
        for level, below in ((tally(suffix), tally(domain)), (tally(domain), own), (own, (0, 0))):
            rate = (level[0] - below[0] + weight * rate) / (level[1] - below[1] + weight)
        assert abs(found[host].rate - rate) < 1e-9


def test_domains_and_suffixes_of_hosts(spark):
    want = {
        "foo.com": ("foo.com", "com"), "a.b.foo.com:80": ("foo.com", "com"), "news.foo.co.uk": ("foo.co.uk", "co.uk"), "com": ("com", "com"),
        "a.b.c.ck": ("b.c.ck", "c.ck"), "x.www.ck": ("www.ck", "ck"), "10.0.0.1": ("10.0.0.1", "10.0.0.1"), "": ("", ""), "a.unlisted": ("a.unlisted", "unlisted"),
    }
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r.host: (r.domain, r.suffix) for r in url_reputation.with_domains(hosts).collect()} == want


def test_few_outcomes_of_a_host_count_once(spark):
    # Hosts differ little, so three poor pages are not enough to tell a poor host.
    outcomes = [(f"h{i}.com", int(j > 0)) for i in range(100) for j in range(10)] + [("few.com", 0)] * 3
    found = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(outcomes, "host string, good int")).collect()}
    assert found["few.com"].rate > 0.85 and found["few.com"].n == 3


def test_pages_of_hosts_without_outcomes_stay(spark):
    pages = spark.createDataFrame([(1, "http://new.net/a"), (2, "http://x.com/de/a"), (3, "http://seen.net/")], "page_id long, url string")
    for outcomes in ([], [("seen.net", 1)]):
        found = url_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "host string, good int")).collect()
        assert {r.page_id: r.verdict for r in found} == {1: "allow", 2: "block", 3: "allow"}


def test_walk_takes_arcs_and_failure_arcs():
    """Two texts of the words 0 to 2 and the end 3; the second one holds a pair and triples that were never seen."""
    words = np.array([0, 1, 2, 3, 0, 2, 3])
    inside = np.array([True, True, True, False, True, True, False])
    n = np.array([[4, 4, 4, 4, 4, 4, 4], [0, 2, 1, 3, 0, 0, 3], [0, 0, 1, 1, 0, 0, 0]])
    totals = backoff_lm.Totals(16, 4, 0.5)
    automaton = backoff_lm.Automaton(words, inside, n, totals)
    single = (4 - 0.5) / 16
    after_word = [(m + 2 * single) / (4 + 2) for m in (2, 1, 3)]  # 1 after 0, 2 after 1, the end after 2
    first = single, after_word[0], (1 + 2 * after_word[1]) / (2 + 2), (1 + 2 * after_word[2]) / (1 + 2)
    assert math.isclose(automaton.walk(0, 4), sum(map(math.log10, first)))
    # From the state of word 0, word 2 is only found behind the failure arc; then the end follows word 2.
    second = single, 2 / (4 + 2) * single, after_word[2]
    assert math.isclose(automaton.walk(4, 7), sum(map(math.log10, second)))
    assert automaton.fails[automaton.targets[1]] == automaton.words[1] + 1  # a pair's state falls back to its last word


def test_walk_ends_whatever_the_counts_are():
    """Colliding keys can give an n-gram a count without its parts."""
    rng = np.random.default_rng(6)
    for _ in range(50):
        words = rng.integers(0, 4, 60)
        inside = rng.random(60) > 0.1
        inside[-1] = False
        words[~inside] = 4
        counts = [dict(), dict(), dict()]
        n = np.zeros((3, 60), int)
        for i in range(60):
            for size in range(3):
                if i >= size and inside[i - size : i].all():
                    n[size, i] = counts[size].setdefault(tuple(words[i - size : i + 1]), int(rng.integers(0, 3)))
        automaton = backoff_lm.Automaton(words, inside, n, backoff_lm.Totals(60, 5, 0.5))
        ends = np.flatnonzero(~inside) + 1
        assert all(math.isfinite(automaton.walk(a, b)) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True))
