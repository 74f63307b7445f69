"""URL filter: explicit rules first, then the reputation of the host.

Labelled page outcomes (good or poor) are counted per host. Few outcomes say
little about a host, so its rate of good pages is shrunk towards that of its
registered domain, which is shrunk towards that of its suffix, which is shrunk
towards the whole table's. A level counts only outcomes that the level below it
does not, so none is counted twice. Suffixes are those of the public suffix list
(publicsuffix.org), which lies beside this module; an address of numbers is its
own domain and suffix. Each step is a beta-binomial posterior whose prior
is worth a number of outcomes estimated from how much the children of a level
differ. A host is blocked when even the upper bound of its posterior rate is
below the threshold, so hosts that are merely unknown stay.

A url that is null or has no ``://`` has an empty host and path, which get a
reputation like any other host. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.labels import labelled_sample
from fleetpulse.llm.tables import stored
from fleetpulse.operators.vehicles import hot_splits, join_per_vehicle

# Rules as (action, host, path prefix). A rule fits its host and all subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# A host is blocked if its rate of good pages is below this, with the given number of standard deviations to spare.
LEAST_GOOD_RATE = 0.8
DEVIATIONS = 1.645
# Labelled documents that page outcomes are learned from, at most: those with the smallest hashed ids.
SAMPLE_ROWS = 8_000
HASHED_WORDS = 1 << 14

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """A struct of ``rule`` and ``action`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,action:string>")
    for action, rule_host, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(rule_host + prefix).alias("rule"), F.lit(action).alias("action"))).otherwise(found)
    return found


def _word_shares(texts: DataFrame) -> DataFrame:
    """``texts`` with ``features``: hashed words, and hashed shapes of words, as unit vectors.

    A shape has one ``a`` for a run of letters and one ``0`` for a run of digits, and keeps marks.
    """
    text = F.coalesce("text", F.lit(""))
    shapes = F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), "[0-9]+", "0")
    tokens = texts.withColumn("_tokens", F.concat(F.split(F.lower(text), r"\s+"), F.split(shapes, r"\s+")))
    hashed = HashingTF(numFeatures=HASHED_WORDS, inputCol="_tokens", outputCol="_counts").transform(tokens)
    return Normalizer(inputCol="_counts", outputCol="features").transform(hashed).drop("_tokens", "_counts")


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``host`` and ``good`` (0 or 1) of every page, by a logistic regression learned from labelled documents.

    It learns from the column ``quality`` of at most ``rows`` rows of ``labels`` and reads a
    page's text without markup. Without labels of both kinds all outcomes are null.
    """
    markup = r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&amp;"
    texts = pages.select(
        host_of(F.col("url")).alias("host"), F.trim(F.regexp_replace("html", markup, " ")).alias("text")
    )
    sample = stored(labelled_sample(docs, labels, "quality", rows))
    if sample.select("label").distinct().count() < 2:
        return texts.select("host", F.lit(None).cast("int").alias("good"))
    learner = LogisticRegression(regParam=1e-4, maxIter=50)
    model = learner.fit(_word_shares(sample.select("text", F.col("label").cast("double").alias("label"))))
    return model.transform(_word_shares(texts)).select("host", F.col("prediction").cast("int").alias("good"))


def public_suffixes(spark: SparkSession) -> DataFrame:
    """Rules of the public suffix list: ``ending`` of a host, ``labels`` of its suffix, and whether it is an ``exception``.

    ``*.ck`` gives hosts under ck a suffix of two labels, and ``!www.ck`` takes one host out again.
    """
    rules = set()
    for line in (Path(__file__).parent / "public_suffix_list.dat").read_text("utf-8").splitlines():
        if line and not line.startswith("//"):
            rule = line.split()[0]
            rules |= {rule, ".".join(x if x.isascii() else "xn--" + x.encode("punycode").decode() for x in rule.split("."))}
    rule = F.col("rule")
    labels = F.size(F.split(rule, r"\."))
    return spark.range(1).select(F.explode(F.split(F.lit(" ".join(sorted(rules))), " ")).alias("rule")).select(
        F.regexp_replace(rule, r"^(\*\.|!)", "").alias("ending"),
        F.when(rule.startswith("!"), labels - 1).otherwise(labels).alias("labels"),
        rule.startswith("!").alias("exception"),
    )


def with_domains(hosts: DataFrame) -> DataFrame:
    """``hosts`` with the public ``suffix`` of each distinct ``host``, and its registered ``domain``: one label more."""
    name = F.regexp_replace("host", r":\d*$", "")
    parts = F.split(name, r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    found = (
        hosts.select("host", F.size(parts).alias("size"), F.explode(endings).alias("ending"))
        .join(F.broadcast(public_suffixes(hosts.sparkSession)), "ending")
        .where("labels <= size")
        .groupBy("host")
        .agg(F.max(F.struct("exception", "labels")).alias("rule"))
    )
    whole = name.rlike(r"^[\d.]+$|^\[")
    labels = F.when(whole, F.size(parts)).otherwise(F.coalesce("rule.labels", F.lit(1)))

    def last(n: Column) -> Column:
        n = F.least(n, F.size(parts))
        return F.array_join(F.slice(parts, -n, n), ".")

    return hosts.join(found, "host", "left").select(*hosts.columns, last(labels).alias("suffix"), last(labels + 1).alias("domain"))


def _shrunk(level: str, above: str, below: str | None = None) -> Column:
    """Posterior mean of ``level`` without the outcomes of ``below``; its prior has the column ``above`` as mean."""
    good, n = F.col(f"{level}_good"), F.col(f"{level}_n")
    if below:
        good, n = good - F.col(f"{below}_good"), n - F.col(f"{below}_n")
    return (good + F.col("prior_weight") * F.col(above)) / (n + F.col("prior_weight"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Per host: outcomes ``n`` and ``good``, posterior mean ``rate`` and standard deviation ``deviation``.

    Outcomes are counted per host before anything is joined, so a host with a
    third of all pages moves one row per task. Outcomes with a null label count
    as none.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("good").alias("host_n"), F.coalesce(F.sum("good"), F.lit(0)).alias("host_good"), F.count(F.lit(1)).alias("_rows")
    )
    hosts = stored(with_domains(stored(hosts)))
    domains = hosts.groupBy("domain").agg(F.sum("host_n").alias("domain_n"), F.sum("host_good").alias("domain_good"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("host_n").alias("suffix_n"), F.sum("host_good").alias("suffix_good"))
    # Method of moments over hosts: how far their rates spread beyond chance gives the weight of the prior.
    totals = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good"))
    mean = totals.select((F.col("good") + 1) / (F.col("n") + 2)).scalar()
    spread = hosts.where("host_n > 1").agg(
        F.sum(F.col("host_n") * F.pow(F.col("host_good") / F.col("host_n") - mean, 2)).alias("between"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum("host_n").alias("n"),
    )
    chance = mean * (1 - mean)
    excess = (F.col("between") - F.col("hosts") * chance) / F.greatest(F.col("n") - F.col("hosts"), F.lit(1))
    weight = spread.select(
        F.greatest(F.lit(1.0), F.least(F.lit(100.0), F.when(F.col("hosts") > 0, chance / F.greatest(excess, F.lit(1e-6)) - 1).otherwise(1.0)))
    ).scalar()
    levels = (
        hosts.join(domains, "domain").join(suffixes, "suffix").withColumn("whole", mean).withColumn("prior_weight", weight)
    )
    levels = levels.withColumn("suffix_rate", _shrunk("suffix", "whole", "domain"))
    levels = levels.withColumn("domain_rate", _shrunk("domain", "suffix_rate", "host"))
    levels = levels.withColumn("rate", _shrunk("host", "domain_rate"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("host_n") + F.col("prior_weight") + 1))
    return levels.select(
        "host", "_rows", F.col("host_n").alias("n"), F.col("host_good").alias("good"), "rate", deviation.alias("deviation")
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    least_good_rate: float = LEAST_GOOD_RATE,
    deviations: float = DEVIATIONS,
) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's posterior ``rate`` and bound.

    Pages meet their host's reputation in a join that spreads a busy host's
    pages over several tasks. Hosts without outcomes get the reputation that
    their domain and suffix suggest.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    unlabelled = parts.select("host", F.lit(None).cast("int").alias("good"))
    reputation = stored(host_reputation(outcomes.select("host", "good").unionByName(unlabelled)))
    judged = join_per_vehicle(
        parts.withColumn("_spread", F.xxhash64("page_id", "path")),
        reputation.drop("_rows"),
        hot_splits(reputation, "host", min_split_rows=2_000),
        "host",
        "_spread",
    )
    upper = F.least(F.lit(1.0), F.col("rate") + deviations * F.col("deviation"))
    match = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("upper_rate", upper).withColumn("_match", match).select(
        "page_id",
        "host",
        "path",
        F.col("_match.rule").alias("rule"),
        F.coalesce(
            F.col("_match.action"), F.when(F.col("upper_rate") < least_good_rate, F.lit("block")).otherwise(F.lit("allow"))
        ).alias("verdict"),
        "rate",
        "upper_rate",
    )
