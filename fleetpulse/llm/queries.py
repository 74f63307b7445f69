"""The training-data operators as queries over a data folder.

Each function takes ``(spark, data_dir)``, reads the folder's whole tables and
returns one row per document or page, unless it says otherwise. Vocabulary files
are read from the folder that the variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import (
    backoff_lm,
    byte_bpe,
    centroid_clusters,
    decision_list,
    exact_copies,
    fill_middle,
    license_scan,
    near_duplicates,
    phrase_fingerprint,
    piece_counts,
    quality_classifier,
    source_mix,
    url_reputation,
)
from fleetpulse.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url, by rule or by the reputation of its host."""
    pages = _table(spark, data_dir, "pages")
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return url_reputation.judge_urls(pages, url_reputation.page_outcomes(pages, docs, labels))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and digest both."""
    return byte_bpe.token_digests(_table(spark, data_dir, "documents"), byte_bpe.read_ranks())


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies (85 % alike) that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_components(_table(spark, data_dir, "documents"), percent=85)


def piece_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document, for budgets."""
    return piece_counts.count_tokens(_table(spark, data_dir, "documents"), piece_counts.read_pieces())


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and measure how it tells an edited copy from the next document."""
    return phrase_fingerprint.compare_with_successors(_table(spark, data_dir, "documents"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    return source_mix.mix_report(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether learned rules keep it."""
    return decision_list.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in documents: one row per document and notice."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents not held out."""
    return backoff_lm.score_held_out(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier score of every document, learned from labelled documents not held out."""
    return quality_classifier.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every document to learn filling gaps from, restore it, and digest both."""
    return fill_middle.rewrite_digests(_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings by exact k-means, with each vector's distance and the clusters' inertia."""
    return centroid_clusters.centroid_clusters(_table(spark, data_dir, "embeddings"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one to keep."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"))
