"""A training corpus from raw documents, in stages.

Each stage reads the documents that the one before it left, as a written table,
so a stage that fails can be run again by itself. Stages keep the columns of
``documents``; the last one returns token ids instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import byte_bpe, decision_list, near_duplicates, quality_classifier, source_mix
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import table_path


def _labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw documents and their labels, which stages that learn are fitted on."""
    return spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "labels"))


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier does not reject."""
    weights = quality_classifier.train(*_labelled(spark, data_dir))
    return quality_classifier.well_scored(docs, weights)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the learned decision list."""
    return decision_list.passing(docs, decision_list.fit_rules(*_labelled(spark, data_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return source_mix.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix, with its id and source."""
    return byte_bpe.encode_texts(docs, byte_bpe.share_ranks(spark, byte_bpe.read_ranks()), ("doc_id", "source"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
