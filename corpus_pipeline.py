"""Build a sharded training mix from raw documents.

Each stage reads the previous stage's output, and its result is written to Parquet before the next
stage starts. All stages except the last preserve their input columns. See each operator's
docstring for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.mixing import assign_cyclic_weights, mix_sources
from shelfcast.llm.prefixes import SimilarityConfig
from shelfcast.llm.quality_rules import filter_documents
from shelfcast.llm.queries import SHARD_WEIGHTS, SOURCE_WEIGHTS, table
from shelfcast.llm.sharding import assign_shards
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import Table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, empty and null texts, and those that fail the calibrated quality rules."""
    return filter_documents(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain text from a benchmark item; texts with no words are kept."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows with words up to twice each to match source weights (null source included)."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard``, derived from the id, and ``slot``, distinct even for duplicate rows."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir`` and return the sharded mix.

    Stage outputs are written under ``target``, defaulting to the session's shared scratch folder.
    """
    folder = Folder(spark, target) if target else Folder.scratch(spark)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = Table(folder / name).replace(stage(spark, docs, sf_dir))
    return docs
