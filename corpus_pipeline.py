"""Prepare a training corpus: drop poor texts, near duplicates and benchmark leaks, redact, mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontaminate, mixing, near_duplicates, personal_data, quality
from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the grade model, fitted on the rated ones, accepts."""
    return quality.keep_good(docs, quality.train_on_labels(spark, docs, sf_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    repeats = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.take_mix(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unleaked),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
