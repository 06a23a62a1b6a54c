"""From raw documents to token ids: the whole corpus pipeline.

Each stage takes the documents that the stage before it kept and returns
documents again; the last one returns token ids.  Stages are written as Parquet
and read back, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_metrics.llm import bpe, mixing, near_duplicates, pii, toxicity
from activity_metrics.sources.tables import read_table
from activity_metrics.workspace import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic, as learned from the folder's ``labels``."""
    labelled = toxicity.labelled_documents(docs, read_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(labelled))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.without_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn from their sources by target weights, in mixed order."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
