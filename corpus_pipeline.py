"""A pipeline that turns raw documents into sharded training data.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame. ``run`` writes every stage's result
to the shared folder and reads it back before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarlake.llm.benchmark_overlap import without_benchmark_text
from solarlake.llm.language import with_known_language
from solarlake.llm.mixing import mixed_documents
from solarlake.llm.near_text import without_near_duplicates
from solarlake.llm.sharding import sharded
from solarlake.llm.storage import staged, table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    return without_benchmark_text(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixed_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents to shards of nearly equal bytes."""
    return sharded(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
