"""Turns the crawled ``documents`` table into encoded training text.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents; the last one adds ``token_ids``.
``run`` stores every stage's result as Parquet in the shared folder that
``spark.checkpoint.dir`` names, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesguard.llm.bpe import encoded_documents
from seriesguard.llm.common import table
from seriesguard.llm.mixing import mixed_documents
from seriesguard.llm.near_copies import one_of_each
from seriesguard.llm.quality import good_documents
from seriesguard.llm.toxicity import without_toxic
from seriesguard.session import new_location


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, tables, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    return without_toxic(docs, table(spark, tables, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group with 80 % of their 5-word n-grams in common."""
    return one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds each text's token ids."""
    return encoded_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents after all stages."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
