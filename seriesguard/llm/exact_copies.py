"""Finds documents with equal texts, and reads in full only those that may have an equal.

Texts are equal when they are identical after each run of white space becomes one
space. Groups are refined step by step: rows of a length that occurs once are
done, then rows whose beginning has a hash of its own among those of their length;
what is left is hashed as a whole. Texts are never shuffled: which classes hold
several rows is kept as a bit set of fixed size that every task gets. Two classes that
share a bit cost a needless hash, and never a wrong group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesguard.llm.common import settled, table

BITS = 22  # the bit set has 2**BITS bits, in words of 64
HEAD = 256  # characters


def one_spaced(text: Column) -> Column:
    """The text with each run of white space as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _bit(*key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - BITS)


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """The bits of the keys that several rows have: at most ``2**BITS / 64`` rows."""
    several = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(_bit(*key).alias("bit"))
    mask = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    return several.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(mask).alias("mask"))


def _marked(rows: DataFrame, shared: DataFrame, *key: str) -> DataFrame:
    """``rows`` with ``open``: whether another row may have the same key."""
    found = rows.withColumn("word", F.shiftright(_bit(*key), 6)).join(F.broadcast(shared), "word", "left")
    is_set = F.getbit("mask", _bit(*key).bitwiseAND(F.lit(63)).cast("int")) == 1
    return found.withColumn("open", F.coalesce(is_set, F.lit(False))).drop("word", "mask")


def exact_copies(docs: DataFrame, **carried: Column) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Of each group of equal texts exactly one row has ``kept``: that with the
    smallest ``doc_id``, which is everyone's ``keep_id``. A missing id comes after all
    others, and of rows that are equal in both, one stays. Missing texts equal empty ones.
    An empty table gives an empty one. ``carried`` names further columns to return,
    computed from ``docs``.
    """
    text = one_spaced(docs["text"])
    named = F.struct(docs["doc_id"].alias("doc_id"), *[c.alias(name) for name, c in carried.items()])
    read = docs.select(named.alias("row"), text.alias("text"))
    read = read.withColumns({"size": F.length("text"), "head": F.xxhash64(F.substring("text", 1, HEAD))})
    sized = settled(read.select("size", "head"))
    of_shared_size = _marked(sized, _shared(sized, "size"), "size").where("open")
    marked = _marked(read, _shared(of_shared_size, "size", "head"), "size", "head")
    hashed = settled(
        marked.select(
            "row", "size", F.monotonically_increasing_id().alias("at"), F.when(F.col("open"), F.unhex(F.sha2("text", 256))).alias("hash")
        )
    )
    alone = hashed.where("hash is null").select("row.*", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    several = hashed.where("hash is not null")
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "at"))
    groups = several.groupBy("hash").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"), F.max("size").alias("size"))
    # With the size as second key the join has a shuffle of its own, whose largest groups Spark can split.
    return alone.unionByName(
        several.join(groups, ["hash", "size"]).select("row.*", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("at") == F.col("first.at")).alias("kept"))
    )


def group_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays for its text, and the text's SHA-256."""
    docs = table(spark, tables, "documents")
    return exact_copies(docs, text_sha256=F.sha2(one_spaced(docs["text"]), 256)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
