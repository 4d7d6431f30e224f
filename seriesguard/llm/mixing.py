"""Mixes documents of several sources to target weights.

Every source has a weight and the mix a size in words. A source's target is
its share by weight, at most ``most_repeats`` times its own size; what a capped
source leaves goes to the others by weight. Documents are dealt into parts of
one source each. In a part, equal blocks of words are allocated by
Sainte-Lague apportionment: the source gets a block for each of its quotients
``votes / (k - 1/2)``, k = 1, 2, ..., that reaches the block size, which is
``floor(votes / block + 1/2)`` blocks and needs no agreement between parts.
The blocks then come from a seeded order of the part's documents, starting at a
seeded block and going round, so no text is taken more than ``most_repeats``
times. Everything is DataFrame expressions; only the table of sources, one row
each, is ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesguard.llm.common import WORD, seeded, table

WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 16
PART_WORDS = 1 << 16
PART_ROWS = 1 << 10


def words_in(text: Column) -> Column:
    """Number of words; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most_repeats: int = 2
) -> DataFrame:
    """One row per source (a missing source is one, the last): size, rows, target.

    ``sizes`` has ``source`` and ``size``. Sources by code point take the
    weights in turn; together they share ``share`` times all words.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    every = Window.partitionBy()
    # Capped sources come first in the order of cap over weight. The common
    # level is what is left for each unit of weight once they are served.
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        totals.withColumn("weight", weight)
        .withColumn("cap", (F.col("source_size") * most_repeats).cast("double"))
        .withColumn("level", left / weight_left)
        .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "source_rows", "target")
    )


def mix(
    docs: DataFrame,
    carry: list[str],
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> DataFrame:
    """One row per document: the ``carry`` columns in a struct ``row``, ``size``,
    ``source_size``, ``target`` and ``taken``, the words that the mix takes from it.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns don't matter.
    A missing or empty text has size 0 and gives nothing. Repeated rows are
    documents of their own. An empty table gives an empty one.
    """
    sized = docs.select(
        F.struct(*[docs[c] for c in carry]).alias("row"),
        docs["doc_id"].alias("id"),
        docs["source"].cast("string").alias("source"),
        words_in(docs["text"]).alias("size"),
    )
    targets = source_targets(
        docs.select(docs["source"].cast("string").alias("source"), words_in(docs["text"]).alias("size")),
        weights, share, most_repeats,
    ).withColumnRenamed("source", "of")
    parts = F.greatest(F.ceil(F.col("source_size") / PART_WORDS), F.ceil(F.col("source_rows") / PART_ROWS), F.lit(1))
    part = Window.partitionBy("source", "part")
    in_order = part.orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.col("length")
    quota = F.floor(F.col("target") / F.col("source_size") * length / block_words + 0.5) * block_words
    first = F.pmod(seeded(seed, F.col("source"), F.col("part")), F.ceil(length / block_words)) * block_words
    start, stop = F.col("upto") - F.col("size"), F.col("upto")
    taken = sum(
        F.greatest(
            F.least(stop + length * turn, F.col("last")) - F.greatest(start + length * turn, F.col("first")), F.lit(0)
        )
        for turn in range(most_repeats + 1)
    )
    return (
        sized.join(targets, sized["source"].eqNullSafe(targets["of"]))
        .withColumn("draw", seeded(seed, F.col("id"), F.col("size")))
        .withColumn("part", F.pmod(F.xxhash64("draw"), parts))
        .withColumn("length", F.sum("size").over(part))
        .withColumn("upto", F.sum("size").over(in_order))
        .withColumn("first", F.when(length > 0, first).otherwise(0))
        .withColumn("last", F.col("first") + F.when(length > 0, F.least(quota, length * most_repeats)).otherwise(0))
        .select("row", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mix as documents: each row as often as the mix takes its whole text.

    The remainder of a document that the mix takes in part is rounded by a
    seeded draw, so texts stay whole and a source's words keep their mean.
    """
    taken = mix(docs, docs.columns, seed=seed, **options)
    times = F.col("taken") / F.greatest(F.col("size"), F.lit(1))
    draw = F.pmod(seeded(seed + 1, F.col("row.doc_id"), F.col("size")), F.lit(1 << 20)) / float(1 << 20)
    copies = (F.floor(times) + F.when(times - F.floor(times) > draw, 1).otherwise(0)).cast("int")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the default mix takes from each document."""
    return mix(table(spark, tables, "documents"), ["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", "taken"
    )
