"""Deals documents into shards of near equal bytes by histogram sort.

Documents are ordered by two 64-bit hashes, of the text and of the row, so
equal texts lie side by side and a text that fills several shards can still be
cut. The splitters between shards are found without sorting: each round counts
the exact bytes that lie in narrow ranges of the key around every wanted
boundary, and keeps the range that the boundary falls into, until what lies in
it is within the tolerance. Then the rows are exchanged once, to be numbered.

Between rounds only the byte counts of the ranges reach the driver, at most
``shards * 2**DIGIT_BITS`` numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesguard.llm.common import seeded, settled, table, utf8

DIGIT_BITS = 8
LEVELS = 2 * 64 // DIGIT_BITS
BUCKET_ROWS = 1 << 10


def _digits(level: int) -> Column:
    """The first ``level`` digits of the key as fixed-width hex, which sorts as the key does."""
    return F.substring("key", 1, level * DIGIT_BITS // 4)


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Key prefixes that begin shards 1, 2, ...; ``keyed`` has ``key`` and ``size``.

    Each prefix has at most ``tolerance`` of a shard's bytes between it and the
    exact boundary, unless one row alone is larger.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    wanted = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, str] = {}
    open_ranges: dict[str, float] = {"": 0.0}  # prefix: bytes before it
    holds = {i: "" for i in wanted}
    for level in range(1, LEVELS + 1):
        rows = keyed if level == 1 else keyed.where(_digits(level - 1).isin(sorted(open_ranges)))
        counts = sorted(rows.groupBy(_digits(level).alias("digits")).agg(F.sum("size").alias("bytes")).collect())
        inside: dict[str, list[tuple[str, int]]] = {}
        for digits, size in counts:
            inside.setdefault(digits[: (level - 1) * DIGIT_BITS // 4], []).append((digits, size))
        next_ranges: dict[str, float] = {}
        for i in [i for i in wanted if i not in found]:
            below = open_ranges[holds[i]]
            for digits, size in inside[holds[i]]:
                if below + size >= wanted[i]:
                    break
                below += size
            if min(wanted[i] - below, below + size - wanted[i]) <= tolerance * total / shards or level == LEVELS:
                after = below + size - wanted[i] < wanted[i] - below
                found[i] = digits + "g" if after else digits  # "g" sorts after every hex digit
            else:
                holds[i] = digits
                next_ranges[digits] = below
        open_ranges = next_ranges
        if not open_ranges:
            break
    return [found[i] for i in sorted(found)]


def shard(docs: DataFrame, shards: int = 16, tolerance: float = 0.002, seed: int = 11) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` from 0 and ``slot``, its place in the shard, gapless from 0.

    ``docs`` has ``doc_id`` and ``text``; other columns don't matter. A missing
    text has no bytes. Equal texts share a shard unless a boundary cuts them.
    Repeated rows get places of their own. An empty table gives an empty one.
    """
    text = utf8(docs["text"])
    keyed = settled(
        docs.select(
            docs["doc_id"].alias("doc_id"),
            (F.length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            seeded(seed, text).alias("of_text"),
        )
        .withColumn("of_row", seeded(seed, F.col("doc_id"), F.col("of_text")))
        .withColumn("key", F.concat(*[F.lower(F.lpad(F.hex(c), 16, "0")) for c in ("of_text", "of_row")]))
    )
    splitters = find_splitters(keyed, shards, tolerance)
    number = sum((F.when(F.col("key") >= s, 1).otherwise(0) for s in splitters), F.lit(0)).cast("int")
    # Places: a shard's rows fall into small buckets, numbered on their own and
    # set one after another by the buckets' row counts.
    buckets = max(1, -(-keyed.count() // (shards * BUCKET_ROWS)))
    placed = keyed.withColumn("shard", number).withColumn("bucket", F.pmod("of_row", F.lit(buckets)))
    counts = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("key", "doc_id"))
    return (
        placed.withColumn("within", within)
        .join(offsets, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"))
    )


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return shard(table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
