"""Links documents whose sets of word n-grams are alike, exactly, and groups them.

1. Each text becomes a set of hashed n-grams. Equal sets are one set from here on.
2. Each set gets signatures, of which any two similar sets share at least one
   (see ``shingles``). Sets that share one form a block. A passage that many
   documents share makes no block.
3. Every set is compared with the first of all sets that it shares a block
   with. Most groups of copies are connected after that, with one comparison for
   each member.
4. In blocks that aren't connected yet, sets are points of n-gram counts in a
   packed R-tree (see ``box_tree``), which rules out pairs by the sum of their
   smaller counts, then by parity bits. First only the closest pairs that would
   connect a block's groups are compared, then all that survive between groups
   which are still apart. Large blocks are cut into tiles, and each pair of tiles
   is searched by itself; the largest group's tiles only meet those of the others.

So no group is expanded into all pairs, and every pair that isn't compared is
either unlike or already connected. All comparisons are of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesguard.llm import box_tree
from seriesguard.llm.common import WORD, settled, table, utf8
from seriesguard.llm.components import components
from seriesguard.llm.shingles import U64, count_vector, many_odd_groups, mix, odd_groups, shingle_sets, signatures, similar
from seriesguard.session import ship_package

COUNT_GROUPS = 32
TILE = 2048  # sets of a block that are searched together with as many others
BROADCAST_KEYS = 1_000_000  # keys of 8 bytes; more are joined by a shuffle


def _texts_at_once(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    texts = [t or b"" for t in column.to_pylist()]
    for at in range(0, len(texts), 512):
        yield from shingle_sets(texts[at : at + 512], width)


def _described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``docs`` (``doc_id``, ``bytes``) with the set's name ``v``, its size, signatures and counts."""

    @F.arrow_udf("struct<v:long,n:long,marks:array<long>,counts:array<int>,odd:array<long>,many:array<long>>")
    def describe(column: pa.Array) -> pa.Array:
        names, sizes, marks, counts, odd, many = [], [], [], [], [], []
        for members in _texts_at_once(column, width):
            names.append(int(mix(np.array([mix(members).sum(dtype=U64) + U64(len(members))], U64)).view(np.int64)[0]))
            sizes.append(len(members))
            marks.append(signatures(members, percent).view(np.int64))
            counts.append(count_vector(members, COUNT_GROUPS).astype(np.int32))
            odd.append(odd_groups(members))
            many.append(many_odd_groups(members))

        def lists(rows: list[np.ndarray], kind: type) -> pa.Array:
            offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, kind), *rows])))

        return pa.StructArray.from_arrays(
            [pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), lists(marks, np.int64), lists(counts, np.int32),
             lists(odd, np.int64), lists(many, np.int64)],
            names=["v", "n", "marks", "counts", "odd", "many"],
        )

    return docs.withColumn("set", describe("bytes"))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set names whose texts are alike.

    Counts bound the common members from above and ``odd`` the differing ones from
    below, and ``many`` does so for large sets, so few texts of unlike pairs are read. ``sets`` has ``v``, these
    and the key ``of_text`` of one of its texts.
    """

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(_texts_at_once(left, width), _texts_at_once(right, width))
        return pa.array(
            [similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent) for a, b in pairs], pa.bool_()
        )

    def end(name: str) -> DataFrame:
        return sets.select(F.col("v").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("counts", "odd", "many", "n", "of_text")))

    def differing(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)

    def as_wide(a: str, b: str) -> Column:
        """``a`` in no more groups than ``b``; sets of similar size have at most twice as many."""
        half = F.greatest((F.size(a) / 2).cast("int"), F.lit(1))
        folded = F.zip_with(F.slice(a, 1, half), F.slice(a, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(a) > F.size(b), folded).otherwise(F.col(a))

    common = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    both_large = (F.size("many_a") > 0) & (F.size("many_b") > 0)
    differ = F.when(both_large, differing(as_wide("many_a", "many_b"), as_wide("many_b", "many_a"))).otherwise(
        differing(F.col("odd_a"), F.col("odd_b"))
    )
    near = settled(
        pairs.join(end("a"), "a").join(end("b"), "b")
        .where((100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b")))
        .where((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
        .select("a", "b", "of_text_a", "of_text_b")
    )
    wanted = settled(near.select(F.col("of_text_a").alias("of_text")).union(near.select("of_text_b")).distinct())
    if wanted.count() <= BROADCAST_KEYS:  # then the other texts aren't shuffled
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, "of_text", "left_semi").dropDuplicates(["of_text"])
    left, right = (texts.select(F.col("of_text").alias(f"of_text_{s}"), F.col("bytes").alias(f"bytes_{s}")) for s in "ab")
    both = near.join(left, "of_text_a").join(right, "of_text_b")
    return both.where(alike("bytes_a", "bytes_b")).select("a", "b")


def _tiles(labelled: DataFrame) -> DataFrame:
    """The sets (``mark``, ``v``, ``component``) of blocks with several groups, once for each pair of tiles (``low``, ``high``) to search.

    Two sets of a block that are in different groups share a pair of tiles. ``tile`` is the one a set is in.
    """
    by_group = labelled.groupBy("mark", "component").agg(F.count("v").alias("n"), F.bit_xor(F.xxhash64("v")).alias("sets"))
    split = by_group.groupBy("mark").agg(
        F.min("component").alias("x"), F.max("component").alias("y"),
        F.sum("n").alias("size"), F.bit_xor("sets").alias("sets"), F.max(F.struct("n", "component")).alias("largest"),
    ).where("x <> y")
    # Like sets share many signatures, so many blocks hold the same sets; one of each is enough.
    unlike = split.groupBy("x", "y", "size", "sets").agg(F.min(F.struct("mark", "largest")).alias("one"))
    cut = unlike.select(
        "one.mark", F.col("one.largest.component").alias("largest"),
        F.ceil(F.col("one.largest.n") / TILE).alias("in_largest"), F.ceil((F.col("size") - F.col("one.largest.n")) / TILE).alias("others"),
    )
    # Tiles from 0 hold the other groups' sets, those after them the largest group's.
    largest, draw = F.col("component") == F.col("largest"), F.xxhash64("v", "mark")
    tile = F.when(largest, F.col("others") + F.pmod(draw, "in_largest")).otherwise(F.pmod(draw, "others"))
    met = F.col("others") + F.when(largest, 0).otherwise(F.col("in_largest"))
    met_by = labelled.join(cut, "mark").select(
        "mark", "v", "component", tile.alias("tile"), F.explode(F.sequence(F.lit(0).cast("long"), met - 1)).alias("other")
    )
    return met_by.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other")


def _unconnected(blocks: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs (``a``, ``b``) of a block that may be alike and aren't in one group yet: all, or the ``closest`` that connect the groups.

    A block of which pairs were left out has a row with its ``mark`` alone.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[tuple] = []

        def pairs(rows: list[tuple]) -> pa.RecordBatch:
            tiles, names, labels = (np.array([r[i] for r in rows]) for i in (3, 4, 5))
            counts, odd = np.array([r[6] for r in rows], np.int64), np.array([r[7] for r in rows]).view(np.uint64)
            one = rows[0][1] == rows[0][2]
            found, whole = box_tree.search(counts, odd, labels, percent, closest, None if one else tiles)
            ends = [names[found[:, i]].tolist() for i in (0, 1)]
            more = [] if whole else [rows[0][0]]
            columns = [ends[0] + [None] * len(more), ends[1] + [None] * len(more), [None] * len(found) + more]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "mark"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rest and rest[0][:3] != row[:3]:
                    yield pairs(rest)
                    rest = []
                rest.append(row)
        if rest:
            yield pairs(rest)

    labelled = blocks.join(groups, "v", "left").select("mark", "v", F.coalesce("component", "v").alias("component"))
    keys = ["mark", "low", "high"]
    rows = _tiles(labelled).join(sets.select("v", "counts", "odd"), "v")
    in_tiles = rows.select(*keys, "tile", "v", "component", "counts", "odd").repartition(*keys).sortWithinPartitions(*keys)
    found = in_tiles.mapInArrow(search, "a long, b long, mark long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "mark").distinct()


def _one_of_each_set(described: DataFrame) -> DataFrame:
    """``v`` and ``marks`` of each set, from its document of smallest id. The signatures aren't shuffled unless very many sets recur."""
    recurring = settled(
        described.groupBy("v").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("kept")).where("copies > 1").select("v", "kept")
    )
    if recurring.count() <= BROADCAST_KEYS:
        recurring = F.broadcast(recurring)
    rows = described.select("v", "doc_id", "marks").join(recurring.withColumn("recurs", F.lit(True)), "v", "left")
    return rows.where(F.col("recurs").isNull() | F.col("doc_id").eqNullSafe(F.col("kept"))).select("v", "marks")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``; also ``component``
    and ``of_text``, hashes that name its group and its text.

    ``docs`` has ``doc_id`` and ``text``; other columns don't matter. Two
    documents link when their distinct n-grams of ``width`` words have at least
    ``percent`` % of their union in common; ``component_id`` is the smallest
    ``doc_id`` reachable by links. A text without words, or a missing one, links
    with nothing. Repeated rows stay and are copies of each other. An empty table
    gives an empty one. A set goes by a 64-bit hash.
    """
    ship_package(docs.sparkSession)
    bytes_of = docs.select(docs["doc_id"].alias("doc_id"), utf8(docs["text"]).alias("bytes"))
    keyed = bytes_of.withColumn("of_text", F.xxhash64("bytes"))
    described = settled(_described(keyed, width, percent).select("doc_id", "of_text", "set.*"))
    with_words = described.where("n > 0")
    sets = settled(
        with_words.groupBy("v").agg(F.min(F.struct("of_text", "n", "counts", "odd", "many")).alias("first")).select("v", "first.*")
    )
    marks = _one_of_each_set(with_words).select("v", F.explode("marks").alias("mark"))
    block = Window.partitionBy("mark")
    ends = marks.withColumn("first", F.min("v").over(block)).withColumn("last", F.max("v").over(block))
    blocks = settled(ends.where("first <> last").select("mark", "v", "first"))
    stars = blocks.groupBy(F.col("v").alias("b")).agg(F.min("first").alias("a")).where("a <> b").select("a", "b")
    texts = keyed.select("of_text", "bytes")
    links = settled(_verified(stars, sets, texts, width, percent))
    groups = components(links)
    blocks = blocks.select("mark", "v")
    for closest in (True, False):
        found = settled(_unconnected(blocks, groups, sets, percent, closest))
        more = settled(_verified(found.where("mark IS NULL").select("a", "b"), sets, texts, width, percent))
        if not more.isEmpty():
            links = links.union(more)
            groups = components(links)
        unfinished = found.where("mark IS NOT NULL").select("mark").distinct()
        if unfinished.isEmpty():
            break
        blocks = blocks.join(unfinished, "mark", "left_semi")
    named = described.join(groups, "v", "left").withColumn("component", F.coalesce("component", "v"))
    least = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
        "component", "of_text",
    )


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the document of smallest ``doc_id`` stays.

    Texts without words all stay. A missing id counts as the largest.
    """
    groups = near_copies(docs, width, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "of_text")).alias("first")
    kept = groups.where("n_shingles > 0").groupBy("component").agg(first)
    keys = kept.select("component", F.col("first.doc_id").alias("kept_id"), F.col("first.of_text").alias("kept_text"))
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row, docs["doc_id"].alias("id"), utf8(docs["text"]).alias("bytes")).withColumn("of_text", F.xxhash64("bytes"))
    found = rows.join(keys, rows["id"].eqNullSafe(keys["kept_id"]) & (rows["of_text"] == keys["kept_text"]))
    without_words = docs.where(~F.coalesce(docs["text"], F.lit("")).rlike(WORD))
    return found.dropDuplicates(["component"]).select("row.*").union(without_words)


def link_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with 90 % of their 3-word n-grams in common, by component."""
    return near_copies(table(spark, tables, "documents"), 3, 90).select("doc_id", "n_shingles", "component_id")
