"""Finds near copies among vectors with graphs over overlapping clusters.

1. Sampled centres make cells; centres that are near copies of each other make
   one, so that a large group of copies isn't spread over cells. A vector has its
   home in the nearest cell and is also in the next one. Cells are cut into shards
   of bounded size.
2. Each shard gets a robust-pruned graph (see ``flat_graph``). A vector's lists
   from its shards are united.
3. Every vector is searched for in all shards of its two cells, over the united
   lists. A vector found counts in its home shard only, so counts add up.
4. Cosines are in double precision, so no link is false. ``recall`` measures on
   a sample, against all vectors, how many links are found.

A search returns counts and, of its links, a spanning forest: large groups of
copies are never written out as pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesguard.llm.common import seeded, settled, table
from seriesguard.llm.components import components
from seriesguard.llm.flat_graph import MARGIN, build, within
from seriesguard.session import ship_package

MOST_CENTRES = 1024
CELL, SHARD, ASKED = 1500, 4000, 4096  # vectors to a centre, in a shard, asked at once


def _with(value: Column, then) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def unit_vector(vector: Column) -> Column:
    """The vector at length 1; null if it or a component is missing, not finite, or all are zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))

    def by_length(scaled: Column) -> Column:
        length = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda s, x: s + x * x))
        return _with(length, lambda n: F.transform(scaled, lambda x: x / n))

    def by_largest(wide: Column) -> Column:
        most = F.array_max(F.transform(wide, lambda x: F.abs(x)))
        return _with(most, lambda m: F.when(m > 0, _with(F.transform(wide, lambda x: x / m), by_length)))

    wide = F.transform(vector, lambda x: x.cast("double"))
    return F.when(F.coalesce(sound, F.lit(False)), _with(wide, by_largest))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(r, float) for r in rows])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs (``a``, ``b``) do, one for each row at most."""
    names, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat[: len(a)], flat[len(a) :]
    root = np.arange(len(names))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return names, names[root]
        root = new[root]


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length; other
    columns don't matter. Vectors link at a cosine of ``least`` or more. One that
    is missing, zero or not finite links with nothing. ``component_id`` is the
    smallest ``vec_id`` reachable by links. Repeated rows are vectors of their
    own. An empty table gives an empty one.
    """
    ship_package(vectors.sparkSession)
    read = vectors.select(vectors["vec_id"].alias("vec_id"), unit_vector(vectors["embedding"]).alias("unit"))
    rows = settled(settled(read).withColumn("row", F.monotonically_increasing_id()))
    sound = rows.where("unit is not null").select("row", "unit")
    centres = min(MOST_CENTRES, max(1, -(-sound.count() // CELL)))
    drawn = sound.orderBy(seeded(13, F.col("row")), "row").limit(centres).toPandas()
    found = None
    if len(drawn):
        found = settled(_links(sound, _matrix(drawn["unit"]), least))
    nothing = "row long, other long, links long"
    found = found if found is not None else vectors.sparkSession.createDataFrame([], nothing)
    counts = found.where("links is not null").groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = components(found.where("links is null").select(F.col("row").alias("a"), F.col("other").alias("b")))
    named = (
        rows.select("vec_id", "row").join(counts, "row", "left")
        .join(groups.withColumnRenamed("v", "row"), "row", "left")
        .withColumn("component", F.coalesce("component", "row"))
    )
    firsts = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return named.join(firsts, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def _links(sound: DataFrame, centres: np.ndarray, least: float) -> DataFrame:
    """Rows (``row``, null, ``links``) that count, and (``row``, ``other``, null) that connect."""
    # Below the threshold too: vectors around two such centres can still link in great number.
    cell = _forest(*np.nonzero(centres @ centres.T >= least - MARGIN))[1]
    by_cell = np.argsort(cell, kind="stable")
    centres, starts = centres[by_cell], np.unique(cell[by_cell], return_index=True)[1]

    def cells_of(batches):
        for batch in batches:
            near = _matrix(batch["unit"]) @ centres.T if len(batch) else np.zeros((0, len(centres)))
            near = np.maximum.reduceat(near, starts, axis=1)
            order = np.argsort(-near, axis=1, kind="stable")[:, :2]
            yield batch.assign(home=order[:, 0], next=order[:, -1])

    placed = settled(sound.mapInPandas(cells_of, "row long, unit array<double>, home long, next long"))
    in_cells = placed.select("row", "unit", "home", F.explode(F.array_distinct(F.array("home", "next"))).alias("cell"))
    size = F.count(F.lit(1))
    sizes = in_cells.groupBy("cell").agg(F.ceil(size / SHARD).alias("shards"), F.ceil(size / ASKED).alias("turns"))
    both = in_cells.join(sizes, "cell")
    draw = F.xxhash64("row")
    members = both.withColumn("shard", F.pmod(draw, "shards"))

    def graph(keys: tuple, part: pd.DataFrame) -> pd.DataFrame:
        names = part["row"].to_numpy()
        lists = build(_matrix(part["unit"]))
        return pd.DataFrame({"row": names, "near": [names[r] for r in lists]})

    lists = members.select("row", "unit", "cell", "shard").groupBy("cell", "shard").applyInPandas(graph, "row long, near array<long>")
    united = lists.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(part: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if part.empty or asks.empty:
            return pd.DataFrame({c: pd.Series(dtype="Int64") for c in ("row", "other", "links")})
        part = part.sort_values("row", ignore_index=True)
        names, units = part["row"].to_numpy(), _matrix(part["unit"])
        lists = []
        for near in part["near"]:
            at = np.minimum(np.searchsorted(names, near), len(names) - 1)
            lists.append(at[names[at] == near])
        at_home = (part["home"] == part["cell"]).to_numpy()
        own, queries, out = asks["asking"].to_numpy(), _matrix(asks["asked"]), []
        place = np.minimum(np.searchsorted(names, own), len(names) - 1)
        place = np.where(names[place] == own, place, -1)
        for at in range(0, len(asks), 512):
            q, v = within(units, lists, queries[at : at + 512], place[at : at + 512], least)
            real = (place[at + q] != v) & at_home[v]
            q, v = q[real], v[real]
            links = np.bincount(q)
            counted = np.flatnonzero(links)
            out.append(pd.DataFrame({"row": own[at + counted], "other": None, "links": links[counted]}))
            if len(q):
                # Each vector found connects to the first query that found it, and so do the others that did.
                first = np.full(len(names), len(own))
                np.minimum.at(first, v, q)
                through = np.zeros((q.max() + 1, q.max() + 1), bool)
                through[q, first[v]] = True
                (a, b), reached = np.nonzero(through), np.unique(v)
                ends, roots = _forest(own[at + np.concatenate([a, first[reached]])], np.concatenate([own[at + b], names[reached]]))
                out.append(pd.DataFrame({"row": ends, "other": roots, "links": None}))
        return pd.concat(out, ignore_index=True).astype("Int64")

    def turns(last: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(last) - 1))

    keys = ["cell", "shard", "turn"]
    left = members.join(united, "row").select("row", "unit", "near", "home", "cell", "shard", turns("turns").alias("turn"))
    asks = both.select(
        F.col("row").alias("asking"), F.col("unit").alias("asked"), F.col("cell").alias("c"),
        F.pmod(F.xxhash64(draw), "turns").alias("t"), turns("shards").alias("s"),
    )
    right = asks.select("asking", "asked", F.col("c").alias("cell"), F.col("s").alias("shard"), F.col("t").alias("turn"))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "row long, other long, links long")


def recall(vectors: DataFrame, found: DataFrame, least: float = 0.95, most: int = 200) -> float:
    """The share of links that ``found`` has, over at most ``most`` vectors compared with all others."""
    units = vectors.select("vec_id", unit_vector(vectors["embedding"]).alias("unit")).where("unit is not null")
    drawn = units.orderBy(seeded(21, F.col("vec_id")), "vec_id").limit(most).toPandas()
    if drawn.empty:
        return 1.0
    sample = _matrix(drawn["unit"])

    def count(batches):
        for batch in batches:
            near = (_matrix(batch["unit"]) @ sample.T >= least).sum(axis=0) if len(batch) else np.zeros(len(sample))
            yield pd.DataFrame({"vec_id": drawn["vec_id"], "n": near.astype("int64")})

    exact = units.mapInPandas(count, "vec_id long, n long").groupBy("vec_id").agg((F.sum("n") - 1).alias("n"))
    sums = exact.join(found, "vec_id").agg(F.sum("n").alias("all"), F.sum(F.least("n", "n_links")).alias("found")).first()
    return sums["found"] / sums["all"] if sums["all"] else 1.0


def link_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All vectors with a cosine of 0.95 or more, by component."""
    return near_vectors(table(spark, tables, "embeddings"))
