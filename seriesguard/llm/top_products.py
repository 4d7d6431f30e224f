"""Exact search for the largest inner products, by norm buckets.

Vectors are grouped by length into blocks of bounded size, and queries into
blocks of their own; every query block meets every vector block once. In a
block, vectors are taken from the longest on, a bucket at a time. The k-th best
product so far, divided by the query's and the bucket's greatest length, is the
cosine that a vector of the bucket must reach. Above 1, the query skips the
bucket. Otherwise the cosine bounds the vector's value in the query's largest
coordinate, which rules out most of a bucket when it is high. What is left is
multiplied out, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesguard.llm.common import settled, table
from seriesguard.session import ship_package

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
BUCKET = 512


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is missing or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(F.coalesce(sound, F.lit(False)), F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query's row, id, product) of each query's ``k`` largest products, ties to the smaller id.

    A vector with the query's own id doesn't count. Products are exact below 2**53.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -lengths))
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    of_query = np.linalg.norm(queries, axis=1)
    unit = queries / np.maximum(of_query, 1e-300)[:, None]
    focus = np.abs(unit).argmax(axis=1) if queries.size else np.zeros(len(queries), int)
    at_focus = unit[np.arange(len(unit)), focus]
    scores = np.full((len(queries), 0), -np.inf)
    chosen = np.zeros((len(queries), 0), np.int64)
    least = np.full(len(queries), -np.inf)
    for start in range(0, len(vectors), BUCKET):
        part, part_ids, longest = vectors[start : start + BUCKET], ids[start : start + BUCKET], lengths[start]
        reach = of_query * longest * (1 + 1e-9) + 1e-6
        live = np.flatnonzero(reach >= least)
        if not len(live):
            continue
        cosine = np.clip(np.nan_to_num(least[live] / reach[live], neginf=-1.0), -1.0, 1.0)
        # Where the query's unit vector has its largest value f, one at a cosine
        # of t or more to it has at least f*t - sqrt((1-t*t)(1-f*f)).
        f = np.abs(at_focus[live])
        floor = np.where(cosine > 0, f * cosine - np.sqrt((1 - cosine**2) * np.maximum(0, 1 - f**2)), -1.0) - 1e-6
        values = part[:, focus[live]].T * np.sign(at_focus[live])[:, None] / np.maximum(lengths[start : start + BUCKET], 1e-300)
        kept = np.flatnonzero((values >= floor[:, None]).any(axis=0))
        products = queries[live] @ part[kept].T
        products[part_ids[kept][None] == query_ids[live][:, None]] = -np.inf
        scores_now = np.full((len(queries), len(kept)), -np.inf)
        scores_now[live] = products
        scores = np.concatenate([scores, scores_now], axis=1)
        chosen = np.concatenate([chosen, np.broadcast_to(part_ids[kept], (len(queries), len(kept)))], axis=1)
        best = np.lexsort((chosen, -scores), axis=1)[:, :k]
        scores, chosen = np.take_along_axis(scores, best, 1), np.take_along_axis(chosen, best, 1)
        if scores.shape[1] == k:
            least = scores[:, -1]
    found = np.argwhere(scores > -np.inf)
    return [(i, int(chosen[i, j]), int(scores[i, j])) for i, j in found.tolist()]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): each query's ``k`` largest inner products.

    ``vectors`` has ``vec_id`` and ``whole``, integer components; rows with
    either missing take no part. Shorter vectors count as filled up with zeros.
    Rows with the query's own id don't count; a repeated query is answered once
    and other repeated rows all count. Fewer vectors than ``k`` are all returned.
    """
    ship_package(vectors.sparkSession)
    squares = F.aggregate("whole", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = settled(
        vectors.where("vec_id is not null and whole is not null")
        .select("vec_id", "whole", is_query.alias("asks"), F.floor(8 * F.log2(squares + 1)).alias("bucket"))
    )
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("parts"))
    blocks = (
        rows.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        .select("vec_id", "whole", "bucket", "part")
    )
    queries = rows.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("whole").alias("asked"))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    asked = queries.withColumn("of", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)))
    places = sizes.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))
    place_list = places.agg(F.collect_list(F.struct("bucket", "part")).alias("places"))
    asked = asked.join(place_list, F.lit(True)).select("query_id", "asked", "of", F.explode("places").alias("place"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if left.empty or right.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in names})
        width = max(left["asked"].map(len).max(), right["whole"].map(len).max())
        own = left["query_id"].to_numpy()
        found = best_in_block(_matrix(left["asked"], width), own, _matrix(right["whole"], width), right["vec_id"].to_numpy(), k)
        return pd.DataFrame([(own[i], v, s) for i, v, s in found], columns=names).astype("int64")

    keys = ["bucket", "part", "of"]
    left = asked.select("query_id", "asked", "of", "place.bucket", "place.part").groupBy(*keys)
    right = blocks.select("*", every.alias("of")).groupBy(*keys)
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For every 50th vector, the five with the largest integer inner product."""
    vectors = table(spark, tables, "embeddings")
    whole = vectors.select("vec_id", whole_components(vectors["embedding"]).alias("whole"))
    return top_products(whole, F.col("vec_id") % 50 == 0)
