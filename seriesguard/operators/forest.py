"""Isolation Forest per series (Liu, Ting and Zhou, ICDM 2008).

Spark has no isolation forest, so the three steps are split between Spark
and small pandas functions:

* Sampling. For every tree, a seeded generator draws ``psi = min(max_samples, n)``
  distinct positions of the series. Trees are drawn independently of each other, so they
  share rows, and each row is passed on once however many trees it is in.
* Fitting (``groupBy(series).applyInPandas``). One call deals a series' rows, at most
  ``2 * n_trees * max_samples``, to its trees and grows them.
* Scoring (``cogroup``). Rows are grouped by (series, position chunk) and
  meet a copy of their series' forest, so a very long series is scored by
  many tasks; the forest is copied once per chunk, not per row.

Path length: depth of the leaf plus c(leaf size), c(1) = 0, c(2) = 1,
c(m) = 2(ln(m-1) + gamma) - 2(m-1)/m. Score: 2^(-mean path / c(psi)),
0.5 when psi = 1. All random draws derive from the seed, the series and the
tree, so reruns give identical scores.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesguard.functions.columns import flag
from seriesguard.session import ship_package
from seriesguard.spec import DEFAULTS, KEY, POS, VALUE

EULER_GAMMA = 0.5772156649
N_TREES = 100
MAX_SAMPLES = 256
SCORE_CHUNK_ROWS = 1 << 17
SCORE_BINS = 1 << 14
FEATURES = ("f_temperature", "f_rate")

FOREST_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("psi", T.IntegerType()),
        T.StructField("feature", T.ArrayType(T.IntegerType())),
        T.StructField("threshold", T.ArrayType(T.DoubleType())),
        T.StructField("left", T.ArrayType(T.IntegerType())),
        T.StructField("right", T.ArrayType(T.IntegerType())),
        T.StructField("leaf_h", T.ArrayType(T.DoubleType())),
    ]
)


def forest_features(stepped: DataFrame, value: str = VALUE) -> DataFrame:
    """Add the two model inputs: the value and the step with NULL set to 0."""
    return stepped.withColumn("f_temperature", F.col(value)).withColumn(
        "f_rate", F.coalesce(F.col("rate"), F.lit(0.0))
    )


def average_path(m) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a random binary tree."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def _path_of(m: int) -> float:
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def grow_forest(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict:
    """Grow one isolation tree per slice ``x[t]`` (trees x rows x features),
    all trees at once, one depth level per step.

    Nodes use heap numbering (children of i are 2i+1 and 2i+2). A node splits
    on a feature drawn uniformly among those not constant in it, at a cut
    drawn uniformly between the feature's minimum and maximum; rows at or
    below the cut go left. A node becomes a leaf at the depth limit, with one
    row, or when all its rows are identical. Returns per-tree node arrays.
    """
    n_trees, n_rows, n_feat = x.shape
    n_nodes = 2 ** (max_depth + 1) - 1
    feature = np.full((n_trees, n_nodes), -1, dtype=np.int32)
    threshold = np.zeros((n_trees, n_nodes))
    leaf_h = np.full((n_trees, n_nodes), np.nan)
    rows = x.reshape(n_trees * n_rows, n_feat)
    key = np.repeat(np.arange(n_trees) * n_nodes, n_rows)
    for depth in range(max_depth + 1):
        if not len(key):
            break
        order = np.argsort(key, kind="stable")
        key, rows = key[order], rows[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        keys, counts = key[first], np.diff(first, append=len(key))
        lo, hi = np.minimum.reduceat(rows, first), np.maximum.reduceat(rows, first)
        varies = hi > lo
        n_varies = varies.sum(axis=1)
        split = (counts > 1) & (n_varies > 0) & (depth < max_depth)
        t_k, n_k = keys // n_nodes, keys % n_nodes
        leaf = ~split
        leaf_h[t_k[leaf], n_k[leaf]] = depth + average_path(counts[leaf])
        pick_u = rng.random(len(keys))
        cut_u = rng.random(len(keys))
        rank = np.minimum((pick_u * np.maximum(n_varies, 1)).astype(np.int64), np.maximum(n_varies - 1, 0))
        order = np.cumsum(varies, axis=1) - 1
        f = np.argmax(varies & (order == rank[:, None]), axis=1)
        lo_f, hi_f = lo[np.arange(len(keys)), f], hi[np.arange(len(keys)), f]
        cut = lo_f + cut_u * (hi_f - lo_f)
        cut = np.where(cut >= hi_f, lo_f, cut)
        feature[t_k[split], n_k[split]] = f[split]
        threshold[t_k[split], n_k[split]] = cut[split]
        of_row = np.repeat(np.arange(len(keys)), counts)
        moves = split[of_row]
        key, rows, of_row = key[moves], rows[moves], of_row[moves]
        goes_right = rows[np.arange(len(rows)), f[of_row]] > cut[of_row]
        key += key % n_nodes + 1 + goes_right
    idx = np.arange(n_nodes)
    inner = feature >= 0
    left = np.where(inner, 2 * idx + 1, -1).astype(np.int32)
    right = np.where(inner, 2 * idx + 2, -1).astype(np.int32)
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "leaf_h": leaf_h}


def depth_limit(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


def draw_positions(n: int, seed: int, n_trees: int, max_samples: int) -> np.ndarray:
    """The positions that each tree is trained on, in ascending order: trees x psi."""
    rng = np.random.default_rng(seed)
    psi = min(max_samples, n)
    return np.sort([rng.choice(n, psi, replace=False, shuffle=False) for _ in range(n_trees)], axis=1)


SPREAD = "_spread"


def spread(df: DataFrame, *cols) -> DataFrame:
    """Hash-partition on ``cols`` into the configured number of shuffle
    partitions, through a materialized hash column ``_spread``.

    The Python stages are heavy in CPU but light in bytes, so adaptive
    coalescing would pack them into very few tasks; an explicit partition
    count is never coalesced. Callers group by (``_spread``, *cols), which
    this layout already satisfies.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SPREAD, F.xxhash64(*cols)).repartition(n, SPREAD, *cols)


def own_seed(seed: int, keys=KEY):
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("forest"), F.col(keys)), 1)


def sampled_rows(features: DataFrame, keys=KEY, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES,
                 seed: int = DEFAULTS.seed) -> DataFrame:
    """The rows that the trees of each series are trained on, each once and dealt by series, with its ``_seed``.

    ``features`` has every position of a series from 0 on once. The first ``n_trees * max_samples``
    rows of a series come as they are; of those behind, only the drawn ones and the last, which tells the size.
    """
    most = n_trees * max_samples
    rows = features.select(keys, POS, *FEATURES)
    behind = rows.where(F.col(POS) >= most)

    def draw(batches):
        for batch in batches:
            for key, n, series_seed in batch.itertuples(index=False):
                drawn = draw_positions(n, series_seed, n_trees, max_samples)
                yield pd.DataFrame({keys: key, POS: np.unique(np.append(drawn[drawn >= most], n - 1))})

    kind = features.schema[keys].dataType.simpleString()
    sizes = spread(behind.groupBy(keys).agg((F.max(POS) + 1).alias("_n")), keys)
    drawn = sizes.select(keys, "_n", own_seed(seed, keys)).mapInPandas(draw, f"{keys} {kind}, {POS} long")
    # Spark takes the drawn positions for as few as the series, and would broadcast them.
    needed = rows.where(F.col(POS) < most).unionByName(behind.join(drawn.hint("merge"), on=[keys, POS]))
    return spread(needed, keys).withColumn("_seed", own_seed(seed, keys))


def _deal(pdf: pd.DataFrame, n_trees: int, max_samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (trees x psi) and features (trees x psi x features) of the trees of one series."""
    pdf = pdf.sort_values(POS)
    pos = pdf[POS].to_numpy()
    drawn = draw_positions(int(pos[-1]) + 1, int(pdf["_seed"].iloc[0]), n_trees, max_samples)
    return drawn, pdf[list(FEATURES)].to_numpy(dtype=float)[np.searchsorted(pos, drawn)]


def tree_rows(features: DataFrame, keys=KEY, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES,
              seed: int = DEFAULTS.seed) -> DataFrame:
    """The training rows of every tree, to look into a fit: (series, ``_tree``, ``pos``) with the features."""
    ship_package(features.sparkSession)

    def listed(pdf: pd.DataFrame) -> pd.DataFrame:
        drawn, x = _deal(pdf, n_trees, max_samples)
        columns = {name: x[:, :, i].ravel() for i, name in enumerate(FEATURES)}
        trees = np.repeat(np.arange(n_trees), drawn.shape[1])
        return pd.DataFrame({keys: pdf[keys].iloc[0], "_tree": trees, POS: drawn.ravel(), **columns})

    kind = features.schema[keys].dataType.simpleString()
    schema = f"{keys} {kind}, _tree int, {POS} long, " + ", ".join(f"{name} double" for name in FEATURES)
    return sampled_rows(features, keys, n_trees, max_samples, seed).groupBy(SPREAD, keys).applyInPandas(listed, schema)


def fit_forest(features: DataFrame, keys=KEY, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES,
               seed: int = DEFAULTS.seed) -> DataFrame:
    """One row per (series, tree) holding the tree as node arrays: split
    feature (-1 at a leaf), cut, children, and the path length at leaves."""
    ship_package(features.sparkSession)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        drawn, x = _deal(pdf, n_trees, max_samples)
        psi = drawn.shape[1]
        grown = grow_forest(x, np.random.default_rng([int(pdf["_seed"].iloc[0]), 1]), depth_limit(psi))
        nodes = {name: list(arrays) for name, arrays in grown.items()}
        return pd.DataFrame({keys: pdf[keys].iloc[0], "tree": np.arange(n_trees, dtype="int32"), "psi": psi, **nodes})

    rows = sampled_rows(features, keys, n_trees, max_samples, seed)
    return rows.groupBy(SPREAD, keys).applyInPandas(fit, FOREST_SCHEMA)


def _path_lengths(x: np.ndarray, tree) -> np.ndarray:
    feature = np.asarray(tree["feature"], dtype=np.int64)
    threshold = np.asarray(tree["threshold"], dtype=float)
    left = np.asarray(tree["left"], dtype=np.int64)
    right = np.asarray(tree["right"], dtype=np.int64)
    leaf_h = np.asarray(tree["leaf_h"], dtype=float)
    n = len(x)
    node = np.zeros(n, dtype=np.int64)
    rows = np.arange(n)
    while True:
        f = feature[node]
        inner = f >= 0
        if not inner.any():
            break
        goes_left = x[rows, np.maximum(f, 0)] <= threshold[node]
        node = np.where(inner, np.where(goes_left, left[node], right[node]), node)
    return leaf_h[node]


def full_depth(trees: list[dict], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stack heap-numbered trees into arrays a row walks exactly ``depth``
    levels down: a leaf above the last level sends every row left (cut
    +inf) and its path length sits at its leftmost descendant on the last
    level."""
    n_nodes = 2 ** (depth + 1) - 1
    feat = np.zeros((len(trees), n_nodes), dtype=np.int64)
    cut = np.full((len(trees), n_nodes), np.inf)
    value = np.zeros((len(trees), n_nodes))
    level = np.floor(np.log2(np.arange(n_nodes) + 1)).astype(np.int64)
    for t, tree in enumerate(trees):
        f = np.asarray(tree["feature"], dtype=np.int64)[:n_nodes]
        inner = f >= 0
        feat[t, inner] = f[inner]
        cut[t, inner] = np.asarray(tree["threshold"], dtype=float)[:n_nodes][inner]
        h = np.asarray(tree["leaf_h"], dtype=float)[:n_nodes]
        leaves = np.flatnonzero(~inner & ~np.isnan(h))
        bottom = ((leaves + 1) << (depth - level[leaves])) - 1
        value[t, bottom] = h[leaves]
    return feat, cut, value


def path_sums(x: np.ndarray, feat: np.ndarray, cut: np.ndarray, value: np.ndarray, depth: int,
              block: int = 2048) -> np.ndarray:
    """Sum over trees of the path length of every row of ``x`` (rows in
    blocks, all trees at once, on flat node arrays)."""
    n_trees, n_nodes = feat.shape
    is_second, cut_f, value_f = feat.ravel().astype(bool), cut.ravel(), value.ravel()
    root = (np.arange(n_trees, dtype=np.intp) * n_nodes)[:, None]
    out = np.empty(len(x))
    for start in range(0, len(x), block):
        first, second = np.ascontiguousarray(x[start:start + block].T)
        at = np.repeat(root, len(first), axis=1)
        for _ in range(depth):
            v = np.where(is_second.take(at), second, first)
            right = v > cut_f.take(at)
            # The left child of node i is 2i+1, counted from the tree's root.
            at *= 2
            at += right
            at -= root - 1
        out[start:start + block] = value_f.take(at).sum(axis=0)
    return out


def _score_group(rows: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop(columns=["_salt", SPREAD])
    if rows.empty:
        return rows.assign(iso_score=pd.Series(dtype=float))
    x = rows[list(FEATURES)].to_numpy(dtype=float)
    psi = int(forest["psi"].iloc[0])
    if psi <= 1:
        return rows.assign(iso_score=np.full(len(x), 0.5))
    depth = depth_limit(psi)
    feat, cut, value = full_depth(forest.to_dict("records"), depth)
    total = path_sums(x, feat, cut, value, depth)
    return rows.assign(iso_score=np.power(2.0, -(total / len(forest)) / _path_of(psi)))


def score_forest(rows: DataFrame, forest: DataFrame, keys=KEY, pos: str = POS,
                 chunk_rows: int = SCORE_CHUNK_ROWS) -> DataFrame:
    """Add ``iso_score`` to every row; ``rows`` carries the features and ``pos``.

    Columns of ``rows`` other than the key and ``pos`` pass through.
    """
    ship_package(rows.sparkSession)
    salted = rows.withColumn("_salt", F.floor(F.col(pos) / F.lit(chunk_rows)))
    n_salts = rows.groupBy(keys).agg(
        (F.floor(F.max(pos) / F.lit(chunk_rows)) + 1).cast("long").alias("_n_salts")
    )
    copies = forest.join(n_salts, on=keys, how="inner").select(
        keys, "psi", "feature", "threshold", "leaf_h", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n_salts") - 1)).alias("_salt")
    )
    out_schema = T.StructType(
        [f for f in salted.schema.fields if f.name != "_salt"] + [T.StructField("iso_score", T.DoubleType())]
    )
    return (
        spread(salted, keys, "_salt")
        .groupBy(SPREAD, keys, "_salt")
        .cogroup(spread(copies, keys, "_salt").groupBy(SPREAD, keys, "_salt"))
        .applyInPandas(_score_group, out_schema)
    )


def isolation_cut(scored: DataFrame, keys=KEY, contamination: float = DEFAULTS.contamination) -> DataFrame:
    """Per series, the (1 - contamination)-quantile of the scores, linear
    interpolation at position q*(n-1).

    Scores are counted in narrow bins first; only those in the one or two bins
    that hold the wanted ranks are ordered, so no task holds a series' scores.
    """
    in_bin = F.floor(F.col("iso_score") * F.lit(SCORE_BINS))
    bins = scored.groupBy(keys, in_bin.alias("_bin")).agg(F.count(F.lit(1)).alias("_in_bin"))
    series = Window.partitionBy(keys)
    upto = F.sum("_in_bin").over(series.orderBy("_bin"))
    at = F.lit(1.0 - contamination) * (F.sum("_in_bin").over(series) - 1)
    ranked = bins.select(keys, "_bin", (upto - F.col("_in_bin")).alias("_before"), upto.alias("_upto"), at.alias("_at"))
    low, high = F.floor("_at"), F.ceil("_at")
    wanted = ranked.where((F.col("_before") <= high) & (low < F.col("_upto")))
    values = (
        scored.select(keys, "iso_score", in_bin.alias("_bin")).join(wanted, on=[keys, "_bin"])
        .groupBy(keys, "_bin", "_before", "_at", "iso_score").agg(F.count(F.lit(1)).alias("_same"))
    )
    last = F.col("_before") + F.sum("_same").over(Window.partitionBy(keys, "_bin").orderBy("iso_score"))
    placed = values.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_same"))

    def value_at(rank):
        return F.max(F.when((F.col("_first") <= rank) & (rank < F.col("_last")), F.col("iso_score")))

    ends = placed.groupBy(keys, "_at").agg(value_at(low).alias("_low"), value_at(high).alias("_high"))
    between = (F.col("_at") - low) * (F.col("_high") - F.col("_low"))
    return ends.select(keys, (F.col("_low") + between).alias("iso_cut"))


def isolation_outliers(scored: DataFrame, keys=KEY, contamination: float = DEFAULTS.contamination) -> DataFrame:
    """Add ``iso_anom``: score strictly above the series' cut."""
    cut = isolation_cut(scored, keys, contamination)
    return scored.join(cut, on=keys, how="left").withColumn("iso_anom", above_cut()).drop("iso_cut")


def above_cut():
    return flag(F.col("iso_score") > F.col("iso_cut"))
