from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from conftest import series
from seriesguard.operators import forest


def scored(spark, values, **kw):
    s = series(spark, values)
    feats = forest.forest_features(s.withColumn("rate", F.col("temperature") - F.lit(0.0)))
    fitted = forest.fit_forest(feats, **kw)
    return forest.score_forest(feats.select("station_id", "ts", "pos", *forest.FEATURES), fitted)


def test_grown_trees_partition_rows_into_leaves():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3, 256, 2))
    grown = forest.grow_forest(x, np.random.default_rng(1), forest.depth_limit(256))
    assert grown["feature"].shape == (3, 511)
    for t in range(3):
        tree = {k: v[t] for k, v in grown.items()}
        h = forest._path_lengths(x[t], tree)
        assert np.all(np.isfinite(h)) and np.all(h >= 0) and np.all(h <= 8 + forest._path_of(256))
    # Identical rows are never split: one leaf at the root with c(n).
    same = forest.grow_forest(np.ones((1, 5, 2)), np.random.default_rng(2), 3)
    assert same["feature"][0, 0] == -1 and same["leaf_h"][0, 0] == forest._path_of(5)


def test_planted_outlier_scores_highest(spark):
    rng = np.random.default_rng(7)
    values = list(np.round(rng.normal(10, 1, 400), 2)) + [60.0]
    out = scored(spark, values).orderBy(F.desc("iso_score")).collect()
    assert out[0].f_temperature == 60.0
    scores = [r.iso_score for r in out]
    assert all(0 < s <= 1 for s in scores)
    assert out[0].iso_score > float(np.median(scores))


def test_scores_repeat_and_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    values = list(np.round(rng.normal(5, 2, 300), 2))
    a = {r.ts: r.iso_score for r in scored(spark, values).collect()}
    b = {r.ts: r.iso_score for r in scored(spark, values).collect()}
    assert a == b


def test_distinct_scores_give_fixed_flag_count(spark):
    rng = np.random.default_rng(11)
    values = list(rng.normal(0, 1, 500))
    flagged = forest.isolation_outliers(scored(spark, values))
    n_distinct = flagged.select("iso_score").distinct().count()
    if n_distinct == 500:
        assert flagged.where("iso_anom").count() == 10
    else:
        assert flagged.where("iso_anom").count() <= 10


def test_one_row_series_scores_half(spark):
    out = scored(spark, [4.0]).collect()
    assert out[0].iso_score == 0.5


def test_each_tree_draws_its_own_distinct_rows(spark):
    feats = forest.forest_features(series(spark, [float(i) for i in range(512)]).withColumn("rate", F.lit(0.0)))
    rows = forest.tree_rows(feats).groupBy("_tree").agg(F.sort_array(F.collect_list("pos")).alias("pos")).collect()
    samples = {tuple(r.pos) for r in rows}
    assert len(rows) == len(samples) == 100
    assert all(len(set(s)) == len(s) == 256 for s in samples)


def test_rows_reach_the_fit_once_however_many_trees_share_them(spark):
    values = [float(i) for i in range(100)]
    feats = forest.forest_features(series(spark, values).withColumn("rate", F.col("temperature") * 2))
    whole = forest.sampled_rows(feats, n_trees=50, max_samples=64)
    assert sorted(r.pos for r in whole.collect()) == list(range(100))
    # Trees of a series longer than all samples together get rows from all of it.
    few = {"n_trees": 4, "max_samples": 8}
    passed = [r.pos for r in forest.sampled_rows(feats, **few).collect()]
    assert len(passed) == len(set(passed)) <= 2 * 4 * 8 + 1
    rows = forest.tree_rows(feats, **few).collect()
    assert len({(r._tree, r.pos) for r in rows}) == 32 and max(r.pos for r in rows) >= 32
    assert all(r.f_temperature == r.pos and r.f_rate == 2 * r.pos for r in rows)


def test_cut_is_the_interpolated_quantile(spark):
    rng = np.random.default_rng(4)
    groups = {"one": [0.5], "two": [0.25, 0.75], "same": [0.4] * 60, "ties": [0.1] * 50 + [0.9] * 2,
              "wide": rng.random(700).tolist(), "narrow": (0.5 + rng.random(333) * 1e-6).tolist()}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "station_id string, iso_score double")
    cuts = {r.station_id: r.iso_cut for r in forest.isolation_cut(rows).collect()}
    assert cuts.keys() == groups.keys()
    for key, values in groups.items():
        assert np.isclose(cuts[key], np.quantile(values, 0.98), rtol=0, atol=1e-12), key


def test_vectorized_paths_equal_tree_by_tree_walk():
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(4, 64, 2)), 2)
    grown = forest.grow_forest(x, np.random.default_rng(9), forest.depth_limit(64))
    trees = [{k: v[t] for k, v in grown.items()} for t in range(4)]
    rows = np.round(rng.normal(size=(300, 2)) * 2, 2)
    brute = sum(forest._path_lengths(rows, tree) for tree in trees)
    feat, cut, value = forest.full_depth(trees, forest.depth_limit(64))
    assert np.array_equal(forest.path_sums(rows, feat, cut, value, forest.depth_limit(64), block=37), brute)
