"""Forests on made-up rows: one growth serves every depth and leaf size."""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.operators import forest, models

NAMES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.standard_normal((2000, 3)), rng.integers(0, 4, 2000)])
    y = (x[:, 0] + (x[:, 3] > 1) + 0.3 * rng.standard_normal(2000) > 0.5).astype(int)
    data = [(*map(float, r), int(label), i % 5) for i, (r, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "a double, b double, c double, d double, vd int, fold int").repartition(3).persist()


def test_a_search_takes_few_passes_and_marks_the_best_setting(spark, rows):
    context = spark.sparkContext
    context.setJobGroup("forest search", "")
    found, best, model = models.grid_search(rows, NAMES, "vd", "fold", trees=20)
    jobs = context.statusTracker().getJobIdsForGroup("forest search")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 60  # 45 forests, each fitted on its own, take more than 200
    assert len(found) == 18 and found[best][3] == max(r[3] for r in found) > 0.85
    right = models.predict(model, rows, ["vd"]).where("prediction = vd").count()
    assert right / 2000 >= found[best][3] - 0.02


def test_shallow_forests_and_leaf_sizes_come_from_one_growth(rows):
    data = models.VectorAssembler(inputCols=NAMES, outputCol="features").transform(rows)
    blocks, edges = forest.prepared(data, "features", "vd", "fold")
    together = forest.grow(blocks, 4, 5, 5, 2, [1, 40], [0, forest.ALL_ROWS], seed=7)
    for fold, leaf, depth in ((0, 1, 3), (forest.ALL_ROWS, 40, 3), (0, 40, 5)):
        alone = forest.grow(blocks, 4, 5, depth, 2, [leaf], [fold], seed=7)[fold, leaf]
        same = together[fold, leaf].up_to(depth)
        # Random choices are drawn per node in order, so a shallow tree meets the same ones.
        assert (alone.feature == same.feature).all() and (alone.counts == same.counts).all()
    grown = together[0, 40]
    tree, node = np.nonzero(grown.feature >= 0)
    assert min(grown.counts[tree, 2 * node + side].sum(axis=1).min() for side in (1, 2)) >= 40
    assert (grown.counts[tree, 2 * node + 1] + grown.counts[tree, 2 * node + 2] == grown.counts[tree, node]).all()


def test_only_nodes_of_both_classes_are_counted(rows, monkeypatch):
    data = models.VectorAssembler(inputCols=NAMES, outputCol="features").transform(rows.selectExpr("a", "b", "c", "d", "int(d > 1) vd", "fold"))
    blocks, _ = forest.prepared(data, "features", "vd", "fold")
    counted, level_splits = [], forest._level_splits
    monkeypatch.setattr(forest, "_level_splits", lambda blocks, level, todo, *rest: counted.append(level) or level_splits(blocks, level, todo, *rest))
    grown = forest.grow(blocks, 4, 5, 5, 4, [1], [0, forest.ALL_ROWS], seed=7)
    assert counted == [0]  # the first split already parts the classes
    assert all((trees.feature[:, 0] == 3).all() and (trees.feature[:, 1:] < 0).all() for trees in grown.values())
    assert set(forest.accuracies(blocks, grown, [1, 3]).values()) == {1.0}


def test_alike_rows_are_held_once_with_their_number(spark):
    few = spark.range(3000).selectExpr("double(id % 4) a", "double(id % 2) b", "int(id % 4 = 3) vd", "int(id % 3) fold")
    data = models.VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(few)
    blocks, _ = forest.prepared(data, "features", "vd", "fold")
    held = [np.frombuffer(r.often, np.int64).reshape(len(r.y), -1) for r in blocks.collect()]
    assert np.concatenate(held).tolist() == [[250] * 3] * 4


def test_saved_forest_gives_the_same_probabilities(rows, tmp_path):
    model = models.forest_pipeline(NAMES, "vd", trees=10).fit(rows)
    loaded = models.load_model(models.save_model(model, str(tmp_path), "forest"))
    score = lambda m: sorted(map(tuple, models.predict(m, rows, NAMES).collect()))
    assert score(loaded) == score(model)


def test_few_values_are_all_told_apart():
    few, many = np.repeat([1.0, 2.0, 5.0], [990, 9, 1]), np.arange(1000.0)
    edges = forest.bin_edges(np.column_stack([few, many]))
    assert edges[0] == [1.5, 3.5] and len(edges[1]) == 31
    assert np.bincount(forest.binned(np.column_stack([few, many]), edges)[:, 1]).max() <= 33


def test_splits_between_leaves_of_one_class_are_pruned():
    trees = forest.Trees.stumps(1, 2)
    trees.feature[0, :3] = 0
    trees.counts[0] = [[10, 6], [9, 1], [1, 5], [5, 0], [4, 1], [1, 0], [0, 5]]
    assert trees.pruned().feature[0].tolist() == [0, -1, 0, -1, -1, -1, -1]
