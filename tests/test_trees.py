"""Tree learners on sparse features."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tagsift.operators import models, trees


def labelled_vectors(spark, n_rows=400, size=30, seed=1):
    """Random counts; feature 0 has more values than bins, and some vectors are dense."""
    rng, rows = random.Random(seed), []
    for i in range(n_rows):
        counts = {0: float(rng.randrange(60))} | {rng.randrange(1, size): float(rng.randrange(4)) for _ in range(8)}
        label = int(counts[0] > 35 or counts.get(3, 0) > 1 or rng.random() < 0.1)
        vector = Vectors.sparse(size, counts)
        rows.append((i, Vectors.dense(vector.toArray()) if i % 7 == 0 else vector, label))
    return spark.createDataFrame(rows, ["id", "counts", "label"])


def structure(fitted) -> str:
    return fitted.toDebugString.split("\n", 1)[1]


@pytest.mark.parametrize("overrides", [{}, {"maxDepth": 3, "maxBins": 8}, {"maxDepth": 0}])
def test_decision_tree_equals_that_of_mllib(spark, overrides):
    rows = labelled_vectors(spark)
    fitted = models.fit_model(rows, models.DECISION_TREE, "counts", overrides=overrides)
    estimator = models.make_classifier(models.DECISION_TREE, "counts", "_fit_label", overrides)
    expected = estimator.fit(models.binary_label(rows, "label", "_fit_label"))
    assert structure(fitted) == structure(expected)
    assert fitted.featureImportances.toArray() == pytest.approx(expected.featureImportances.toArray())


@pytest.mark.parametrize("model", models.TREE_MODELS)
def test_work_follows_the_stored_entries_and_not_the_number_of_features(spark, model):
    """A number for every row and feature would take 80 GB here."""
    size = 10_000_000
    vectors = [(i, Vectors.sparse(size, {i % 2: 1.0, 5 + i % 50: 2.0}), i % 2) for i in range(2000)]
    rows = spark.createDataFrame(vectors, ["id", "counts", "label"])
    fitted = models.fit_model(rows, model, "counts", keys=("id",))
    assert fitted.numFeatures == size
    if model == models.DECISION_TREE:
        assert models.predict(fitted, rows, ()).where("prediction != label").count() == 0


def test_forest_does_not_depend_on_layout_and_can_be_saved(spark, tmp_path):
    rows = labelled_vectors(spark)
    fitted = models.fit_model(rows, models.RANDOM_FOREST, "counts", keys=("id",))
    again = models.fit_model(rows.repartition(3).orderBy(F.desc("id")), models.RANDOM_FOREST, "counts", keys=("id",))
    assert structure(fitted) == structure(again)
    assert fitted.getNumTrees == 20 and len({tree.toDebugString.split("\n", 1)[1] for tree in fitted.trees}) > 10

    predicted = sorted(models.predict(fitted, rows, ("id",)).collect())
    assert sum(r.label == r.prediction for r in predicted) > 300
    fitted.write().save(f"{tmp_path}/forest")
    loaded = RandomForestClassificationModel.load(f"{tmp_path}/forest")
    assert sorted(models.predict(loaded, rows, ("id",)).collect()) == predicted


def test_tree_without_a_useful_split_is_a_leaf(spark, tmp_path):
    rows = spark.createDataFrame([(Vectors.sparse(3, {}), 1), (Vectors.sparse(3, {}), 0), (Vectors.sparse(3, {}), 1)], ["counts", "label"])
    fitted = models.fit_model(rows, models.DECISION_TREE, "counts")
    assert fitted.numNodes == 1
    fitted.write().save(f"{tmp_path}/tree")
    loaded = DecisionTreeClassificationModel.load(f"{tmp_path}/tree")
    assert [r.prediction for r in models.predict(loaded, rows, ()).collect()] == [1, 1, 1]


def test_each_level_takes_one_pass_over_the_rows(spark):
    passes = spark.sparkContext.accumulator(0)

    def counted(batches):
        passes.add(1)
        yield from batches

    rows = spark.createDataFrame([([0], 1), ([1], 0), ([0, 1], 1), ([], 0)] * 5, "steps array<int>, label int").coalesce(1)
    steps = trees.Steps(np.array([0, 1]), np.array([0.5, 0.5]))
    grown = trees.grow(rows.mapInArrow(counted, rows.schema), steps, n_features=2, n_trees=1, depth=1, seed=1)
    assert grown[0][1]["cut"] == 0 and grown[0][3]["counts"] == (0, 10)
    assert passes.value == 1


def test_rows_reach_the_same_nodes_as_by_walking_each_tree():
    rng = np.random.default_rng(5)
    features = np.sort(rng.integers(0, 12, 40))
    steps = trees.Steps(features, rng.random(40))
    cuts = np.full((4, 16), -1)
    cuts[:, 1:8] = rng.integers(0, 40, (4, 7))
    cuts[1, 2] = cuts[2, 1] = -1
    # at most one step for each feature, as encoded rows have
    lists = [[int(rng.choice(np.flatnonzero(features == f))) for f in np.unique(features) if rng.random() < 0.5] for _ in range(50)]
    found = trees.nodes_of_rows(cuts, steps.ends, np.concatenate(lists).astype(int), np.repeat(np.arange(50), [len(x) for x in lists]), 50)
    for i, held in enumerate(lists):
        for tree in range(4):
            node = 1
            while node < 16 and cuts[tree, node] >= 0:
                cut = cuts[tree, node]
                node = 2 * node + any(s >= cut and features[s] == features[cut] for s in held)
            assert found[i, tree] == node
