"""Decision trees and random forests on sparse feature vectors.

A comment holds a few dozen of 20,000 terms.  MLlib's tree learners store and count
every term of every row; here only the stored entries count, and the rest follows from
the totals of each node.  The trees are of the same kind (Gini impurity, at most
``maxDepth`` levels and ``maxBins`` bins; forests draw rows with replacement and look at
a random set of features in each node), and the fitted models are MLlib's own.

Each feature has up to ``maxBins - 1`` thresholds.  All thresholds are numbered by
feature and value, and an entry is stored as the number of the highest one that it
exceeds, its step.  Entries that exceed none go left at every split, as absent ones do.
A level of all trees takes one pass over the rows: tasks add up classes by node and
step, and Spark finds each node's best split from the sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsift.operators.layout import persist, spread

#: Settings that these learners know, besides those of all presets.
SETTINGS = frozenset({"maxDepth", "maxBins", "numTrees", "seed"})
#: Tasks over which rows are dealt out; more suit larger exports.
TREE_PARTITIONS = 32
#: Nodes of a lower impurity are pure.
PURE = 2.0**-52


def thresholds(values: list[float], counts: list[int], most: int) -> list[float]:
    """At most ``most`` thresholds between ascending values, with about as many rows between any two."""
    middles = [(a + b) / 2 for a, b in zip(values, values[1:])]
    if len(middles) <= most:
        return middles
    stride = sum(counts) / (most + 1)
    found, seen, target = [], counts[0], stride
    for middle, n in zip(middles, counts[1:]):
        if abs(seen - target) < abs(seen + n - target):
            found.append(middle)
            target += stride
        seen += n
    return found


@dataclass
class Steps:
    """All thresholds by feature and value, and where those of the same feature start and end."""

    features: np.ndarray
    values: np.ndarray
    starts: np.ndarray = field(init=False)
    ends: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.starts = np.searchsorted(self.features, self.features, "left")
        self.ends = np.searchsorted(self.features, self.features, "right")

    def find(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The highest threshold of its feature that each value exceeds, or -1."""
        if not len(self.features):
            return np.full(len(features), -1)
        # complex numbers are ordered by their real part, then by the other
        step = np.searchsorted(self.features + 1j * self.values, features + 1j * values) - 1
        return np.where((step >= 0) & (self.features[step] == features), step, -1)


def find_steps(found: DataFrame, n_rows: int, most: int) -> Steps:
    """Thresholds of all features from the number of rows (``n``) by ``feature`` and ``value``, without zeros."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, chosen = [], []
            for row in batch.to_pylist():
                values, counts = ([e[c] for e in row["found"]] for c in ("value", "n"))
                if values[0] < 0:
                    raise ValueError("features must not be negative")
                if n_rows > sum(counts):
                    values, counts = [0.0, *values], [n_rows - sum(counts), *counts]
                cuts = thresholds(values, counts, most)
                features += [row["feature"]] * len(cuts)
                chosen += cuts
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.int32()), pa.array(chosen, pa.float64())], ["feature", "value"])

    by_feature = found.groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("value", "n"))).alias("found"))
    table = by_feature.mapInArrow(choose, "feature int, value double").toPandas().sort_values(["feature", "value"])
    return Steps(table["feature"].to_numpy(np.int64), table["value"].to_numpy(float))


def encode(rows: DataFrame, steps: Steps) -> DataFrame:
    """Rows with the steps of their entries (``steps``) in place of ``indices`` and ``values``."""
    others = [c for c in rows.columns if c not in ("indices", "values")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, values = batch.column(0), batch.column(1)
            found = steps.find(indices.flatten().to_numpy(), values.flatten().to_numpy())
            before = np.concatenate([[0], np.cumsum(found >= 0)])
            ends = before[np.concatenate([[0], np.cumsum(indices.value_lengths().to_numpy())])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[found >= 0], pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, *batch.columns[2:]], ["steps", *others])

    schema = ", ".join(["steps array<int>", *[f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others]])
    return rows.select("indices", "values", *others).mapInArrow(find, schema)


def nodes_of_rows(cuts: np.ndarray, ends: np.ndarray, step: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """The node that each of ``n`` rows has reached in each tree.

    ``cuts`` holds the threshold at which each tree's nodes split, or -1.  The root is
    node 1, the children of node i are 2i and 2i + 1.
    """
    node = np.ones((n, len(cuts)), np.int64)
    used = np.unique(cuts[cuts >= 0])
    if not len(used):
        return node
    # a step exceeds those used thresholds of its feature that come up to it
    every = np.arange(len(ends))
    low, high = np.searchsorted(ends[used], every, "right"), np.searchsorted(used, every, "right")
    exceeded = (high - low)[step]
    before = np.cumsum(exceeded) - exceeded
    right = np.zeros((n, len(used)), bool)
    right[np.repeat(row, exceeded), np.arange(exceeded.sum()) + np.repeat(low[step] - before, exceeded)] = True
    tree, place = np.arange(len(cuts)), np.searchsorted(used, cuts)
    for _ in range(int(np.log2(cuts.shape[1]))):
        goes_right = right[np.arange(n)[:, None], place[tree, node]]
        node = np.where(cuts[tree, node] >= 0, 2 * node + goes_right, node)
    return node


def class_sums(
    rows: DataFrame, steps: Steps, cuts: np.ndarray, open_nodes: np.ndarray, chosen: list[np.ndarray] | None, seed: int
) -> DataFrame:
    """Rows of each class (``n0``, ``n1``) by open node, feature and step; step -1 holds the whole node.

    ``open_nodes`` has a tree and a node in each row.  ``chosen`` are the features that
    each may split on; None stands for all.
    """
    n_steps, n_trees = len(steps.features), len(cuts)
    slots = np.full(cuts.shape, -1)
    slots[open_nodes[:, 0], open_nodes[:, 1]] = np.arange(len(open_nodes))
    if chosen is None:
        n_pairs = len(open_nodes) * n_steps
    else:  # by step, so that each step's nodes lie together
        pairs = [np.flatnonzero(np.isin(steps.features, features)) for features in chosen]
        pair_slot, pair_step = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs]), np.concatenate(pairs)
        order = np.argsort(pair_step, kind="stable")
        pair_slot, pair_step = pair_slot[order], pair_step[order]
        first, n_pairs = np.searchsorted(pair_step, np.arange(n_steps + 1)), len(pair_step)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sums = np.zeros(2 * n_pairs, np.int64)
        totals = np.zeros(2 * len(open_nodes), np.int64)

        def add(to: np.ndarray, place: np.ndarray, label: np.ndarray, times: np.ndarray) -> None:
            to += np.bincount(2 * place + label, times, len(to)).astype(np.int64)

        for batch in batches:
            n, lists = batch.num_rows, batch.column(0)
            step, row = lists.flatten().to_numpy(), np.repeat(np.arange(n), lists.value_lengths().to_numpy())
            label = batch.column(1).to_numpy()
            times = draws.poisson(1.0, (n, n_trees)) if n_trees > 1 else np.ones((n, 1), np.int64)
            node = nodes_of_rows(cuts, steps.ends, step, row, n)
            for tree in range(n_trees):
                slot = slots[tree, node[:, tree]]
                here = slot >= 0
                add(totals, slot[here], label[here], times[here, tree])
                if chosen is None:
                    held = here[row]
                    of = row[held]
                    add(sums, slot[of] * n_steps + step[held], label[of], times[of, tree])
            if chosen is not None:
                repeats = first[step + 1] - first[step]
                of = np.repeat(row, repeats)
                pair = np.arange(len(of)) + np.repeat(first[step] - np.cumsum(repeats) + repeats, repeats)
                tree, wanted = open_nodes[pair_slot[pair]].T
                here = node[of, tree] == wanted
                add(sums, pair[here], label[of[here]], times[of[here], tree[here]])

        seen = np.flatnonzero(sums.reshape(-1, 2).any(axis=1))
        slot, step = np.divmod(seen, max(n_steps, 1)) if chosen is None else (pair_slot[seen], pair_step[seen])
        whole = np.arange(len(open_nodes))
        columns = {
            "slot": np.concatenate([whole, slot]),
            "feature": np.concatenate([np.full(len(whole), -1), steps.features[step]]),
            "step": np.concatenate([np.full(len(whole), -1), step]),
            "n0": np.concatenate([totals[::2], sums[::2][seen]]),
            "n1": np.concatenate([totals[1::2], sums[1::2][seen]]),
        }
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns))

    counted = rows.select("steps", "label").mapInArrow(count, "slot bigint, feature bigint, step bigint, n0 bigint, n1 bigint")
    return counted.groupBy("slot", "feature", "step").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def _gini(n0: Column, n1: Column) -> Column:
    shares = [F.try_divide(n, n0 + n1) for n in (n0, n1)]
    return F.lit(1.0) - shares[0] * shares[0] - shares[1] * shares[1]


def best_splits(sums: DataFrame) -> DataFrame:
    """For each open node its rows by class (``t0``, ``t1``) and its ``best`` split, null if there is none.

    A split sends the rows of a step and all higher ones of the feature right.  Ties go
    to the lowest feature and threshold.
    """
    feature = Window.partitionBy("slot", "feature").orderBy("step")
    higher = feature.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    right = sums.where("step >= 0").select(
        "slot", "feature", "step", F.lag("step").over(feature).alias("below"), *[F.sum(c).over(higher).alias(c) for c in ("n0", "n1")]
    )
    whole = sums.where("step < 0").select("slot", F.col("n0").alias("t0"), F.col("n1").alias("t1"))
    joined = whole.join(right, "slot", "left")
    l0, l1, r0, r1 = F.col("t0") - F.col("n0"), F.col("t1") - F.col("n1"), F.col("n0"), F.col("n1")
    n = F.col("t0") + F.col("t1")
    gain = _gini(F.col("t0"), F.col("t1")) - F.try_divide(l0 + l1, n) * _gini(l0, l1) - F.try_divide(r0 + r1, n) * _gini(r0, r1)
    split = F.struct(gain.alias("gain"), (-F.col("feature")).alias("order"), (-F.col("step")).alias("step"), "below", "n0", "n1")
    return joined.groupBy("slot", "t0", "t1").agg(F.max(F.when((l0 + l1 > 0) & (r0 + r1 > 0), split)).alias("best"))


def grow(rows: DataFrame, steps: Steps, n_features: int, n_trees: int, depth: int, seed: int) -> list[dict[int, dict]]:
    """Grow all trees level by level: each tree's nodes by number, with their rows by class and their split."""
    cuts = np.full((n_trees, 2 ** (depth + 1)), -1)
    trees: list[dict[int, dict]] = [{} for _ in range(n_trees)]
    open_nodes = [(tree, 1) for tree in range(n_trees)]
    rng = np.random.default_rng(seed)
    n_chosen = math.ceil(math.sqrt(n_features))
    for level in range(max(depth, 1)):
        chosen = [rng.choice(n_features, n_chosen, replace=False) for _ in open_nodes] if n_trees > 1 else None
        # kept, since the splits need them twice and each time would take a pass over all rows
        sums = persist(class_sums(rows, steps, cuts, np.array(open_nodes), chosen, seed))
        found = best_splits(sums).collect()
        sums.unpersist()
        children = []
        for r in sorted(found, key=lambda r: r.slot):
            tree, node = open_nodes[r.slot]
            trees[tree].setdefault(node, {"counts": (r.t0, r.t1)})
            if r.best is None or r.best.gain <= 0 or level == depth:
                continue
            below = r.best.below
            cut = int(steps.starts[-r.best.step] if below is None else below + 1)
            cuts[tree, node] = cut
            trees[tree][node] |= {"gain": r.best.gain, "cut": cut}
            right = (r.best.n0, r.best.n1)
            for child, counts in ((2 * node, (r.t0 - right[0], r.t1 - right[1])), (2 * node + 1, right)):
                trees[tree][child] = {"counts": counts}
                if _impurity(counts) >= PURE:
                    children.append((tree, child))
        open_nodes = children
        if not open_nodes:
            break
    return trees


def _impurity(counts: tuple[int, int]) -> float:
    return 1.0 - sum((n / max(sum(counts), 1)) ** 2 for n in counts)


def _java_node(gateway, nodes: dict[int, dict], steps: Steps, number: int = 1) -> tuple:
    """A node with all below it as MLlib's own, and whether it is a leaf; two leaves that agree become one."""
    node, spark_ml = nodes[number], gateway.jvm.org.apache.spark
    counts = gateway.new_array(gateway.jvm.double, 2)
    counts[0], counts[1] = map(float, node["counts"])
    stats = spark_ml.mllib.tree.impurity.GiniCalculator(counts, sum(node["counts"]))
    prediction, impurity = float(node["counts"][1] > node["counts"][0]), _impurity(node["counts"])
    tree = spark_ml.ml.tree
    if "cut" in node:
        left, right = (_java_node(gateway, nodes, steps, 2 * number + side) for side in (0, 1))
        if not (left[1] and right[1] and left[0].prediction() == right[0].prediction()):
            split = tree.ContinuousSplit(int(steps.features[node["cut"]]), float(steps.values[node["cut"]]))
            return tree.InternalNode(prediction, impurity, node["gain"], left[0], right[0], split, stats), False
    return tree.LeafNode(prediction, impurity, stats), True


def fit_trees(train: DataFrame, estimator, keys: tuple[str, ...] = (), partitions: int = TREE_PARTITIONS):
    """Fit MLlib's decision tree or random forest ``estimator`` for labels 0 and 1 on features of at least 0.

    Forests draw rows at random in each task.  With ``keys``, rows are dealt out by them,
    so the draws don't depend on the layout of the input.
    """
    vector = F.unwrap_udt(estimator.getFeaturesCol())
    indices = F.coalesce(vector["indices"], F.transform(vector["values"], lambda _, i: i))
    label = F.col(estimator.getLabelCol()).cast("int").alias("label")
    first = train.select(F.coalesce(vector["size"], F.size(vector["values"]))).first()
    if first is None:
        raise ValueError("tree learners need at least one training row")

    # an entry of no feature counts the rows
    features, values = F.concat(indices, F.array(F.lit(-1))), F.concat(vector["values"], F.array(F.lit(1.0)))
    entries = F.arrays_zip(features.alias("feature"), values.alias("value"))
    found = train.select(F.explode_outer(entries).alias("e")).where("e.value != 0").groupBy("e.feature", "e.value")
    found = persist(found.agg(F.count(F.lit(1)).alias("n")))
    n_rows = found.where("feature < 0").first()["n"]
    steps = find_steps(found.where("feature >= 0"), n_rows, min(estimator.getMaxBins(), n_rows) - 1)
    found.unpersist()

    key_columns = [F.col(k).alias(f"key{i}") for i, k in enumerate(keys)]
    rows = encode(train.select(indices.alias("indices"), vector["values"].alias("values"), label, *key_columns), steps)
    if keys:
        rows = spread(rows, *[f"key{i}" for i in range(len(keys))], "label", "steps", partitions=partitions)
    rows = persist(rows.select("steps", "label"))
    is_forest = estimator.hasParam("numTrees")
    n_trees = estimator.getNumTrees() if is_forest else 1
    trees = grow(rows, steps, first[0], n_trees, estimator.getMaxDepth(), estimator.getSeed())
    rows.unpersist()

    gateway = train.sparkSession.sparkContext._gateway
    classes = gateway.jvm.org.apache.spark.ml.classification
    kind = classes.DecisionTreeClassificationModel
    fitted = [kind(f"{estimator.uid}_{i}", _java_node(gateway, nodes, steps)[0], first[0], 2) for i, nodes in enumerate(trees)]
    if is_forest:
        forest = gateway.new_array(kind, n_trees)
        for i, tree in enumerate(fitted):
            forest[i] = tree
        fitted = [classes.RandomForestClassificationModel(estimator.uid, forest, first[0], 2)]
    return estimator._copyValues(estimator._create_model(fitted[0]))
