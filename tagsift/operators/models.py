"""The five classifiers, their preset settings, and tables of fitted state.

Every classifier is a Spark MLlib model, fitted on a DataFrame of feature vectors by
MLlib's estimator or, for trees, by :mod:`tagsift.operators.trees`; only the fitted state (bounded by the vocabulary size) comes
back to the driver.  The label column is given binary nominal metadata so
the tree and linear models always know both classes; naive Bayes, which
counts the classes it sees, gets an all but weightless row of each.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.operators.layout import spread
from tagsift.operators.trees import SETTINGS, TREE_PARTITIONS, fit_trees

NAIVE_BAYES = "naive_bayes"
LOGISTIC_REGRESSION = "logistic_regression"
LINEAR_SVC = "linear_svc"
DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
MODELS = (NAIVE_BAYES, LOGISTIC_REGRESSION, LINEAR_SVC, DECISION_TREE, RANDOM_FOREST)
TREE_MODELS = (DECISION_TREE, RANDOM_FOREST)

COUNT = "count"
TFIDF = "tfidf"
FEATURISERS = (COUNT, TFIDF)

# Seeds of the tree learners: the values the JVM estimators use when none is
# set (the hash code of their class names), so runs match JVM jobs that leave
# the seed unset.
DECISION_TREE_SEED = 159147643
RANDOM_FOREST_SEED = 207336481

# Default settings per classifier; the job-level presets of this library.
PRESETS: dict[str, dict[str, Any]] = {
    NAIVE_BAYES: {"smoothing": 1.0, "modelType": "multinomial"},
    LOGISTIC_REGRESSION: {"maxIter": 10, "regParam": 0.3, "elasticNetParam": 0.8},
    LINEAR_SVC: {"maxIter": 10, "regParam": 0.1},
    DECISION_TREE: {"maxDepth": 5, "maxBins": 32, "seed": DECISION_TREE_SEED},
    RANDOM_FOREST: {
        "numTrees": 20,
        "maxDepth": 5,
        "maxBins": 32,
        "featureSubsetStrategy": "auto",
        "seed": RANDOM_FOREST_SEED,
    },
}

_ESTIMATORS = {
    NAIVE_BAYES: NaiveBayes,
    LOGISTIC_REGRESSION: LogisticRegression,
    LINEAR_SVC: LinearSVC,
    DECISION_TREE: DecisionTreeClassifier,
    RANDOM_FOREST: RandomForestClassifier,
}

BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def make_classifier(
    model: str,
    features_col: str = "features",
    label_col: str = "label",
    overrides: Mapping[str, Any] | None = None,
):
    """An unfitted MLlib estimator with the preset settings of ``model``."""
    if model not in _ESTIMATORS:
        raise ValueError(f"unknown model {model!r}; choose one of {MODELS}")
    params = dict(PRESETS[model])
    params.update(overrides or {})
    return _ESTIMATORS[model](featuresCol=features_col, labelCol=label_col, **params)


def binary_label(df: DataFrame, label_col: str = "label", out_col: str = "label") -> DataFrame:
    """Label as a double column that declares the two classes 0 and 1."""
    return df.withColumn(
        out_col, F.col(label_col).cast("double").alias(out_col, metadata=BINARY_LABEL_METADATA)
    )


def fit_model(
    train: DataFrame,
    model: str,
    features_col: str,
    label_col: str = "label",
    overrides: Mapping[str, Any] | None = None,
    keys: tuple[str, ...] = (),
    partitions: int = TREE_PARTITIONS,
):
    """Fit ``model`` on rows with a feature vector and a 0/1 label.

    Tree learners deal out their rows by ``keys`` over ``partitions`` tasks.  With the
    settings in ``trees.SETTINGS`` they count stored entries only; others are left to
    MLlib's own learners, which hold a number for every row and feature.
    """
    estimator = make_classifier(model, features_col, "_fit_label", overrides)
    if model in TREE_MODELS:
        if SETTINGS.issuperset(overrides or {}):
            return fit_trees(binary_label(train, label_col, "_fit_label"), estimator, keys, partitions)
        train = spread(train.select(*keys, features_col, label_col), *keys, partitions=partitions) if keys else train
    if model == NAIVE_BAYES:
        train = _with_both_classes(train.select(features_col, label_col), features_col, label_col)
        estimator.setWeightCol("_weight")
    return estimator.fit(binary_label(train, label_col, "_fit_label"))


def _with_both_classes(train: DataFrame, features_col: str, label_col: str) -> DataFrame:
    """Training rows of weight 1 and, for each class, an empty row of no weight to speak of.

    Naive Bayes sizes its classes from the labels it sees.  The empty rows make
    it see both, so a class without rows gets its smoothed values; they are too
    light to change any sum.
    """
    vector = F.unwrap_udt(features_col)
    first = train.select(F.coalesce(vector["size"], F.size(vector["values"]))).first()
    size = first[0] if first else 1  # without rows there is no vocabulary either
    empty = train.sparkSession.createDataFrame(
        [(Vectors.sparse(size, {}), label, 1e-300) for label in (0, 1)], [features_col, label_col, "_weight"]
    )
    return train.withColumn("_weight", F.lit(1.0)).unionByName(empty)


def naive_bayes_from_sums(spark: SparkSession, term_sums: list[np.ndarray], n_rows: list[int], features_col: str = "counts"):
    """Naive Bayes from each class's summed term counts and number of rows.

    A class is stated as one row that holds all its counts and an empty one that
    weighs as much as the others, which gives the same sums as the rows themselves.
    """
    size = max(len(term_sums[0]), 1)
    empty, rows = Vectors.sparse(size, {}), []
    for label, (sums, n) in enumerate(zip(term_sums, n_rows)):
        if n > 0:
            rows.append((Vectors.dense(sums) if len(sums) else empty, label, 1.0))
        if n != 1:
            rows.append((empty, label, n - 1.0 if n else 1e-300))
    train = spark.createDataFrame(rows, [features_col, "label", "_weight"]).coalesce(1)
    estimator = make_classifier(NAIVE_BAYES, features_col, "_fit_label").setWeightCol("_weight")
    return estimator.fit(binary_label(train, "label", "_fit_label"))


def predict(fitted, df: DataFrame, keep: tuple[str, ...], label_col: str = "label") -> DataFrame:
    """Score rows: ``keep`` columns, label, integer prediction and P(class 1).

    ``p_positive`` is null for models without probabilities (the linear SVM).
    """
    scored = fitted.transform(df)
    cols = [*keep, F.col(label_col).cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")]
    if "probability" in scored.columns:
        cols.append(F.get(vector_to_array("probability"), 1).alias("p_positive"))
    else:
        cols.append(F.lit(None).cast("double").alias("p_positive"))
    return scored.select(*cols)


def add_prediction(fitted, df: DataFrame, out_col: str) -> DataFrame:
    """Rows with the predicted class in ``out_col`` and nothing else, so many models can judge the same rows."""
    quiet = fitted.copy({fitted.predictionCol: out_col, fitted.rawPredictionCol: ""})
    if fitted.hasParam("probabilityCol"):
        quiet = quiet.copy({quiet.probabilityCol: ""})
    return quiet.transform(df)


def _term_table(spark: SparkSession, terms: list[str], columns: dict[str, list]) -> DataFrame:
    """One row per term index from parallel per-term lists.

    The lists travel as one row of arrays and are exploded by Spark, which
    is far cheaper than shipping one Python tuple per term.
    """
    names = ["term", *columns]
    row = spark.createDataFrame(
        [(terms, *[[float(v) for v in vals[: len(terms)]] for vals in columns.values()])],
        ", ".join(["term array<string>", *[f"{c} array<double>" for c in columns]]),
    )
    entries = F.arrays_zip(*names)
    return row.select(F.posexplode(entries).alias("term_index", "e")).select(
        F.col("term_index").cast("int"), *[F.col(f"e.{c}").alias(c) for c in names]
    )


def naive_bayes_weights(spark: SparkSession, fitted, terms: list[str]) -> DataFrame:
    """Naive Bayes log priors (term null) and log term likelihoods per class."""
    pi = fitted.pi.toArray()
    theta = fitted.theta.toArray()
    per_term = _term_table(spark, terms, {f"w{c}": list(theta[c]) for c in range(len(pi))})
    likelihoods = per_term.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("class"), F.col("term"), F.col(f"w{c}").alias("log_weight"))
                    for c in range(len(pi))
                ]
            )
        )
    )
    priors = spark.createDataFrame(
        [(c, None, float(pi[c])) for c in range(len(pi))], "class int, term string, log_weight double"
    )
    return priors.unionByName(likelihoods)


def linear_coefficients(
    spark: SparkSession, fitted, terms: list[str], nonzero_only: bool = False
) -> DataFrame:
    """Intercept (term null, index -1) and per-term coefficients of a linear model."""
    coef = fitted.coefficients.toArray()
    intercept = spark.createDataFrame([(-1, None, float(fitted.intercept))], "term_index int, term string, coefficient double")
    per_term = _term_table(spark, terms, {"coefficient": list(coef)})
    if nonzero_only:
        per_term = per_term.where(F.col("coefficient") != 0.0)
    return intercept.unionByName(per_term)


def feature_importances(spark: SparkSession, fitted, terms: list[str]) -> DataFrame:
    """Non-zero feature importances of a tree model, by term."""
    imp = fitted.featureImportances.toArray()
    rows = [(int(i), terms[int(i)], float(imp[i])) for i in np.flatnonzero(imp)]
    return spark.createDataFrame(rows, "term_index int, term string, importance double")


def tree_nodes(spark: SparkSession, fitted, terms: list[str]) -> DataFrame:
    """The nodes of a fitted decision tree, in pre-order.

    One row per node: node_id, depth, is_leaf, split term and threshold (an
    instance goes left when its value is at most the threshold), prediction,
    impurity and the class distribution.  A depth-5 tree has at most 63 nodes.
    """
    root = fitted._call_java("rootNode")
    rows: list[tuple] = []

    def visit(node, depth: int) -> None:
        node_id = len(rows)
        is_leaf = node.getClass().getSimpleName() == "LeafNode"
        stats = list(node.impurityStats().stats())
        if is_leaf:
            rows.append((node_id, depth, True, None, None, None, float(node.prediction()), float(node.impurity()), stats))
            return
        split = node.split()
        feature = int(split.featureIndex())
        threshold = float(split.threshold())
        rows.append(
            (node_id, depth, False, feature, terms[feature], threshold, float(node.prediction()), float(node.impurity()), stats)
        )
        visit(node.leftChild(), depth + 1)
        visit(node.rightChild(), depth + 1)

    visit(root, 0)
    schema = T.StructType(
        [
            T.StructField("node_id", T.IntegerType()),
            T.StructField("depth", T.IntegerType()),
            T.StructField("is_leaf", T.BooleanType()),
            T.StructField("term_index", T.IntegerType()),
            T.StructField("term", T.StringType()),
            T.StructField("threshold", T.DoubleType()),
            T.StructField("prediction", T.DoubleType()),
            T.StructField("impurity", T.DoubleType()),
            T.StructField("class_counts", T.ArrayType(T.DoubleType())),
        ]
    )
    return spark.createDataFrame([tuple(r) for r in rows], schema)
