"""Learned document quality: kernel ridge regression on text statistics, calibrated.

A handful of statistics describes each document.  Random Fourier features
approximate a Gaussian kernel over them, so ridge regression on the labels
needs only the normal equations, which tasks sum up over their own rows and
add together in two steps.  Isotonic regression then turns raw scores into
probabilities that never fall as the raw score rises.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.sources.storage import checkpointed

BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b"#*$%&|<>",
    b".,;:?",
    b"!",
    bytes(range(128, 256)),
]
N_STATISTICS = len(BYTE_CLASSES) + 6


def text_statistics(text: str | None) -> list[float]:
    """Shares of byte classes, and length, variety and repetition of words and lines."""
    text = text or ""
    data, words = text.encode(), text.split()
    lines = text.split("\n")
    n_bytes, n_words, n_distinct = max(len(data), 1), max(len(words), 1), len(set(words))
    shares = [(len(data) - len(data.translate(None, group))) / n_bytes for group in BYTE_CLASSES]
    return shares + [
        math.log1p(len(words)),
        n_distinct / n_words,
        math.log1p(n_distinct) / math.log1p(n_words),
        math.log1p(len(text) / n_words),
        len(set(lines)) / len(lines),
        math.log1p(n_words / len(lines)),
    ]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each input row as struct ``row`` next to its array of text ``statistics``.

    Null texts count as empty.
    """

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def statistics(texts: pa.Array) -> pa.Array:
        flat = [x for text in texts.to_pylist() for x in text_statistics(text)]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * N_STATISTICS
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.float32()))

    return docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        statistics(docs[text_col].cast("string")).alias("statistics"),
    )


@dataclass
class QualityModel:
    """Everything needed to score statistics: scaling, features, weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw_steps: np.ndarray | None = None
    probabilities: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = ((statistics - self.mean) / self.scale) @ self.directions + self.phases
        return np.c_[np.ones(len(waves)), np.cos(waves) * math.sqrt(2 / len(self.phases))]

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.raw_steps, self.probabilities)


def as_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, N_STATISTICS)


def summed_equations(labelled: DataFrame, model: QualityModel, reducers: int = 8) -> np.ndarray:
    """Sum over all rows of the features' and label's products, as one square matrix."""
    size = len(model.phases) + 2

    def by_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                x = np.c_[model.features(as_matrix(batch.column(0))), batch.column(1).to_numpy()]
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def by_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            for sums in batch.column(0):
                total += np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = labelled.select("statistics", F.col("label").cast("double")).mapInArrow(by_rows, "sums binary")
    few = parts.repartition(reducers).mapInArrow(by_sums, "sums binary").collect()
    return sum(np.frombuffer(r.sums) for r in few).reshape(size, size)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted least-squares fit that never falls: neighbours that do are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def fit_quality(
    labelled: DataFrame,
    n_features: int = 256,
    width: float = 3.0,
    ridge: float = 1e-3,
    steps: int = 1000,
    seed: int = 7,
) -> QualityModel | None:
    """Fit on all rows of ``statistics`` and ``label`` (0 or 1); None without any row.

    Only sums reach the driver: means, one matrix of normal equations, and
    label counts for each of ``steps`` equal steps of the raw score.
    """
    labelled = labelled.where("label is not null")
    columns = [F.col("statistics")[k].cast("double") for k in range(N_STATISTICS)]
    moments = labelled.select(F.count("*"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not moments[0]:
        return None
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.array(moments[1 : 1 + N_STATISTICS]),
        scale=np.maximum(moments[1 + N_STATISTICS :], 1e-3),
        directions=rng.normal(size=(N_STATISTICS, n_features)) / width,
        phases=rng.uniform(0, 2 * np.pi, n_features),
    )
    sums = summed_equations(labelled, model)
    penalty = ridge * moments[0] * np.eye(n_features + 1)
    penalty[0, 0] = 0
    model.weights = np.linalg.solve(sums[:-1, :-1] + penalty / n_features, sums[:-1, -1])

    @F.arrow_udf(T.IntegerType())
    def step(statistics: pa.Array) -> pa.Array:
        raw = model.raw(as_matrix(statistics)) if len(statistics) else np.empty(0)
        return pa.array(np.clip(np.floor((raw + 0.5) / 2 * steps), 0, steps - 1).astype(np.int32))

    counts = (
        labelled.select(step("statistics").alias("step"), "label")
        .groupBy("step")
        .agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
        .orderBy("step")
        .collect()
    )
    n, ones = (np.array([r[k] for r in counts], float) for k in ("n", "ones"))
    model.raw_steps = (np.array([r.step for r in counts]) + 0.5) * 2 / steps - 0.5
    model.probabilities = isotonic(ones / n, n)
    return model


def quality_score(model: QualityModel | None, statistics: Column) -> Column:
    """Probability of label 1; 0.5 for all rows if there was nothing to learn from."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf(T.DoubleType())
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(as_matrix(rows)) if len(rows) else [], pa.float64())

    return score(statistics)


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Each input row as struct ``row`` with ``score``, its probability of label 1.

    Learns from the documents that ``labels`` marks 0 or 1.  Only text is looked
    at: ids join labels, nothing else enters a score.  Null and empty texts are
    scored like others, rows with null ids too, but these have no label.
    Repeated rows are kept; labels given twice count twice; an empty table gives
    no rows; other columns, whatever their names, stay inside ``row``.
    """
    known = with_statistics(docs, text_col)
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    own = known.select(F.col("row")[id_col].alias("id"), "statistics")
    model = fit_quality(checkpointed(own.join(marks, "id").select("statistics", "label")))
    return known.select("row", quality_score(model, F.col("statistics")).alias("score"))
