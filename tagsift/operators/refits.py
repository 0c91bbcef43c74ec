"""Naive Bayes fitted again for many choices of training rows, from one count of terms.

Cross-validation and backtests train on the same rows over and over, in other
combinations.  Naive Bayes needs only sums, and sums add up: ``term_sums``
counts terms once per group of rows and label, and ``fit_on_groups`` adds up
the groups that a fit may see.  No fit reads a row's text again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.operators import models
from tagsift.operators.features import MIN_DOC_FREQ, VOCABULARY_SIZE, TextFeaturizer, term_statistics


def term_sums(rows: DataFrame, group: str) -> DataFrame:
    """Per group and term: occurrences in each class and rows that hold the term.

    ``rows`` have ``tokens`` and a 0/1 ``label``.  The entry without a term
    counts the group's rows: in each class, and in all.
    """
    counts = term_statistics(rows, by=(group, "label"))
    amount = F.when(F.col("term").isNull(), F.col("doc_freq")).otherwise(F.col("term_count"))
    in_class = [F.sum(F.when(F.col("label") == c, amount).otherwise(0)).alias(f"n{c}") for c in (0, 1)]
    return counts.groupBy(group, "term").agg(*in_class, F.sum("doc_freq").alias("doc_freq"))


def add_up(sums: DataFrame) -> DataFrame:
    """The sums of several groups as those of one."""
    return sums.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("n0", "n1", "doc_freq")])


def fit_on_groups(
    sums: DataFrame, chosen: Column, size: int = VOCABULARY_SIZE, min_df: int = MIN_DOC_FREQ
) -> tuple[PipelineModel, int]:
    """Vocabulary and naive Bayes of the groups that meet ``chosen``, and their number of rows."""
    featurizer, model = fit_on_totals(add_up(sums.where(chosen)), size, min_df)
    return model, featurizer.n_train


def fit_on_totals(
    totals: DataFrame, size: int = VOCABULARY_SIZE, min_df: int = MIN_DOC_FREQ
) -> tuple[TextFeaturizer, PipelineModel]:
    """Vocabulary and naive Bayes from the totals of all terms.

    The driver receives the ``size`` kept terms.  The model is the one that a fit
    on the rows themselves gives.
    """
    kept = (
        totals.where(F.col("term").isNull() | (F.col("doc_freq") >= min_df))
        .orderBy(F.col("term").isNotNull(), F.desc(F.col("n0") + F.col("n1")), "term")
        .limit(size + 1)
        .toPandas()
    )
    is_term = kept["term"].notna()
    terms, n_rows = kept[is_term], kept.loc[~is_term, ["n0", "n1"]].sum()
    featurizer = TextFeaturizer(
        terms["term"].tolist(), (terms["n0"] + terms["n1"]).tolist(), terms["doc_freq"].tolist(), int(n_rows.sum())
    )
    fitted = models.naive_bayes_from_sums(
        totals.sparkSession, [terms["n0"].to_numpy(float), terms["n1"].to_numpy(float)], n_rows.astype(int).tolist()
    )
    return featurizer, PipelineModel(stages=[featurizer.count_model(), fitted])
