"""The text-classification job: labelled rows -> split -> features -> model -> accuracy.

``prepare`` projects an export to labelled rows with tokens and a split side.
``featurise`` fits the vocabulary and IDF on the training side, appends count
and TF-IDF vectors to every row and caches the counts, so any number of models
can be fitted and scored from one featurisation without tokenizing the export
again.
``evaluate`` fits one classifier on the training side and scores the test
side.  ``run_job`` is the whole job, with its inspection tables (raw preview,
column profile, quarantined rows, feature preview).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.functions.splits import DEFAULT_SEED, TEST, TRAIN
from tagsift.functions.text import tokenize
from tagsift.operators import evaluation, models
from tagsift.operators.features import (
    MIN_DOC_FREQ,
    VOCABULARY_SIZE,
    TextFeaturizer,
    fit_featurizer,
    long_form,
)
from tagsift.operators.layout import persist
from tagsift.operators.profiling import describe, preview
from tagsift.operators.sampling import bounded_rows
from tagsift.operators.splitting import assign_group_split, assign_split
from tagsift.operators.trees import TREE_PARTITIONS
from tagsift.sources.export import labelled_rows, quarantine


def prepare(
    labelled: DataFrame,
    key: str = "comment_id",
    seed: int = DEFAULT_SEED,
    test_fraction: float = 0.2,
    split_mode: str = "hash",
    text_col: str = "text",
    group_col: str | None = None,
    keep_text: bool = False,
) -> DataFrame:
    """Labelled rows with ``tokens``, ``n_tokens`` and ``split``.

    With ``group_col`` every non-null group lies wholly on one side of the
    split.  The text column is dropped unless ``keep_text``.
    """
    if group_col is not None:
        with_split = assign_group_split(labelled, group_col, key, test_fraction, seed)
    else:
        with_split = assign_split(labelled, key, test_fraction, seed, mode=split_mode)
    out = with_split.withColumn("tokens", tokenize(text_col)).withColumn("n_tokens", F.size("tokens"))
    return out if keep_text else out.drop(text_col)


@dataclass
class FeaturisedCorpus:
    """Labelled rows with split, count and TF-IDF vectors.

    TF-IDF weights are derived lazily from cached counts; ``release`` drops the
    cache when the caller is done.
    """

    rows: DataFrame
    featurizer: TextFeaturizer
    keep: tuple[str, ...]
    split_col: str = "split"
    cached: DataFrame | None = field(default=None, repr=False)

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col(self.split_col) == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col(self.split_col) == TEST)

    @property
    def n_train(self) -> int:
        return self.featurizer.n_train

    def vocabulary(self) -> DataFrame:
        return self.featurizer.vocabulary(self.rows.sparkSession)

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def featurise(
    prepared: DataFrame,
    keep: tuple[str, ...] = ("comment_id", "export_file"),
    size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DOC_FREQ,
    split_col: str = "split",
    keep_tokens: bool = False,
    cache: bool = True,
) -> FeaturisedCorpus:
    """Fit vocabulary and IDF on the training side and vectorise every row.

    The count vectors are cached, and TF-IDF weights are derived from them.  Tokens
    take longer to store than to split from the text again, and nearly three times the
    room of the counts.  So they are cached only with ``keep_tokens``, for callers that
    read them as well.
    With ``cache=False`` nothing is cached: for results returned lazily (which
    would outlive the cache) or inputs that are cached already.
    """
    tokens = prepared.select(*keep, "label", split_col, "n_tokens", "tokens")
    if cache and keep_tokens:
        tokens = persist(tokens)
    featurizer = fit_featurizer(tokens.where(F.col(split_col) == TRAIN), size, min_df)
    counts = featurizer.transform(tokens, tfidf=False)
    if not keep_tokens:
        counts = counts.drop("tokens")
        if cache:
            counts = persist(counts)
            counts.count()  # by all tasks at once; the first look at a row would compute its part alone
    vectors = featurizer.idf_model().transform(counts)
    out = [*keep, "label", split_col, "n_tokens", "counts", "tfidf"] + (["tokens"] if keep_tokens else [])
    cached = (tokens if keep_tokens else counts) if cache else None
    return FeaturisedCorpus(vectors.select(*out), featurizer, keep, split_col, cached=cached)


def feature_column(featuriser: str) -> str:
    """The vector column a featuriser feeds to the classifier, unchanged.

    The classifier input is a single feature column, so assembling it is the
    identity: the count or TF-IDF vector is used as stored.
    """
    if featuriser == models.COUNT:
        return "counts"
    if featuriser == models.TFIDF:
        return "tfidf"
    raise ValueError(f"unknown featuriser {featuriser!r}; use 'count' or 'tfidf'")


def fit(
    corpus: FeaturisedCorpus,
    model: str,
    featuriser: str,
    overrides: Mapping[str, Any] | None = None,
    max_tree_rows: int | None = None,
    tree_partitions: int = TREE_PARTITIONS,
):
    """Fit one classifier on the training side of a featurised corpus.

    Tree learners draw samples in each task, so their rows are dealt out by key.
    ``max_tree_rows`` bounds the rows they learn from; by default they get all.
    """
    column = feature_column(featuriser)
    train = corpus.train
    if model in models.TREE_MODELS and max_tree_rows:
        train = bounded_rows(train.select(*corpus.keep, "label", column), corpus.keep, max_tree_rows)
    return models.fit_model(train, model, column, overrides=overrides, keys=corpus.keep, partitions=tree_partitions)


def evaluate(
    corpus: FeaturisedCorpus,
    model: str,
    featuriser: str,
    overrides: Mapping[str, Any] | None = None,
    max_tree_rows: int | None = None,
) -> tuple[Any, DataFrame, DataFrame]:
    """Fit, score the test side, and summarise: (fitted, predictions, result row)."""
    fitted = fit(corpus, model, featuriser, overrides, max_tree_rows)
    predictions = models.predict(fitted, corpus.test, corpus.keep)
    acc = evaluation.accuracy(predictions)
    result = acc.select(
        F.lit(model).alias("model"),
        F.lit(featuriser).alias("featuriser"),
        F.lit(corpus.n_train).cast("bigint").alias("n_train"),
        "n_test",
        "n_correct",
        "accuracy",
    )
    return fitted, predictions, result


@dataclass
class JobReport:
    """Everything one classification job produces, as lazy DataFrames."""

    preview: DataFrame
    profile: DataFrame
    quarantined: DataFrame
    feature_preview: DataFrame | None
    result: DataFrame
    predictions: DataFrame
    fitted: Any = None
    corpus: FeaturisedCorpus | None = field(default=None, repr=False)

    def write(self, out_dir: str, mode: str = "errorifexists") -> None:
        """Write result, raw preview, profile, quarantined rows and features as tables under ``out_dir``."""
        tables = {
            "result": self.result,
            "preview": self.preview,
            "profile": self.profile,
            "quarantined": self.quarantined,
            "features": self.feature_preview,
        }
        for name, table in tables.items():
            if table is not None:
                table.write.mode(mode).parquet(f"{out_dir}/{name}")

    def show(self) -> None:
        """Print the inspection tables and the result."""
        self.preview.show(truncate=False)
        self.profile.show()
        print(f"quarantined rows: {self.quarantined.count()}")
        if self.feature_preview is not None:
            self.feature_preview.show(truncate=False)
        self.result.show()


def feature_table(corpus: FeaturisedCorpus, featuriser: str, rows: DataFrame | None = None) -> DataFrame:
    """Long form of a feature column: one row per labelled row and stored term."""
    source = corpus.rows if rows is None else rows
    keep = (*corpus.keep, corpus.split_col)
    return long_form(source, feature_column(featuriser), corpus.vocabulary(), keep, "value")


def run_job(
    export: DataFrame,
    model: str,
    featuriser: str,
    overrides: Mapping[str, Any] | None = None,
    size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DOC_FREQ,
    seed: int = DEFAULT_SEED,
    max_tree_rows: int | None = None,
) -> JobReport:
    """One classification job over a labelled comment export.

    The report also holds what there is to inspect: the first raw rows as stored, a
    profile of text and label, the rows set aside and, for TF-IDF, the features of 20
    training rows.  :meth:`JobReport.write` keeps them beside the result.
    ``max_tree_rows`` bounds the rows that a tree learner sees.
    """
    keep = ("comment_id", "export_file")
    corpus = featurise(prepare(labelled_rows(export, keep=keep), seed=seed), keep, size, min_df)
    fp = preview_features(corpus) if featuriser == models.TFIDF else None
    fitted, predictions, result = evaluate(corpus, model, featuriser, overrides, max_tree_rows)
    return JobReport(
        preview=preview(export, 20, None),
        profile=describe(export, count_invalid=True),
        quarantined=quarantine(export),
        feature_preview=fp,
        result=result,
        predictions=predictions,
        fitted=fitted,
        corpus=corpus,
    )


def vector_pairs(corpus: FeaturisedCorpus, rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """(keep..., term, tf, tfidf) per stored entry; both vectors share their indices."""
    cv = F.unwrap_udt("counts")
    iv = F.unwrap_udt("tfidf")
    entries = F.arrays_zip(
        cv["indices"].alias("term_index"), cv["values"].alias("tf"), iv["values"].alias("tfidf")
    )
    exploded = (
        rows.select(*keep, F.explode_outer(entries).alias("e"))
        .where(F.col("e").isNotNull())
        .select(*keep, "e.term_index", "e.tf", "e.tfidf")
    )
    terms = F.broadcast(corpus.vocabulary().select("term_index", "term"))
    return exploded.join(terms, "term_index").select(*keep, "term", "tf", "tfidf")


def preview_features(corpus: FeaturisedCorpus, n: int = 20) -> DataFrame:
    """Counts and TF-IDF weights of the ``n`` training rows with the smallest keys."""
    return vector_pairs(corpus, corpus.train.orderBy(*corpus.keep).limit(n), corpus.keep)
