"""Feature tables of the labelled comment export, for inspection and auditing.

These queries expose each step between raw comments and classifier input:
tokens, the train/test assignment, the fitted vocabulary and IDF weights, the
count and TF-IDF vectors in long form (one row per comment and term), how
much of the text the vocabulary covers, and the fitted state of each model.
Vectors are exploded from the very columns the classifiers consume, so the
tables show exactly what a model sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.splits import TEST, TRAIN
from tagsift.functions.text import tokenize
from tagsift.operators import models
from tagsift.operators.features import fit_featurizer, long_form, vector_entries
from tagsift.operators.layout import small_result
from tagsift.operators.models import COUNT, TFIDF
from tagsift.operators.splitting import assign_split
from tagsift.plans.classification import KEEP, export_table, labelled_corpus
from tagsift.plans import sql_parts
from tagsift.plans.scoring import default_model_dir, save_scorer, scoring_pipeline
from tagsift.plans.training import (
    FeaturisedCorpus,
    feature_column,
    feature_table,
    fit,
    prepare,
    preview_features,
    vector_pairs,
)
from tagsift.sources.export import labelled_rows

SPLIT_KEEP = (*KEEP, "split")


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every export row with text: comment_id, export_file, tokens."""
    export = export_table(spark, data_dir)
    return export.where(F.col("comments").isNotNull()).select(
        "comment_id", "export_file", tokenize("comments").alias("tokens")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of the seeded 80/20 split for every labelled row."""
    labelled = labelled_rows(export_table(spark, data_dir))
    return assign_split(labelled).select("comment_id", "export_file", "label", "split")


def _featurizer(spark: SparkSession, data_dir: str):
    prepared = prepare(labelled_rows(export_table(spark, data_dir)))
    return fit_featurizer(prepared.where(F.col("split") == TRAIN))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model vocabulary: most frequent training terms found in at least 2 training rows."""
    return _featurizer(spark, data_dir).vocabulary(spark).drop("idf")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed IDF, ln((N + 1) / (df + 1)), of each vocabulary term over training rows."""
    return _featurizer(spark, data_dir).vocabulary(spark).select("term", "doc_freq", "idf")


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary term counts of every labelled row, one row per row and present term."""
    corpus = labelled_corpus(spark, data_dir, cache=False)
    return long_form(corpus.rows, "counts", corpus.vocabulary(), SPLIT_KEEP, "tf")


def tfidf_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts weighted by the training IDF for every labelled row, in long form."""
    corpus = labelled_corpus(spark, data_dir, cache=False)
    return vector_pairs(corpus, corpus.rows, SPLIT_KEEP)


def assemble_features(spark: SparkSession, data_dir: str, featuriser: str = TFIDF) -> DataFrame:
    """The classifier input of every labelled row in long form: the chosen vector, unchanged."""
    return feature_table(labelled_corpus(spark, data_dir, cache=False), featuriser)


def feature_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Counts and TF-IDF weights of the ``n`` training rows with the smallest comment_id."""
    return preview_features(labelled_corpus(spark, data_dir, cache=False), n)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: tokens, tokens in the vocabulary, their share, and rows with no vocabulary term."""
    corpus = labelled_corpus(spark, data_dir)
    values = F.unwrap_udt("counts")["values"]
    in_vocab = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    per_split = corpus.rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.sum(in_vocab).cast("bigint").alias("n_in_vocab"),
        F.count_if(F.size(values) == 0).alias("n_empty_rows"),
    )
    sides = corpus.rows.sparkSession.createDataFrame([(TRAIN,), (TEST,)], "split string")
    out = sides.join(per_split, "split", "left").select(
        "split",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_in_vocab", F.lit(0)).cast("bigint").alias("n_in_vocab"),
        F.try_divide(F.col("n_in_vocab").cast("double"), F.col("n_tokens").cast("double")).alias("share_in_vocab"),
        F.coalesce("n_empty_rows", F.lit(0)).cast("bigint").alias("n_empty_rows"),
    )
    result = small_result(out)
    corpus.release()
    return result


def zero_vector_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows holding no vocabulary term, which the model can only score by its prior."""
    corpus = labelled_corpus(spark, data_dir, cache=False)
    empty = F.size(F.unwrap_udt("counts")["values"]) == 0
    return corpus.test.where(empty).select("comment_id", "export_file", "label", F.col("n_tokens").cast("int"))


def class_term_sums(corpus: FeaturisedCorpus, featuriser: str = COUNT) -> DataFrame:
    """Per vocabulary term: summed feature value over bullying and over other training rows."""
    entries = corpus.train.select(
        "label", F.explode_outer(vector_entries(feature_column(featuriser))).alias("e")
    ).where(F.col("e").isNotNull())
    sums = entries.groupBy(F.col("e.index").alias("term_index")).agg(
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("e.value"))), F.lit(0.0)).alias("s1"),
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("e.value"))), F.lit(0.0)).alias("s0"),
    )
    vocab = F.broadcast(corpus.vocabulary().select("term_index", "term"))
    return vocab.join(sums, "term_index", "left").fillna(0.0, ["s0", "s1"])


def discriminative_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` vocabulary terms whose naive Bayes likelihood most favours bullying."""
    corpus = labelled_corpus(spark, data_dir)
    sums = class_term_sums(corpus)
    v = corpus.featurizer.size
    # The class totals are two numbers; fetch them rather than join them in.
    totals = sums.agg(F.sum("s1").alias("t1"), F.sum("s0").alias("t0")).first()
    t1, t0 = float(totals["t1"] or 0.0), float(totals["t0"] or 0.0)
    ratio = F.log((F.col("s1") + 1.0) / F.lit(t1 + v)) - F.log((F.col("s0") + 1.0) / F.lit(t0 + v))
    scored = sums.select(
        "term",
        F.col("s1").cast("bigint").alias("count_bullying"),
        F.col("s0").cast("bigint").alias("count_other"),
        ratio.alias("log_ratio"),
    )
    result = small_result(scored.orderBy(F.desc("log_ratio"), "term").limit(k))
    corpus.release()
    return result


def _fitted(spark: SparkSession, data_dir: str, model: str):
    corpus = labelled_corpus(spark, data_dir)
    return corpus, fit(corpus, model, COUNT)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes on training counts: log priors (term null) and log term likelihoods per class.

    The model is saved with its vocabulary, where scoring jobs look for it.
    """
    corpus, fitted = _fitted(spark, data_dir, models.NAIVE_BAYES)
    save_scorer(spark, scoring_pipeline(corpus, fitted), default_model_dir(spark, data_dir))
    out = models.naive_bayes_weights(spark, fitted, corpus.featurizer.terms)
    corpus.release()
    return out


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net logistic regression on training counts: intercept and non-zero coefficients."""
    corpus, fitted = _fitted(spark, data_dir, models.LOGISTIC_REGRESSION)
    out = models.linear_coefficients(spark, fitted, corpus.featurizer.terms, nonzero_only=True)
    corpus.release()
    return out


def fit_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM on training counts: intercept and every coefficient."""
    corpus, fitted = _fitted(spark, data_dir, models.LINEAR_SVC)
    out = models.linear_coefficients(spark, fitted, corpus.featurizer.terms)
    corpus.release()
    return out


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Gini tree on training counts: its nodes, with each split term's importance."""
    corpus, fitted = _fitted(spark, data_dir, models.DECISION_TREE)
    terms = corpus.featurizer.terms
    nodes = models.tree_nodes(spark, fitted, terms)
    importances = models.feature_importances(spark, fitted, terms).select("term_index", "importance")
    joined = nodes.join(importances, "term_index", "left")
    out = small_result(joined.select(*nodes.columns, "importance").orderBy("node_id"))
    corpus.release()
    return out


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20-tree random forest on training counts: feature importances by term."""
    corpus, fitted = _fitted(spark, data_dir, models.RANDOM_FOREST)
    out = models.feature_importances(spark, fitted, corpus.featurizer.terms)
    corpus.release()
    return out


# Tokens of every export row with text.
TOKENIZE_SQL = f"""SELECT comment_id, export_file, {sql_parts.tokens_sql('comments')} AS tokens
FROM tagged_comments WHERE comments IS NOT NULL"""

_LAB = f"WITH lab AS MATERIALIZED ({sql_parts.labelled_comments_sql()})"

# Split side of every labelled row.
TRAIN_TEST_SPLIT_SQL = f"""{_LAB}
SELECT comment_id, export_file, label, split FROM lab"""

# The vocabulary: top 20,000 training terms by count among those in 2+ training rows.
VOCABULARY_SQL = sql_parts.labelled_nb_sql(
    "SELECT term_index::INTEGER AS term_index, term, term_count, doc_freq FROM vocab"
)

# Smoothed IDF of every vocabulary term.
IDF_WEIGHTS_SQL = sql_parts.labelled_nb_sql(
    "SELECT term, doc_freq, ln((n + 1.0) / (doc_freq + 1.0)) AS idf FROM vocab CROSS JOIN n_train"
)

# Vocabulary term counts of every labelled row.
COUNT_VECTORIZE_SQL = sql_parts.labelled_nb_sql(
    """SELECT l.comment_id, l.export_file, l.split, r.term, r.tf::DOUBLE AS tf
FROM row_tf r JOIN lab l USING (rid)"""
)

_TFIDF_ROWS = """SELECT l.comment_id, l.export_file, l.split, r.term, r.tf::DOUBLE AS tf,
       r.tf * ln((n.n + 1.0) / (v.doc_freq + 1.0)) AS tfidf
FROM row_tf r JOIN lab l USING (rid) JOIN vocab v USING (term) CROSS JOIN n_train n"""

# Counts times training IDF for every labelled row.
TFIDF_VECTORIZE_SQL = sql_parts.labelled_nb_sql(_TFIDF_ROWS)

# Classifier input (TF-IDF) of every labelled row.
ASSEMBLE_FEATURES_SQL = sql_parts.labelled_nb_sql(
    f"SELECT comment_id, export_file, split, term, tfidf AS value FROM ({_TFIDF_ROWS})"
)

# Counts and TF-IDF of the 20 training rows with the smallest comment_id.
FEATURE_PREVIEW_SQL = sql_parts.labelled_nb_sql(
    f"""SELECT t.comment_id, t.export_file, t.term, t.tf, t.tfidf
FROM ({_TFIDF_ROWS.replace('SELECT l.comment_id', 'SELECT l.rid, l.comment_id')}) t
WHERE t.rid IN (SELECT rid FROM lab WHERE split = 'train' ORDER BY comment_id, export_file, rid LIMIT 20)"""
)

# Tokens, in-vocabulary tokens and rows without vocabulary terms per split.
VOCABULARY_COVERAGE_SQL = sql_parts.labelled_nb_sql(
    """SELECT s.split, count(l.rid) AS n_rows, coalesce(sum(len(l.tokens)), 0) AS n_tokens,
       coalesce(sum(r.n_in), 0) AS n_in_vocab,
       CASE WHEN sum(len(l.tokens)) > 0 THEN coalesce(sum(r.n_in), 0)::DOUBLE / sum(len(l.tokens)) END AS share_in_vocab,
       count(l.rid) FILTER (WHERE r.n_in IS NULL) AS n_empty_rows
FROM (VALUES ('train'), ('test')) s(split)
LEFT JOIN lab l ON l.split = s.split
LEFT JOIN (SELECT rid, sum(tf) AS n_in FROM row_tf GROUP BY rid) r ON r.rid = l.rid
GROUP BY s.split"""
)

# Test rows without any vocabulary term.
ZERO_VECTOR_DOCUMENTS_SQL = sql_parts.labelled_nb_sql(
    """SELECT comment_id, export_file, label, len(tokens)::INTEGER AS n_tokens FROM lab
WHERE split = 'test' AND rid NOT IN (SELECT rid FROM row_tf)"""
)

# The 20 vocabulary terms whose naive Bayes likelihood most favours bullying.
DISCRIMINATIVE_TERMS_SQL = sql_parts.labelled_nb_sql(
    """SELECT term, count_bullying, count_other, log_ratio FROM (
  SELECT g1.term, g1.s::BIGINT AS count_bullying, g0.s::BIGINT AS count_other,
         t1.w - t0.w AS log_ratio
  FROM grid g1 JOIN grid g0 ON g0.term = g1.term AND g0.c = 0
  JOIN theta t1 ON t1.term = g1.term AND t1.c = 1
  JOIN theta t0 ON t0.term = g1.term AND t0.c = 0
  WHERE g1.c = 1)
ORDER BY log_ratio DESC, term LIMIT 20"""
)

# Naive Bayes log priors (term null) and log term likelihoods per class.
FIT_NAIVE_BAYES_SQL = sql_parts.labelled_nb_sql(
    """SELECT c AS class, NULL AS term, p AS log_weight FROM prior
UNION ALL SELECT c AS class, term, w AS log_weight FROM theta"""
)
