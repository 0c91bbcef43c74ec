"""Classification jobs over the labelled comment export in a table folder.

Each function takes a ``SparkSession`` and the folder that holds the tables
and returns a DataFrame.  The ten ``<model>_<featuriser>`` jobs each fit one
classifier on word counts or TF-IDF on the seeded 80/20 split and report
held-out accuracy.  ``compare_models`` runs all
ten from one featurisation.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.operators import evaluation, models
from tagsift.functions.splits import TEST, TRAIN
from tagsift.operators.layout import persist, small_result
from tagsift.operators.models import (
    COUNT,
    DECISION_TREE,
    LINEAR_SVC,
    LOGISTIC_REGRESSION,
    MODELS,
    NAIVE_BAYES,
    RANDOM_FOREST,
    TFIDF,
)
from tagsift.operators.refits import fit_on_groups, term_sums
from tagsift.plans import sql_parts
from tagsift.plans.training import FeaturisedCorpus, evaluate, featurise, prepare, run_job
from tagsift.sources.export import as_text, labelled_rows
from tagsift.sources.storage import shared_path
from tagsift.operators.splitting import assign_fold, assign_split
from tagsift.sources.tables import CHANNELS, TAGGED_COMMENTS, read_table

KEEP = ("comment_id", "export_file")
#: Groups over which equal test texts are dealt out when they are joined.
SALTS = 8
#: Models that are fitted at the same time when several share a featurisation.
PARALLEL_FITS = 4


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TAGGED_COMMENTS)


def labelled_corpus(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = KEEP, cache: bool = True
) -> FeaturisedCorpus:
    """Featurised labelled comments of the export: split, counts and TF-IDF.

    Pass ``cache=False`` when the result is returned lazily, since the
    caller cannot release a cache that the result still needs.
    """
    extra = tuple(c for c in keep if c != "comment_id")
    labelled = labelled_rows(export_table(spark, data_dir), keep=("comment_id", *extra))
    return featurise(prepare(labelled), keep, cache=cache)


def _job(
    spark: SparkSession,
    data_dir: str,
    model: str,
    featuriser: str,
    overrides: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run one job on the export as text; all its tables are written below the shared folder."""
    report = run_job(as_text(export_table(spark, data_dir)), model, featuriser, overrides)
    folder = shared_path(spark, "jobs", uuid.uuid4().hex)
    report.write(folder)
    report.corpus.release()
    return spark.read.parquet(f"{folder}/result")


def naive_bayes_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of multinomial naive Bayes on word counts."""
    return _job(spark, data_dir, NAIVE_BAYES, COUNT)


def naive_bayes_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of multinomial naive Bayes on TF-IDF weights."""
    return _job(spark, data_dir, NAIVE_BAYES, TFIDF)


def logistic_regression_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of elastic-net logistic regression on word counts."""
    return _job(spark, data_dir, LOGISTIC_REGRESSION, COUNT)


def logistic_regression_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of elastic-net logistic regression on TF-IDF weights."""
    return _job(spark, data_dir, LOGISTIC_REGRESSION, TFIDF)


def linear_svc_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of a linear SVM on word counts."""
    return _job(spark, data_dir, LINEAR_SVC, COUNT)


def linear_svc_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of a linear SVM on TF-IDF weights."""
    return _job(spark, data_dir, LINEAR_SVC, TFIDF)


def decision_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of one Gini decision tree on word counts."""
    return _job(spark, data_dir, DECISION_TREE, COUNT)


def decision_tree_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of one Gini decision tree on TF-IDF weights."""
    return _job(spark, data_dir, DECISION_TREE, TFIDF)


def random_forest_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of a 20-tree random forest on word counts."""
    return _job(spark, data_dir, RANDOM_FOREST, COUNT)


def random_forest_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of a 20-tree random forest on TF-IDF weights."""
    return _job(spark, data_dir, RANDOM_FOREST, TFIDF)


def for_all_models(do, parallel_fits: int = PARALLEL_FITS) -> list:
    """``do(model, featuriser)`` for every model on both featurisers; the results in model order.

    The fits are independent Spark jobs over the same cached counts.  Several are
    submitted at once, since each leaves executors idle between its many small stages.
    """
    pairs = [(m, f) for m in MODELS for f in (COUNT, TFIDF)]
    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        return list(pool.map(lambda pair: do(*pair), pairs))


def _fit_all(corpus: FeaturisedCorpus, summarise, parallel_fits: int = PARALLEL_FITS) -> list:
    """Fit every model on both featurisers and summarise each, in model order."""
    return for_all_models(lambda m, f: summarise(m, f, *evaluate(corpus, m, f)), parallel_fits)


def compare_models(spark: SparkSession, data_dir: str, parallel_fits: int = PARALLEL_FITS) -> DataFrame:
    """All five classifiers on counts and on TF-IDF, from one featurisation.

    The corpus is split, tokenized and counted once; the ten fits reuse the counts.
    The comparison is written below the shared folder.
    """
    corpus = labelled_corpus(spark, data_dir)
    rows = _fit_all(corpus, lambda m, f, fitted, preds, result: result.first(), parallel_fits)
    corpus.release()
    path = shared_path(spark, "comparisons", uuid.uuid4().hex)
    spark.createDataFrame(rows, _job_schema()).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def _job_schema() -> str:
    return (
        "model string, featuriser string, n_train bigint, n_test bigint, "
        "n_correct bigint, accuracy double"
    )


def logistic_regression_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on counts with lighter regularisation (0.02, 50 iterations).

    The preset regularisation (0.3 with mix 0.8) zeroes every coefficient on
    this corpus; this variant shows what the model can learn.
    """
    corpus = labelled_corpus(spark, data_dir)
    overrides = {"regParam": 0.02, "maxIter": 50}
    fitted, _, result = evaluate(corpus, LOGISTIC_REGRESSION, COUNT, overrides)
    nonzero = int((fitted.coefficients.toArray() != 0).sum())
    out = small_result(
        result.select(
            "n_train", "n_test", "n_correct", F.lit(nonzero).cast("bigint").alias("n_nonzero"), "accuracy"
        )
    )
    corpus.release()
    return out


def _naive_bayes_test_predictions(corpus: FeaturisedCorpus) -> DataFrame:
    fitted = models.fit_model(corpus.train, NAIVE_BAYES, "counts")
    scored = models.predict(fitted, corpus.test, corpus.keep)
    return scored.withColumnRenamed("p_positive", "p_bullying")


def predict_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes count predictions for every test row, with P(bullying)."""
    return _naive_bayes_test_predictions(labelled_corpus(spark, data_dir, cache=False))


def _naive_bayes_summary(spark: SparkSession, data_dir: str, summarise) -> DataFrame:
    corpus = labelled_corpus(spark, data_dir)
    result = small_result(summarise(_naive_bayes_test_predictions(corpus)))
    corpus.release()
    return result


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test rows whose naive Bayes count prediction equals the label."""
    return _naive_bayes_summary(spark, data_dir, evaluation.accuracy)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows by true label and naive Bayes count prediction."""
    return _naive_bayes_summary(spark, data_dir, evaluation.confusion_matrix)


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of naive Bayes counts for the bullying class."""
    return _naive_bayes_summary(spark, data_dir, evaluation.precision_recall)


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the most common training label (0 on a tie)."""
    labelled = assign_split(labelled_rows(export_table(spark, data_dir)))
    is_test = F.col("split") == TEST
    c = labelled.agg(
        F.count_if(~is_test & (F.col("label") == 1)).alias("train_1"),
        F.count_if(~is_test & (F.col("label") == 0)).alias("train_0"),
        F.count_if(is_test).alias("n_test"),
        F.count_if(is_test & (F.col("label") == 1)).alias("test_1"),
    )
    majority = F.when(F.col("train_1") > F.col("train_0"), 1).otherwise(0)
    correct = F.when(majority == 1, F.col("test_1")).otherwise(F.col("n_test") - F.col("test_1"))
    out = c.select(
        majority.cast("int").alias("majority_label"),
        "n_test",
        correct.cast("bigint").alias("n_correct"),
        F.try_divide(correct.cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
    )
    return small_result(out)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per class, overall and on each side of the split, with each class's share."""
    labelled = assign_split(labelled_rows(export_table(spark, data_dir)))
    is_test = F.col("split") == TEST
    c = labelled.agg(
        *[
            agg
            for lab in (0, 1)
            for agg in (
                F.count_if(F.col("label") == lab).alias(f"n_{lab}"),
                F.count_if((F.col("label") == lab) & ~is_test).alias(f"train_{lab}"),
                F.count_if((F.col("label") == lab) & is_test).alias(f"test_{lab}"),
            )
        ]
    )
    total = (F.col("n_0") + F.col("n_1")).cast("double")
    rows = F.array(
        *[
            F.struct(
                F.lit(lab).alias("label"),
                F.col(f"n_{lab}").alias("n_rows"),
                F.col(f"train_{lab}").alias("n_train"),
                F.col(f"test_{lab}").alias("n_test"),
                F.try_divide(F.col(f"n_{lab}").cast("double"), total).alias("share"),
            )
            for lab in (0, 1)
        ]
    )
    return small_result(c.select(F.inline(rows)))


def split_text_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose exact text also occurs in training rows.

    Texts meet as digests.  Training texts are first reduced to one row per
    distinct text.  Test rows of one text are dealt out over ``SALTS`` groups,
    each with its own copy of that row, so a much pasted comment doesn't end up
    in one task.
    """
    labelled = assign_split(labelled_rows(export_table(spark, data_dir))).withColumn(
        "text", F.unhex(F.sha2("text", 256))
    )
    train_texts = (
        labelled.where(F.col("split") == TRAIN)
        .groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("n_train_copies"),
            F.count_if(F.col("label") == 1).alias("_n1"),
            F.count_if(F.col("label") == 0).alias("_n0"),
        )
    )
    salted = train_texts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    test = labelled.where(F.col("split") == TEST).withColumn(
        "salt", F.pmod(F.xxhash64("comment_id", "export_file"), F.lit(SALTS)).cast("int")
    )
    same_label = F.when(F.col("label") == 1, F.col("_n1")).otherwise(F.col("_n0"))
    return test.join(salted, ["text", "salt"]).select(
        "comment_id", "export_file", "label", "n_train_copies", same_label.alias("n_train_same_label")
    )


def accuracy_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes count accuracy on test rows per declared language (trimmed, lower-cased)."""
    keep = (*KEEP, "lang")
    corpus = labelled_corpus(spark, data_dir, keep=keep, cache=False)
    preds = _naive_bayes_test_predictions(corpus).withColumn("lang", F.lower(F.trim("lang")))
    return evaluation.grouped_accuracy(preds, "lang").select("lang", "n_test", "n_correct", "accuracy")


def accuracy_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes count accuracy and bullying share on test rows per channel, with its platform."""
    keep = (*KEEP, "channel_id")
    corpus = labelled_corpus(spark, data_dir, keep=keep, cache=False)
    per_channel = evaluation.grouped_accuracy(_naive_bayes_test_predictions(corpus), "channel_id")
    channels = read_table(spark, data_dir, CHANNELS).select("channel_id", "platform")
    return per_channel.join(channels, "channel_id", "left").select(
        "channel_id",
        "platform",
        "n_test",
        "n_correct",
        "accuracy",
        F.try_divide(F.col("_n_positive").cast("double"), F.col("n_test").cast("double")).alias("bullying_share"),
    )


def author_grouped_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes count accuracy when whole authors are held out.

    Every author's rows land on one side, so a prolific author (a troll
    account writing a tenth of all rows) cannot be memorised from train and
    recognised in test.
    """
    keep = (*KEEP, "author_id")
    labelled = labelled_rows(export_table(spark, data_dir), keep=keep)
    corpus = featurise(prepare(labelled, group_col="author_id"), keep)
    preds = _naive_bayes_test_predictions(corpus)
    summary = preds.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_distinct("author_id").alias("n_test_authors"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    )
    out = small_result(
        summary.select(
            F.lit(corpus.n_train).cast("bigint").alias("n_train"),
            "n_test",
            "n_test_authors",
            "n_correct",
            F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
        )
    )
    corpus.release()
    return out


def naive_bayes_kfold_accuracy(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cross-validated naive Bayes count accuracy: each fold is judged by a model of the others.

    Terms are counted once per fold; each fit adds up the counts of its folds.
    """
    labelled = prepare(labelled_rows(export_table(spark, data_dir)))
    tokens = persist(assign_fold(labelled, k=k).select("label", "fold", "tokens"))
    sums = persist(term_sums(tokens, "fold"))
    results = []
    for fold in range(k):
        model, n_train = fit_on_groups(sums, F.col("fold") != fold)
        row = evaluation.accuracy(models.predict(model, tokens.where(F.col("fold") == fold), ())).first()
        results.append((fold, n_train, row["n_test"], row["n_correct"], row["accuracy"]))
    sums.unpersist()
    tokens.unpersist()
    return spark.createDataFrame(
        results, "fold int, n_train bigint, n_test bigint, n_correct bigint, accuracy double"
    )


def _job_accuracy_sql(model: str, featuriser: str) -> str:
    return sql_parts.labelled_nb_sql(
        f"""SELECT '{model}' AS model, '{featuriser}' AS featuriser, (SELECT n FROM n_train) AS n_train,
       count(*) AS n_test, count(*) FILTER (WHERE p.prediction = l.label) AS n_correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE p.prediction = l.label))::DOUBLE / count(*) END AS accuracy
FROM lab l JOIN pred p USING (rid) WHERE l.split = 'test'""",
        tfidf=featuriser == TFIDF,
    )


# Held-out accuracy of naive Bayes on counts, restated in DuckDB SQL.
NAIVE_BAYES_COUNT_SQL = _job_accuracy_sql(NAIVE_BAYES, COUNT)

# Held-out accuracy of naive Bayes on TF-IDF weights, restated in DuckDB SQL.
NAIVE_BAYES_TFIDF_SQL = _job_accuracy_sql(NAIVE_BAYES, TFIDF)

# Naive Bayes count prediction and P(bullying) of every test row.
PREDICT_NAIVE_BAYES_SQL = sql_parts.labelled_nb_sql(
    """SELECT l.comment_id, l.export_file, l.label, p.prediction, p.p1 AS p_bullying
FROM lab l JOIN pred p USING (rid)"""
)

# Test rows, correct predictions and accuracy of naive Bayes on counts.
ACCURACY_SQL = sql_parts.labelled_nb_sql(
    """SELECT count(*) AS n_test, count(*) FILTER (WHERE p.prediction = l.label) AS n_correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE p.prediction = l.label))::DOUBLE / count(*) END AS accuracy
FROM lab l JOIN pred p USING (rid)"""
)

# Test rows per (label, prediction) pair of naive Bayes on counts.
CONFUSION_MATRIX_SQL = sql_parts.labelled_nb_sql(
    """SELECT a.c AS label, b.c AS prediction, count(x.rid) AS n_rows
FROM classes a CROSS JOIN classes b
LEFT JOIN (SELECT l.rid, l.label, p.prediction FROM lab l JOIN pred p USING (rid)) x
  ON x.label = a.c AND x.prediction = b.c
GROUP BY a.c, b.c"""
)

# Precision, recall and F1 of naive Bayes on counts for the bullying class.
PRECISION_RECALL_SQL = sql_parts.labelled_nb_sql(
    """SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0
            THEN 2.0 * (tp::DOUBLE / (tp + fp)) * (tp::DOUBLE / (tp + fn))
                 / ((tp::DOUBLE / (tp + fp)) + (tp::DOUBLE / (tp + fn))) END AS f1
FROM (
  SELECT count(*) FILTER (WHERE l.label = 1 AND p.prediction = 1) AS tp,
         count(*) FILTER (WHERE l.label = 0 AND p.prediction = 1) AS fp,
         count(*) FILTER (WHERE l.label = 1 AND p.prediction = 0) AS fn,
         count(*) FILTER (WHERE l.label = 0 AND p.prediction = 0) AS tn
  FROM lab l JOIN pred p USING (rid))"""
)

_LAB = f"WITH lab AS MATERIALIZED ({sql_parts.labelled_comments_sql()})"

# Accuracy of always predicting the larger training class (0 on a tie).
MAJORITY_CLASS_BASELINE_SQL = f"""{_LAB},
m AS (SELECT CASE WHEN count(*) FILTER (WHERE split = 'train' AND label = 1)
                     > count(*) FILTER (WHERE split = 'train' AND label = 0) THEN 1 ELSE 0 END AS majority_label
      FROM lab)
SELECT m.majority_label, count(l.rid) AS n_test,
       count(l.rid) FILTER (WHERE l.label = m.majority_label) AS n_correct,
       CASE WHEN count(l.rid) > 0 THEN (count(l.rid) FILTER (WHERE l.label = m.majority_label))::DOUBLE / count(l.rid) END AS accuracy
FROM m LEFT JOIN lab l ON l.split = 'test' GROUP BY m.majority_label"""

# Labelled rows per class, overall and per split side, with the class share.
CLASS_BALANCE_SQL = f"""{_LAB}
SELECT k.c AS label, count(l.rid) AS n_rows,
       count(l.rid) FILTER (WHERE l.split = 'train') AS n_train,
       count(l.rid) FILTER (WHERE l.split = 'test') AS n_test,
       count(l.rid)::DOUBLE / (SELECT count(*) FROM lab) AS share
FROM (VALUES (0), (1)) k(c) LEFT JOIN lab l ON l.label = k.c GROUP BY k.c"""

# Test rows whose exact text occurs in training rows, with copy counts.
SPLIT_TEXT_LEAKAGE_SQL = f"""{_LAB},
tr AS (SELECT text, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0
       FROM lab WHERE split = 'train' GROUP BY text)
SELECT l.comment_id, l.export_file, l.label, tr.n AS n_train_copies,
       CASE WHEN l.label = 1 THEN tr.n1 ELSE tr.n0 END AS n_train_same_label
FROM lab l JOIN tr USING (text) WHERE l.split = 'test'"""

# Naive Bayes count accuracy on test rows per trimmed, lower-cased language.
ACCURACY_BY_LANGUAGE_SQL = sql_parts.labelled_nb_sql(
    """SELECT lower(trim(l.lang)) AS lang, count(*) AS n_test,
       count(*) FILTER (WHERE p.prediction = l.label) AS n_correct,
       (count(*) FILTER (WHERE p.prediction = l.label))::DOUBLE / count(*) AS accuracy
FROM lab l JOIN pred p USING (rid) GROUP BY lower(trim(l.lang))""",
    extra="lang",
)

# Naive Bayes count accuracy and bullying share on test rows per channel.
ACCURACY_BY_CHANNEL_SQL = sql_parts.labelled_nb_sql(
    """SELECT l.channel_id, c.platform, count(*) AS n_test,
       count(*) FILTER (WHERE p.prediction = l.label) AS n_correct,
       (count(*) FILTER (WHERE p.prediction = l.label))::DOUBLE / count(*) AS accuracy,
       (count(*) FILTER (WHERE l.label = 1))::DOUBLE / count(*) AS bullying_share
FROM lab l JOIN pred p USING (rid) LEFT JOIN channels c ON c.channel_id = l.channel_id
GROUP BY l.channel_id, c.platform""",
    extra="channel_id",
)

_AUTHOR_KEY = "CASE WHEN author_id IS NOT NULL THEN 'g:' || author_id ELSE 'r:' || comment_id END"

# Naive Bayes count accuracy with whole authors held out.
AUTHOR_GROUPED_NAIVE_BAYES_SQL = f"""WITH lab AS MATERIALIZED ({sql_parts.labelled_comments_sql("author_id", split_key=_AUTHOR_KEY)}),{sql_parts.naive_bayes_ctes()}
SELECT (SELECT n FROM n_train) AS n_train, count(*) AS n_test, count(DISTINCT l.author_id) AS n_test_authors,
       count(*) FILTER (WHERE p.prediction = l.label) AS n_correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE p.prediction = l.label))::DOUBLE / count(*) END AS accuracy
FROM lab l JOIN pred p USING (rid)"""


def compare_models_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the bullying class for all ten model and featuriser pairs.

    Accuracy flatters a model that rarely flags anything when bullying is the
    minority class; these counts show what each model actually catches.  One
    persisted featurisation serves all ten fits, as in ``compare_models``.
    """
    corpus = labelled_corpus(spark, data_dir)

    def summarise(model, featuriser, fitted, predictions, result):
        r = evaluation.precision_recall(predictions).first()
        return (model, featuriser, r.tp, r.fp, r.fn, r.tn, r.precision, r.recall, r.f1)

    rows = _fit_all(corpus, summarise)
    out = spark.createDataFrame(
        rows,
        "model string, featuriser string, tp bigint, fp bigint, fn bigint, tn bigint, "
        "precision double, recall double, f1 double",
    )
    corpus.release()
    return out


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Observed bullying share per band of naive Bayes P(bullying) on the test split.

    Bands are [k/bins, (k+1)/bins), the last one closed; each row gives the
    band, its test rows, their mean predicted probability and the share that
    is really bullying.  A calibrated model has the two close.
    """
    corpus = labelled_corpus(spark, data_dir)
    scored = _naive_bayes_test_predictions(corpus)
    band = F.least(F.floor(F.col("p_bullying") * bins), F.lit(bins - 1)).cast("int")
    per_band = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("p_bullying").alias("mean_p_bullying"),
        F.avg(F.col("label").cast("double")).alias("bullying_share"),
    )
    result = small_result(
        per_band.select(
            "band",
            (F.col("band") / F.lit(float(bins))).alias("p_low"),
            ((F.col("band") + 1) / F.lit(float(bins))).alias("p_high"),
            "n_rows",
            "mean_p_bullying",
            "bullying_share",
        )
    )
    corpus.release()
    return result


# Calibration bands of naive Bayes P(bullying) on the test split.
SCORE_CALIBRATION_SQL = sql_parts.labelled_nb_sql(
    """SELECT band, band / 10.0 AS p_low, (band + 1) / 10.0 AS p_high, count(*) AS n_rows,
       avg(p1) AS mean_p_bullying, avg(label::DOUBLE) AS bullying_share
FROM (SELECT least(floor(p.p1 * 10), 9)::INTEGER AS band, p.p1, l.label FROM lab l JOIN pred p USING (rid))
GROUP BY band"""
)
