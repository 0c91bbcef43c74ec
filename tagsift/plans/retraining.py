"""Jobs that train again and again on other parts of the labelled export.

``monthly_retraining_backtest`` and ``suspected_mislabels`` count terms once and
add up the counts that each model may see (:mod:`tagsift.operators.refits`).
``tune_logistic_regression`` has no such shortcut: it fits on the rows, which are
counted once per fold for all settings.
"""

from __future__ import annotations

from calendar import timegm
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.splits import TEST, TRAIN, fold_of, hash_bucket
from tagsift.functions.text import tokenize
from tagsift.operators import evaluation, models
from tagsift.operators.layout import persist
from tagsift.operators.refits import fit_on_groups, term_sums
from tagsift.plans import sql_parts
from tagsift.plans.classification import KEEP, export_table
from tagsift.plans.training import evaluate, featurise, prepare
from tagsift.sources.export import labelled_rows

BACKTEST_SCHEMA = (
    "month date, n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double"
)
#: A tag is suspect if the model gives it a lower probability.
SUSPECT_BELOW = 0.05
REG_PARAMS = (0.01, 0.03, 0.1, 0.3)
ELASTIC_NETS = (0.0, 0.8)


def _month_start(month: date) -> Column:
    return F.timestamp_seconds(F.lit(timegm(month.timetuple())))


def monthly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every month but the first: how naive Bayes trained on all earlier exports judges its comments.

    Months are UTC months of ``exported_at``.  A month's rows are found by a range
    of that column, which the files' statistics can answer.
    """
    labelled = labelled_rows(export_table(spark, data_dir), keep=("exported_at",)).withColumn("tokens", tokenize("text"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("exported_at") / 86400).cast("int"))
    sums = persist(term_sums(labelled.withColumn("month", F.trunc(day, "month")), "month"))
    months = [r.month for r in sums.where("term is null").select("month").orderBy("month").collect()]
    parts = [spark.createDataFrame([], BACKTEST_SCHEMA)]
    for month in months[1:]:
        model, n_train = fit_on_groups(sums, F.col("month") < F.lit(month))
        after = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        exported = F.col("exported_at")
        test = labelled.where((exported >= _month_start(month)) & (exported < _month_start(after)))
        counts = evaluation.precision_recall(models.predict(model, test, ()))
        n_test = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
        parts.append(
            counts.select(
                F.lit(month).alias("month"),
                F.lit(n_train).cast("bigint").alias("n_train"),
                n_test.alias("n_test"),
                *("tp", "fp", "fn", "tn"),
                ((F.col("tp") + F.col("tn")) / n_test).alias("accuracy"),
            )
        )
    sums.unpersist()
    return reduce(DataFrame.unionByName, parts)


def suspected_mislabels(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Tagged comments whose tag a model that never saw their text finds very unlikely.

    Equal texts share a fold, so no model has seen a copy of what it judges.
    """
    columns = (*KEEP, "comments", "tagging")
    labelled = labelled_rows(export_table(spark, data_dir), keep=columns).withColumn("fold", fold_of(F.col("text"), k))
    labelled = labelled.withColumn("tokens", tokenize("text"))
    sums = persist(term_sums(labelled, "fold"))
    parts = []
    for fold in range(k):
        model, _ = fit_on_groups(sums, F.col("fold") != fold)
        scored = model.transform(labelled.where(F.col("fold") == fold))
        p_tag = F.get(vector_to_array("probability"), F.col("label"))
        parts.append(scored.select(*columns, "label", p_tag.alias("p_tag")).where(F.col("p_tag") < SUSPECT_BELOW))
    sums.unpersist()
    return reduce(DataFrame.unionByName, parts).dropDuplicates(list(KEEP))


def tune_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    reg_params: Sequence[float] = REG_PARAMS,
    elastic_nets: Sequence[float] = ELASTIC_NETS,
    k: int = 3,
) -> DataFrame:
    """Cross-validated accuracy of each regularisation setting; the best one's accuracy on the test split.

    Folds are dealt out by comment among the training rows.  Each fold's vocabulary
    comes from the other folds, and its counts serve all settings.
    """
    prepared = prepare(labelled_rows(export_table(spark, data_dir)))
    fold_key = F.concat(F.lit("fold:"), F.col("comment_id").cast("string"))
    training = prepared.where(F.col("split") == TRAIN).withColumn("fold", hash_bucket(fold_key, buckets=k))
    settings = [(r, e) for r in reg_params for e in elastic_nets]

    def accuracies(rows: DataFrame, chosen: list[tuple[float, float]]) -> list[float | None]:
        corpus = featurise(rows, KEEP)
        found = []
        for reg, net in chosen:
            overrides = {"regParam": reg, "elasticNetParam": net}
            found.append(evaluate(corpus, models.LOGISTIC_REGRESSION, models.COUNT, overrides)[2].first()["accuracy"])
        corpus.release()
        return found

    side = [F.when(F.col("fold") == fold, TEST).otherwise(TRAIN) for fold in range(k)]
    by_fold = [accuracies(training.withColumn("split", s), settings) for s in side]
    means = [sum(a or 0.0 for a in setting) / k for setting in zip(*by_fold)]
    best = means.index(max(means))
    test_accuracy = accuracies(prepared, [settings[best]])[0]
    return spark.createDataFrame(
        [(*s, m, i == best, test_accuracy if i == best else None) for i, (s, m) in enumerate(zip(settings, means))],
        "reg_param double, elastic_net double, cv_accuracy double, chosen boolean, test_accuracy double",
    )


def _suspects_of_fold_sql(fold: int) -> str:
    side = f"CASE WHEN {sql_parts.bucket_sql('comments')} // 20 = {fold} THEN 'test' ELSE 'train' END"
    return f"""SELECT * FROM (WITH lab AS MATERIALIZED ({sql_parts.labelled_comments_sql("tagging", split=side)}),{sql_parts.naive_bayes_ctes()}
SELECT l.comment_id, l.export_file, l.text AS comments, l.tagging, l.label,
       min(CASE WHEN l.label = 1 THEN p.p1 ELSE 1.0 / (1.0 + exp(p.s1 - p.s0)) END) AS p_tag
FROM lab l JOIN pred p USING (rid) GROUP BY ALL) WHERE p_tag < {SUSPECT_BELOW}"""


# Rows whose tag is unlikely for a naive Bayes model of the four other folds of texts.
SUSPECTED_MISLABELS_SQL = "\nUNION ALL\n".join(_suspects_of_fold_sql(fold) for fold in range(5))
