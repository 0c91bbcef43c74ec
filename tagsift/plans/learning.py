"""What naive Bayes gains from more comments, and from those of other platforms.

Terms are counted once per group of training rows.  Each model adds up the counts of
the groups it may learn from, and all models judge the test rows in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.splits import DEFAULT_SEED, TEST, TRAIN, hash_bucket
from tagsift.operators import models
from tagsift.operators.evaluation import OUTCOMES, compared_counts
from tagsift.operators.features import NO_TERM
from tagsift.operators.layout import persist
from tagsift.operators.refits import fit_on_groups, term_sums
from tagsift.plans.classification import export_table
from tagsift.plans.training import prepare
from tagsift.sources.export import labelled_rows
from tagsift.sources.storage import stored
from tagsift.sources.tables import CHANNELS, read_table

TRAIN_SHARES = (0.0625, 0.125, 0.25, 0.5, 1.0)
#: Steps in which a share of the training rows can be stated.
STEPS = 1 << 16


def smallest_part(key: Column, shares: tuple[float, ...], seed: int = DEFAULT_SEED) -> Column:
    """Position of the smallest of the ascending ``shares`` that holds a key; null beyond the last.

    The draw is independent of the one that splits training from test rows.
    """
    drawn = hash_bucket(F.concat(F.lit("part:"), key.cast("string")), seed, STEPS)
    return F.coalesce(*[F.when(drawn < round(share * STEPS), k) for k, share in enumerate(shares)])


def judge_by_all(fitted: Mapping[str, PipelineModel], tokens: DataFrame, *groups: str) -> DataFrame:
    """tp, fp, fn, tn and accuracy of each model on tokenized rows, per group."""
    judged = tokens
    for name, model in fitted.items():
        vocabulary, bayes = model.stages
        judged = models.add_prediction(bayes, vocabulary.transform(judged), name).drop("counts")
    counts = compared_counts(judged, list(fitted), *groups)
    right, n = F.col("tp") + F.col("tn"), sum((F.col(c) for c in OUTCOMES), F.lit(0))
    return counts.withColumn("accuracy", F.try_divide(right.cast("double"), n.cast("double")))


def learning_curve(
    spark: SparkSession, data_dir: str, shares: tuple[float, ...] = TRAIN_SHARES
) -> DataFrame:
    """Naive Bayes on growing parts of the training comments, each judged on the whole test side.

    Every part contains the smaller ones.  A comment's rows are all in a part or all
    outside it.
    """
    rows = prepare(labelled_rows(export_table(spark, data_dir)))
    rows = persist(rows.select("label", "split", "tokens", smallest_part(F.col("comment_id"), shares).alias("part")))
    sums = persist(term_sums(rows.where(F.col("split") == TRAIN).where("part is not null"), "part"))
    fits = {f"part{k}": fit_on_groups(sums, F.col("part") <= k) for k in range(len(shares))}
    sizes = [
        (name, float(share), n_train, len([t for t in model.stages[0].vocabulary if t != NO_TERM]))
        for (name, (model, n_train)), share in zip(fits.items(), shares)
    ]
    judged = judge_by_all({name: model for name, (model, _) in fits.items()}, rows.where(F.col("split") == TEST))
    parts = spark.createDataFrame(sizes, "name string, train_share double, n_train bigint, vocabulary_size int")
    curve = stored(parts.join(judged, "name").select("train_share", "n_train", "vocabulary_size", *OUTCOMES, "accuracy"))
    sums.unpersist()
    rows.unpersist()
    return curve


def platform_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes fitted on each platform's comments alone and judged on those of every platform.

    Comments without a known channel are left out.
    """
    labelled = prepare(labelled_rows(export_table(spark, data_dir), keep=("comment_id", "channel_id")))
    channels = read_table(spark, data_dir, CHANNELS).select("channel_id", "platform").where("platform is not null")
    rows = persist(labelled.join(channels, "channel_id").select("platform", "label", "split", "tokens"))
    sums = persist(term_sums(rows.where(F.col("split") == TRAIN), "platform"))
    platforms = [r.platform for r in sums.where("term is null").select("platform").orderBy("platform").collect()]
    fits = {f"model{k}": fit_on_groups(sums, F.col("platform") == p) for k, p in enumerate(platforms)}
    judged = judge_by_all(
        {name: model for name, (model, _) in fits.items()}, rows.where(F.col("split") == TEST), "platform"
    )
    trained = spark.createDataFrame(
        [(name, p, n_train) for (name, (_, n_train)), p in zip(fits.items(), platforms)],
        "name string, train_platform string, n_train bigint",
    )
    columns = ["train_platform", F.col("platform").alias("test_platform"), "n_train", *OUTCOMES, "accuracy"]
    table = stored(trained.join(judged, "name").select(*columns))
    sums.unpersist()
    rows.unpersist()
    return table
