import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from tagsift.functions.text import tokenize
from tagsift.operators import models
from tagsift.plans.incremental import add_month
from tagsift.plans.scoring import load_scorer
from tagsift.plans.training import featurise
from tagsift.sources.storage import shared_path

MONTHS = [date(2025, 1, 1), date(2025, 2, 1), date(2025, 4, 1)]


def test_each_month_gives_the_model_of_a_full_fit(spark):
    rows = [(k, f"word{k % 7} {'fool' if k % 3 == 0 else 'friend'} new{k // 40}", int(k % 3 == 0), k // 30) for k in range(90)]
    df = spark.createDataFrame(rows, "comment_id int, text string, label int, part int")
    folder = shared_path(spark, "monthly-models", uuid.uuid4().hex)
    before = None
    for part, month in enumerate(MONTHS):
        new = df.where(F.col("part") == part)
        target = add_month(new, month, folder, before)
        assert add_month(new, month, folder, before) == target
        before = month

        seen = df.where(F.col("part") <= part).withColumn("tokens", tokenize("text"))
        corpus = featurise(seen.withColumn("split", F.lit("train")).withColumn("n_tokens", F.size("tokens")), ("comment_id",))
        full = models.fit_model(corpus.train, models.NAIVE_BAYES, "counts")
        vocabulary, bayes = load_scorer(f"{target}/model").stages
        assert vocabulary.vocabulary == corpus.featurizer.terms
        assert bayes.theta.toArray() == pytest.approx(full.theta.toArray())
        assert bayes.pi.toArray() == pytest.approx(full.pi.toArray())
        corpus.release()
        summary = spark.read.parquet(f"{target}/summary").first()
        assert (summary.n_new, summary.n_rows, summary.n_bullying) == (30, 30 * part + 30, 10 * part + 10)


def test_a_month_needs_the_one_before(spark):
    df = spark.createDataFrame([(1, "a", 0)], "comment_id int, text string, label int")
    with pytest.raises(ValueError, match="has to be added before"):
        add_month(df, MONTHS[1], shared_path(spark, "monthly-models", uuid.uuid4().hex), MONTHS[0])
