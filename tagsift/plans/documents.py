"""The classification job on the shared document corpus, and scoring with it.

The corpus is ``documents`` joined to ``labels`` on ``doc_id``, with ``text``
as the comment and ``toxic`` as the label.  It goes through the same split,
vocabulary and naive Bayes steps as the comment export; the fitted model then
scores the unlabelled documents and the turns of the shared conversations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.labels import CLASSES
from tagsift.operators import evaluation, models
from tagsift.operators.layout import small_result
from tagsift.plans import sql_parts
from tagsift.plans.scoring import score_text
from tagsift.plans.training import FeaturisedCorpus, featurise, prepare
from tagsift.sources.tables import CONVERSATIONS, DOCUMENTS, LABELS, read_table

KEEP = ("doc_id",)


def document_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents: doc_id, text, label (toxic 0/1), text not null."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    labels = read_table(spark, data_dir, LABELS).select("doc_id", F.col("toxic").alias("label"))
    joined = docs.join(labels, "doc_id")
    return joined.where(F.col("text").isNotNull() & F.col("label").isin(*CLASSES))


def document_model(spark: SparkSession, data_dir: str) -> tuple[FeaturisedCorpus, PipelineModel, object]:
    """Featurised document corpus, scoring pipeline and fitted naive Bayes."""
    corpus = featurise(prepare(document_corpus(spark, data_dir), key="doc_id"), KEEP)
    fitted = models.fit_model(corpus.train, models.NAIVE_BAYES, "counts")
    fitted.setFeaturesCol("counts")
    pipeline = PipelineModel(stages=[corpus.featurizer.count_model(), fitted])
    return corpus, pipeline, fitted


def documents_toxic_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of naive Bayes on word counts over the labelled documents."""
    corpus, _, fitted = document_model(spark, data_dir)
    acc = evaluation.accuracy(models.predict(fitted, corpus.test, KEEP))
    out = small_result(
        acc.select(F.lit(corpus.n_train).cast("bigint").alias("n_train"), "n_test", "n_correct", "accuracy")
    )
    corpus.release()
    return out


def score_unlabelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes scores of documents with text and no label row."""
    corpus, pipeline, _ = document_model(spark, data_dir)
    corpus.release()
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text").where(F.col("text").isNotNull())
    labelled_ids = read_table(spark, data_dir, LABELS).select("doc_id")
    unlabelled = docs.join(labelled_ids, "doc_id", "left_anti")
    return score_text(pipeline, unlabelled, "text", KEEP, "p_toxic")


def score_conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes toxicity scores of every conversation turn with text."""
    corpus, pipeline, _ = document_model(spark, data_dir)
    corpus.release()
    turns = read_table(spark, data_dir, CONVERSATIONS).where(F.col("text").isNotNull())
    return score_text(pipeline, turns, "text", ("conv_id", "turn", "role"), "p_toxic")


_DOCS = f"WITH lab AS MATERIALIZED ({sql_parts.labelled_documents_sql()}),{sql_parts.naive_bayes_ctes()}"

# Held-out accuracy of naive Bayes on counts over the labelled documents.
DOCUMENTS_TOXIC_NAIVE_BAYES_SQL = f"""{_DOCS}
SELECT (SELECT n FROM n_train) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE p.prediction = l.label) AS n_correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE p.prediction = l.label))::DOUBLE / count(*) END AS accuracy
FROM lab l JOIN pred p USING (rid)"""

# Scores of documents with text and no label row.
SCORE_UNLABELLED_DOCUMENTS_SQL = f"""{_DOCS}{sql_parts.scoring_ctes(
    "SELECT doc_id, text FROM documents WHERE text IS NOT NULL AND doc_id NOT IN (SELECT doc_id FROM labels)")}
SELECT n.doc_id, p.prediction, p.p1 AS p_toxic FROM new_rows n JOIN new_pred p USING (nid)"""

# Scores of every conversation turn with text.
SCORE_CONVERSATION_TURNS_SQL = f"""{_DOCS}{sql_parts.scoring_ctes(
    "SELECT conv_id, turn, role, text FROM conversations WHERE text IS NOT NULL")}
SELECT n.conv_id, n.turn, n.role, p.prediction, p.p1 AS p_toxic FROM new_rows n JOIN new_pred p USING (nid)"""
