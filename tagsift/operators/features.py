"""Text features: vocabulary, term counts, IDF weights and TF-IDF.

The vocabulary is fitted on training rows only.  One aggregation over the
training rows' tokens yields, per term, the total count and the number of
rows that hold it, plus (through one marker entry per row) the number of
training rows.  Partial aggregation on the map side collapses common words
before the shuffle, so frequent terms do not skew it.  The kept terms are the
``size`` most frequent among those found in at least ``min_df`` rows, ranked
by count descending and then by term, which makes the choice at the cut
independent of partitioning.

The fitted state is small by construction (at most ``size`` terms and weights)
and lives on the driver as a ``CountVectorizerModel`` plus an IDF vector; row
vectors are produced by those JVM transformers inside the scan stage, without
any shuffle.  IDF is ``ln((N + 1) / (df + 1))`` and is applied with
``ElementwiseProduct``, which keeps stored zeros for terms in every training
row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Defaults of the classification jobs: keep the 20,000 most frequent training
# terms among those present in at least 2 training rows.
VOCABULARY_SIZE = 20_000
MIN_DOC_FREQ = 2

def term_statistics(
    tokens: DataFrame, tokens_col: str = "tokens", by: tuple[str, ...] = ()
) -> DataFrame:
    """Per term (and ``by`` group): total occurrences and number of rows holding it.

    Each row emits its tokens, then its distinct tokens, then one null marker;
    the position tells an occurrence from a holding row.  So one generator and
    one aggregation give both counts, and the marker's ``doc_freq`` is the
    number of input rows.  Partial aggregation before the shuffle collapses
    frequent terms inside each task.
    """
    arr = F.col(tokens_col)
    marker = F.array(F.lit(None).cast("string"))
    # An outer generator: Catalyst infers no "non-empty array" filter for it,
    # which would be pushed below the projection and tokenize every row twice.
    entries = tokens.select(
        *by,
        F.size(arr).alias("_n"),
        F.posexplode_outer(F.concat(arr, F.array_distinct(arr), marker)).alias("_pos", "term"),
    ).where(F.col("_pos").isNotNull())
    return entries.groupBy(*by, "term").agg(
        F.count_if(F.col("_pos") < F.col("_n")).alias("term_count"),
        F.count_if(F.col("_pos") >= F.col("_n")).alias("doc_freq"),
    )


def idf_value(n_rows: int, doc_freq: int) -> float:
    """Smoothed inverse document frequency, ``ln((N + 1) / (df + 1))``."""
    return math.log((n_rows + 1.0) / (doc_freq + 1.0))


def _java_string_array(spark: SparkSession, items: list[str]):
    """A JVM ``String[]`` of ``items``, built with one call.

    Copying a Python list into a JVM array element by element costs one
    Py4J round trip per element (seconds for a 20,000-term vocabulary);
    joining on a line feed, which never occurs inside a token, and splitting
    on the JVM side moves it at once.
    """
    jvm = spark.sparkContext._jvm
    return jvm.java.util.regex.Pattern.compile("\n").split("\n".join(items), -1)


#: Stands in for an empty vocabulary in count vectors; no token holds a space.
NO_TERM = " "


@dataclass
class TextFeaturizer:
    """Fitted vocabulary and IDF; turns token arrays into count and TF-IDF vectors."""

    terms: list[str]
    term_counts: list[int]
    doc_freqs: list[int]
    n_train: int
    tokens_col: str = "tokens"
    counts_col: str = "counts"
    tfidf_col: str = "tfidf"
    _vocabulary_table: DataFrame | None = field(default=None, repr=False)

    @property
    def size(self) -> int:
        return len(self.terms)

    @property
    def idf(self) -> list[float]:
        return [idf_value(self.n_train, df) for df in self.doc_freqs]

    def count_model(self) -> CountVectorizerModel:
        """The vocabulary as a ``CountVectorizerModel`` (term i counts into index i)."""
        spark = SparkSession.getActiveSession()
        terms = self.terms or [NO_TERM]
        if spark is None or any("\n" in t for t in terms):
            model = CountVectorizerModel.from_vocabulary(terms, inputCol=self.tokens_col)
        else:
            java_class = spark.sparkContext._jvm.org.apache.spark.ml.feature.CountVectorizerModel
            model = CountVectorizerModel(java_class(_java_string_array(spark, terms)))
            model.setInputCol(self.tokens_col)
        return model.setOutputCol(self.counts_col)

    def idf_model(self) -> ElementwiseProduct:
        return ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf or [0.0]), inputCol=self.counts_col, outputCol=self.tfidf_col
        )

    def transform(self, df: DataFrame, tfidf: bool = True) -> DataFrame:
        """Append the count vector (and the TF-IDF vector) to rows with tokens."""
        out = self.count_model().transform(df)
        return self.idf_model().transform(out) if tfidf else out

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """The vocabulary as a table: term_index, term, term_count, doc_freq, idf.

        Built from one row of arrays exploded by Spark (cheap to ship), and
        kept for reuse.  Its size is bounded by the fitted vocabulary size, so
        it is safe to broadcast in joins.
        """
        if self._vocabulary_table is None:
            row = spark.createDataFrame(
                [(self.terms, self.term_counts, self.doc_freqs, self.idf)],
                "term array<string>, term_count array<bigint>, doc_freq array<bigint>, idf array<double>",
            )
            entries = F.arrays_zip("term", "term_count", "doc_freq", "idf")
            self._vocabulary_table = row.select(F.posexplode(entries).alias("term_index", "e")).select(
                F.col("term_index").cast("int"), "e.term", "e.term_count", "e.doc_freq", "e.idf"
            )
        return self._vocabulary_table


def fit_featurizer(
    train: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DOC_FREQ,
    tokens_col: str = "tokens",
) -> TextFeaturizer:
    """Fit the vocabulary and IDF on training rows holding a tokens column.

    If no term occurs in ``min_df`` rows the vocabulary is empty: count vectors
    hold nothing, and models predict from what they know of the classes.
    """
    if size < 1:
        raise ValueError(f"vocabulary size must be positive, got {size}")
    stats = term_statistics(train, tokens_col)
    candidates = stats.where(F.col("term").isNull() | (F.col("doc_freq") >= min_df))
    # Top-k without a global sort: each partition keeps its best size+1 rows
    # (the marker row sorts first), then one task merges them.
    top = candidates.orderBy(
        F.col("term").isNotNull(), F.desc("term_count"), F.asc("term")
    ).limit(size + 1)
    rows = top.collect()
    n_train = 0
    terms, counts, dfs = [], [], []
    for r in rows:
        if r["term"] is None:
            n_train = int(r["doc_freq"])
        else:
            terms.append(r["term"])
            counts.append(int(r["term_count"]))
            dfs.append(int(r["doc_freq"]))
    return TextFeaturizer(terms, counts, dfs, n_train, tokens_col=tokens_col)


def vector_entries(vec: Column | str) -> Column:
    """``array<struct<index:int, value:double>>`` of a vector's stored entries.

    Sparse vectors give their stored entries, stored zeros included; dense
    vectors give their non-zero entries.
    """
    v = F.unwrap_udt(F.col(vec) if isinstance(vec, str) else vec)
    sparse = F.arrays_zip(v["indices"].alias("index"), v["values"].alias("value"))
    dense = F.filter(
        F.transform(
            v["values"], lambda x, i: F.struct(i.alias("index"), x.alias("value"))
        ),
        lambda e: e["value"] != 0.0,
    )
    return F.when(v["type"] == 0, sparse).otherwise(dense)


def long_form(
    df: DataFrame,
    vec_col: str,
    vocabulary: DataFrame,
    keep: tuple[str, ...],
    value_name: str = "value",
) -> DataFrame:
    """One row per input row and stored vector entry, with the entry's term.

    The vocabulary table is bounded by the vocabulary size, so it is broadcast.
    """
    exploded = (
        df.select(*keep, F.explode_outer(vector_entries(vec_col)).alias("e"))
        .where(F.col("e").isNotNull())
        .select(*keep, F.col("e.index").alias("term_index"), F.col("e.value").alias(value_name))
    )
    terms = F.broadcast(vocabulary.select("term_index", "term"))
    return exploded.join(terms, "term_index").select(*keep, "term", value_name)
