"""Shared pieces of the DuckDB reference SQL that restates query results.

Each query with a SQL restatement keeps it as a constant beside its code;
these fragments spell out, once, the rules every one of them uses: the label
cast, the tokenizer, the hash split, the vocabulary and naive Bayes.  Tables
are referenced by name (``tagged_comments``, ``documents``, ...).
"""

from __future__ import annotations


def label_sql(tag: str) -> str:
    """DuckDB expression: integer label of a raw tag (null when not a plain decimal)."""
    t = f"trim({tag})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
    )


def tokens_sql(text: str) -> str:
    """DuckDB expression: the tokenizer's output for a text column.

    Lower-casing follows the full Unicode mapping, where capital I with dot
    above becomes "i" plus a combining dot.
    """
    low = f"lower(replace({text}, 'İ', 'i' || chr(775)))"
    stripped = f"regexp_replace({low}, '[ \\t\\n\\v\\f\\r]+$', '')"
    return (
        f"CASE WHEN length({low}) > 0 AND length({stripped}) = 0 THEN []::VARCHAR[] "
        f"ELSE string_split_regex({stripped}, '[ \\t\\n\\v\\f\\r]') END"
    )


def bucket_sql(key: str, seed: int = 42) -> str:
    """DuckDB expression: hash bucket 0..99 of a key."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % 100)"


def split_sql(key: str) -> str:
    return f"CASE WHEN {bucket_sql(key)} < 80 THEN 'train' ELSE 'test' END"


def labelled_comments_sql(extra: str = "", split_key: str = "comment_id", split: str | None = None) -> str:
    """CTE body: labelled export rows with rid, tokens and split.

    ``rid`` numbers the rows so repeated rows stay distinct.  ``split`` is an
    expression for the side; without it the key's hash decides.
    """
    extra_cols = f", {extra}" if extra else ""
    return f"""
  SELECT rid, comment_id, export_file, text, label, tokens, {split or split_sql(split_key)} AS split{extra_cols}
  FROM (
    SELECT row_number() OVER () AS rid, *, comments AS text, {label_sql('tagging')} AS label,
           {tokens_sql('comments')} AS tokens
    FROM tagged_comments
  ) WHERE text IS NOT NULL AND label IN (0, 1)"""


def naive_bayes_ctes(tfidf: bool = False, size: int = 20000, min_df: int = 2) -> str:
    """CTEs after ``lab`` (rid, label, tokens, split): vocabulary, features, model and test scores.

    Defines ``vocab``, ``n_train``, ``feat`` (rid, term, x), ``theta`` (c, term, w),
    ``prior`` (c, p) and ``pred`` (rid, s0, s1, prediction, p1) over test rows.
    """
    value = "r.tf * ln((n.n + 1.0) / (v.doc_freq + 1.0))" if tfidf else "r.tf"
    return f"""
train_terms AS (SELECT rid, unnest(tokens) AS term FROM lab WHERE split = 'train'),
stats AS (SELECT term, count(*) AS term_count, count(DISTINCT rid) AS doc_freq FROM train_terms GROUP BY term),
vocab AS (
  SELECT term, term_count, doc_freq, row_number() OVER (ORDER BY term_count DESC, term) - 1 AS term_index
  FROM stats WHERE doc_freq >= {min_df} QUALIFY term_index < {size}),
n_train AS (SELECT count(*) AS n FROM lab WHERE split = 'train'),
row_tf AS (
  SELECT rid, term, count(*) AS tf FROM (SELECT rid, unnest(tokens) AS term FROM lab) t
  JOIN vocab USING (term) GROUP BY rid, term),
feat AS (
  SELECT r.rid, r.term, {value} AS x FROM row_tf r JOIN vocab v USING (term) CROSS JOIN n_train n),
classes AS (SELECT * FROM (VALUES (0), (1)) t(c)),
class_sum AS (
  SELECT l.label AS c, f.term, sum(f.x) AS s FROM feat f JOIN lab l USING (rid)
  WHERE l.split = 'train' GROUP BY l.label, f.term),
grid AS (
  SELECT k.c, v.term, coalesce(cs.s, 0) AS s FROM classes k CROSS JOIN vocab v
  LEFT JOIN class_sum cs ON cs.c = k.c AND cs.term = v.term),
theta AS (
  SELECT c, term, ln((s + 1.0) / (sum(s) OVER (PARTITION BY c) + (SELECT count(*) FROM vocab))) AS w
  FROM grid),
prior AS (
  SELECT k.c, ln((count(l.rid) + 1.0) / ((SELECT n FROM n_train) + 2.0)) AS p
  FROM classes k LEFT JOIN lab l ON l.label = k.c AND l.split = 'train' GROUP BY k.c),
test_scores AS (
  SELECT l.rid, p.c, p.p + coalesce(sum(f.x * t.w), 0) AS score
  FROM lab l CROSS JOIN prior p
  LEFT JOIN feat f ON f.rid = l.rid
  LEFT JOIN theta t ON t.term = f.term AND t.c = p.c
  WHERE l.split = 'test' GROUP BY l.rid, p.c, p.p),
pred AS (
  SELECT rid, max(score) FILTER (WHERE c = 0) AS s0, max(score) FILTER (WHERE c = 1) AS s1,
         CASE WHEN max(score) FILTER (WHERE c = 1) > max(score) FILTER (WHERE c = 0) THEN 1 ELSE 0 END AS prediction,
         1.0 / (1.0 + exp(max(score) FILTER (WHERE c = 0) - max(score) FILTER (WHERE c = 1))) AS p1
  FROM test_scores GROUP BY rid)"""


def labelled_nb_sql(select: str, tfidf: bool = False, extra: str = "") -> str:
    """A full query: labelled comments, naive Bayes, then ``select`` over lab/pred."""
    return f"WITH lab AS MATERIALIZED ({labelled_comments_sql(extra)}),{naive_bayes_ctes(tfidf)}\n{select}"


def labelled_documents_sql() -> str:
    """CTE body: labelled documents with rid, tokens and split on doc_id."""
    return f"""
  SELECT row_number() OVER () AS rid, d.doc_id, d.text, l.toxic AS label,
         {tokens_sql('d.text')} AS tokens, {split_sql('d.doc_id')} AS split
  FROM documents d JOIN labels l USING (doc_id)
  WHERE d.text IS NOT NULL AND l.toxic IN (0, 1)"""


def scoring_ctes(source: str) -> str:
    """CTEs scoring new rows with the model of ``naive_bayes_ctes``.

    ``source`` is a SELECT with a ``text`` column; defines ``new_rows`` (nid,
    source columns, tokens) and ``new_pred`` (nid, prediction, p1).
    """
    return f""",
new_rows AS MATERIALIZED (
  SELECT row_number() OVER () AS nid, s.*, {tokens_sql('s.text')} AS new_tokens FROM ({source}) s),
new_tf AS (
  SELECT nid, term, count(*) AS x FROM (SELECT nid, unnest(new_tokens) AS term FROM new_rows) t
  JOIN vocab USING (term) GROUP BY nid, term),
new_scores AS (
  SELECT n.nid, p.c, p.p + coalesce(sum(f.x * t.w), 0) AS score
  FROM new_rows n CROSS JOIN prior p
  LEFT JOIN new_tf f ON f.nid = n.nid
  LEFT JOIN theta t ON t.term = f.term AND t.c = p.c
  GROUP BY n.nid, p.c, p.p),
new_pred AS (
  SELECT nid,
         CASE WHEN max(score) FILTER (WHERE c = 1) > max(score) FILTER (WHERE c = 0) THEN 1 ELSE 0 END AS prediction,
         1.0 / (1.0 + exp(max(score) FILTER (WHERE c = 0) - max(score) FILTER (WHERE c = 1))) AS p1
  FROM new_scores GROUP BY nid)"""


# The earliest delivery of every comment of the feed (ties are exact copies).
FIRST_DELIVERIES_SQL = """SELECT * FROM comment_stream QUALIFY row_number() OVER (
  PARTITION BY comment_id ORDER BY arrival_time, channel_id, event_time, comments) = 1"""


def comment_stream_scores_sql() -> str:
    """Scores of every comment's earliest delivery with text, by the export's naive Bayes model."""
    source = (
        f"SELECT comment_id, channel_id, event_time, comments AS text FROM ({FIRST_DELIVERIES_SQL}) "
        "WHERE comments IS NOT NULL"
    )
    return labelled_nb_sql(
        "SELECT n.comment_id, n.channel_id, n.event_time, p.prediction, p.p1 AS p_bullying "
        "FROM new_rows n JOIN new_pred p USING (nid)",
    ).replace("\nSELECT n.comment_id", scoring_ctes(source) + "\nSELECT n.comment_id", 1)
