import random

import numpy as np
from pyspark.sql import functions as F

from tagsift.llm.language import family_of, fit_svm, identify_languages, letter_run_shares

SYLLABLES = {
    "en": "the and ing tion er wh th ly ed".split(),
    "de": "der und ung schen ich tz ein keit".split(),
    "fr": "le et eau tion oi é ère que".split(),
    "es": "el ñ ción os as que ado ll".split(),
}
SCHEMA = "doc_id long, text string, lang string, lang_pred string, score string"


def made_up_text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_shares_do_not_depend_on_neighbours_signs_or_case():
    texts = ["Ab, c!", "", "123 \n", "ab c", "zzz"]
    shares, filled = letter_run_shares(texts)
    assert filled.tolist() == [True, False, False, True, True]
    assert np.array_equal(shares[0], shares[3])
    assert np.array_equal(shares[4], letter_run_shares(["zzz"])[0][0])
    assert np.allclose(shares.sum(1), filled)


def test_machine_separates_two_sides():
    rng = np.random.default_rng(1)
    side = np.where(rng.random(200) < 0.2, 1, -1).astype(np.float32)
    x = np.abs(rng.normal(size=(200, 30))).astype(np.float32)
    x[:, 3] += side + 1
    weights = fit_svm(x, side)
    assert (((x @ weights[:-1] + weights[-1]) > 0) == (side > 0)).mean() > 0.97


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(k, made_up_text(rng, lang, 40), lang, None, None) for k, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(None, None, "en"), (None, "", "de"), (1000, "§$% 12", "fr"), (1001, rows[0][1], None), (1001, rows[0][1], None)]
    odd += [(1002, made_up_text(rng, "es", 30_000), None)]
    df = spark.createDataFrame(rows + [(*r, "x", "y") for r in odd], SCHEMA)
    found = identify_languages(df, F.col("doc_id") % 3 != 0, per_language=30).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    right = [by_id[k].lang_pred == lang for k, _, lang, _, _ in rows if k % 3 == 0]
    assert sum(right) / len(right) > 0.97
    assert [(r.lang_pred, r.score) for r in found if r.doc_id in (None, 1000)] == [("und", 0)] * 3
    assert by_id[1001][1:] == by_id[0][1:]
    assert by_id[1002].lang_pred == "es"
    assert all(0 <= r.score <= 1 for r in found)


def test_one_language_none_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "one", "xx", "", ""), (2, "two", None, "", "")], SCHEMA)
    assert {r.lang_pred for r in identify_languages(df, F.lit(True)).collect()} == {"xx"}
    assert {r.lang_pred for r in identify_languages(df, F.lit(False)).collect()} == {"und"}
    assert identify_languages(df.limit(0), F.lit(True)).count() == 0


def test_families():
    assert family_of("en-US") == family_of("de") != family_of("pt_BR") == family_of("FR")
    assert family_of("tlh") == "tlh"
