"""Language identification in two steps: the family first, then the language within it.

Texts are described by how often they have each run of one to three letters,
hashed to a fixed number of places.  A linear support vector machine for every two
families, and for every two languages of a family, tells the two apart.  At both
steps the candidate that wins most comparisons is chosen.

The machines learn from a bounded sample of the labelled texts.  Each is fitted in
a task of its own, on the texts of its two sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.llm.hashing import mix

#: Places that letter runs are hashed to.
WIDTH = 8192
UNKNOWN = "und"

#: Language codes (ISO 639-1) by family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-aryan": "as bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def family_of(lang: str) -> str:
    """The family of a language tag such as ``en`` or ``pt-BR``; unlisted ones are on their own."""
    code = lang.strip().lower().replace("_", "-").split("-")[0]
    return FAMILY_OF.get(code, code)


@cache
def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_run_shares(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of its letter runs in each place, and whether it has a letter.

    A run may begin or end at a word's edge, but never spans two words.
    """
    points = [np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    gap = np.zeros(1, np.uint32)
    data = np.concatenate([part for p in points for part in (gap, p)] + [gap])
    owner = np.repeat(np.arange(len(texts)), [len(p) + 1 for p in points])
    letters = letter_table()[data]
    data = np.where(letters, data, 0).astype(np.uint64)
    here, before, after = data[:-1], np.r_[data[:1], data[:-2]], data[1:]
    whole = here > 0
    runs = [here, (here << np.uint64(21)) | after, (before << np.uint64(42)) | (here << np.uint64(21)) | after]
    places = [mix(run[whole] * np.uint64(3) + np.uint64(k)) % np.uint64(WIDTH) for k, run in enumerate(runs)]
    row = owner[whole] * WIDTH
    found = np.bincount(np.concatenate([row + p.astype(np.int64) for p in places]), minlength=len(texts) * WIDTH)
    found = found.reshape(len(texts), WIDTH).astype(np.float32)
    total = found.sum(1, keepdims=True)
    return found / np.maximum(total, 1), total[:, 0] > 0


def slices(texts: list[str], characters: int = 500_000, most: int = 128) -> Iterator[slice]:
    """Cut a batch so that the texts of a part are few and not too long together."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        if k > start and (size + len(text) > characters or k - start == most):
            yield slice(start, k)
            start, size = k, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def fit_svm(x: np.ndarray, side: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights and intercept of a linear support vector machine; ``side`` is 1 or -1.

    Minimises the squared hinge loss, both sides weighing the same, by accelerated
    gradient steps.  Places are scaled by their usual share, so rare ones count too.
    """
    scale = 1 / np.sqrt(x.mean(0) + 1e-5)
    x = np.c_[x * scale, np.ones(len(x), np.float32)].astype(np.float32)
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        v = x.T @ (share * (x @ v))
        curvature = float(np.linalg.norm(v))
        v /= curvature
    step = 1 / (2.2 * curvature + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        short = np.maximum(1 - side * (x @ ahead), 0)
        new = ahead - step * (penalty * ahead - 2 * (x.T @ (share * side * short)))
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return np.r_[w[:-1] * scale, w[-1]].astype(np.float32)


@dataclass
class Machines:
    """Everything needed to choose among some candidates: one column of weights for every two."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def choose(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner for each text, and how sure its closest comparison was (0 to 1)."""
        won = np.zeros((len(shares), len(self.names)), np.float64)
        surest = np.ones_like(won)
        margins = shares @ self.weights[:-1] + self.weights[-1]
        chances = 1 / (1 + np.exp(-2 * np.clip(margins, -15, 15)))
        for (a, b), p in zip(self.pairs, chances.T):
            won[:, a] += (p >= 0.5) + p / 1000  # sums of chances settle ties
            won[:, b] += (p < 0.5) + (1 - p) / 1000
            surest[:, a] = np.minimum(surest[:, a], p)
            surest[:, b] = np.minimum(surest[:, b], 1 - p)
        best = won.argmax(1)
        return best, surest[np.arange(len(best)), best]


def bounded_sample(labelled: DataFrame, per_language: int, most_languages: int) -> tuple[DataFrame, list[str]]:
    """About ``per_language`` texts of each of the most frequent languages, chosen by hashed id."""
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    if not counts:
        return labelled.limit(0), []
    shares = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], per_language / r["count"])])
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(chance < shares[F.col("lang")]).dropDuplicates(["lang", "text"]), [r["lang"] for r in counts]


def fit_machines(sample: DataFrame, langs: list[str]) -> tuple[Machines, dict[str, Machines]]:
    """The machines between families, and those within each family."""
    families: dict[str, list[str]] = {}
    for lang in sorted(langs):
        families.setdefault(family_of(lang), []).append(lang)
    names = sorted(families)
    groups = {"": names} | families

    # Each text takes part in the comparisons of its language.  A family's languages share its part in those of families.
    parts = []
    for lang in langs:
        family = family_of(lang)
        sides = [("", family, other, len(families[family])) for other in names]
        sides += [(family, lang, other, 1) for other in families[family]]
        parts += [(lang, g, min(a, b), max(a, b), a < b, one_in) for g, a, b, one_in in sides if a != b]
    table = sample.sparkSession.createDataFrame(
        parts, "lang string, grp string, a string, b string, is_a boolean, one_in int"
    )
    taken = F.pmod(F.xxhash64("text"), F.col("one_in")) == 0
    dealt = sample.select("lang", "text").join(F.broadcast(table), "lang").where(taken).drop("lang", "one_in")

    def fit(rows: pa.Table) -> pa.Table:
        texts = rows["text"].to_pylist()
        found = [letter_run_shares(texts[s]) for s in slices(texts)]
        shares, filled = (np.concatenate(x) for x in zip(*found))
        side = np.where(np.array(rows["is_a"].to_pylist()), 1, -1).astype(np.float32)
        weights = fit_svm(shares[filled], side[filled]) if filled.any() else np.zeros(WIDTH + 1, np.float32)
        return rows.select(["grp", "a", "b"])[:1].append_column("weights", pa.array([weights], pa.list_(pa.float32())))

    fitted = dealt.groupBy("grp", "a", "b").applyInArrow(fit, "grp string, a string, b string, weights array<float>")
    weights = {(r.grp, r.a, r.b): np.array(r.weights, np.float32) for r in fitted.collect()}
    machines = {}
    for group, own in groups.items():
        pairs = [(i, j) for i in range(len(own)) for j in range(i + 1, len(own)) if (group, own[i], own[j]) in weights]
        columns = [weights[group, own[i], own[j]] for i, j in pairs]
        machines[group] = Machines(own, pairs, np.array(columns, np.float32).reshape(-1, WIDTH + 1).T)
    return machines.pop(""), machines


def identify_languages(
    docs: DataFrame,
    learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 500,
    most_languages: int = 100,
) -> DataFrame:
    """id, lang_pred and score (0 to 1) for every document.

    The machines learn from documents that meet ``learn`` and have a language: from
    about ``per_language`` distinct texts of each of the ``most_languages`` most
    frequent ones.  The score is the chance of the closest comparison that the
    language won.

    Null texts and texts without letters are ``und`` with score 0, as are all texts
    if there is nothing to learn from.  Null ids and repeated rows are documents like
    others, equal texts get equal results, an empty table gives no rows and other
    columns are ignored.
    """
    labelled = docs.where(learn & docs[lang_col].isNotNull() & docs[text_col].isNotNull()).select(
        docs[id_col].alias("id"), docs[text_col].alias("text"), docs[lang_col].cast("string").alias("lang")
    )
    families, languages = fit_machines(*bounded_sample(labelled, per_language, most_languages))

    def identify(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        shares, filled = letter_run_shares(texts)
        found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if families.names:
            family, sure = families.choose(shares)
            for k, name in enumerate(families.names):
                own = np.flatnonzero(filled & (family == k))
                best, chance = languages[name].choose(shares[own])
                found[own] = np.array(languages[name].names, object)[best]
                score[own] = np.minimum(chance, sure[own])
        return found, score

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in slices(texts):
                found, score = identify(texts[part])
                ids = batch.column(0).slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(found, pa.string()), pa.array(score, pa.float64())], [id_col, "lang_pred", "score"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col], docs[text_col]).mapInArrow(
        predict, f"`{id_col}` {kind}, lang_pred string, score double"
    )
