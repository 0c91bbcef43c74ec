import random
import uuid
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tagsift.llm import manifest
from tagsift.sources.storage import shared_path

SCHEMA = "id long, grp string, text string, tree string, digest string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[k : k + 16]) for k in range(0, len(below), 16)])
    return levels


def siblings(levels: list[list[str]], k: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        start = k - k % 16
        found += level[start:k] + level[k + 1 : start + 16]
        k //= 16
    return found


@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257, 300, 4096])
def test_log_holds_every_node_at_its_position(n):
    levels = levels_of([f"{k:064}" for k in range(n)])
    log = manifest.append_nodes(levels[0], manifest.height(n))
    assert len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        assert [log[manifest.position(level, k, n)] for k in range(len(nodes))] == nodes


def test_proofs_equal_those_of_a_plain_tree(spark):
    """The largest group takes three pages, the last of them with few leaves."""
    rng = random.Random(3)
    rows = [(k, rng.choice(["big", "big", "big", "é", "z", None]), f"t{k}", "x", "y") for k in range(700)]
    rows += [(k, "big", "t", None, None) for k in range(1000, 8800)]
    rows += [(None, "big", None, None, None), (5, "big", "again", "", ""), (9, "", "", "", "")]
    rows += [rows[5], rows[5], (900, "alone", "a", None, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.leaf_digest(F.col("id"), F.col("text")))
    folder = shared_path(spark, "manifests", uuid.uuid4().hex)
    found = manifest.prove_rows(df, folder, "grp", "id", "leaf", keep=["digest", "grp"])
    found = found.withColumn("folded", manifest.fold(F.col("path"), F.col("leaf"))).collect()

    groups: dict[str | None, list[tuple]] = {}
    for key, group, text, _, _ in rows:
        fields = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text))
        groups.setdefault(group, []).append((key is not None, key or 0, digest(fields)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels_of([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    top = levels_of([tree[-1][0] for tree in trees])
    expected = []
    for at, tree in enumerate(trees):
        for k, leaf in enumerate(tree[0]):
            expected.append((leaf, tree[-1][0], "".join(siblings(tree, k) + siblings(top, at))))
    assert sorted((r.leaf, r.subroot, "".join(s.left + s.right for s in r.path)) for r in found) == sorted(expected)
    assert {r.root for r in found} == {r.folded for r in found} == {top[-1][0]}
    assert {r.grp for r in found} == set(groups)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    folder = shared_path(spark, "manifests", uuid.uuid4().hex)
    assert manifest.prove_rows(df, folder, "grp", "id", "digest").count() == 0
