"""A Merkle manifest of a dataset: one root for all rows, and a short proof for each.

Rows are leaves.  Those of a group (a source, say) form a tree in which every 16
nodes in a row have a parent, and the groups' roots form one more tree.

Trees are built in pages of 4096 leaves.  A page's builder appends each node to
its log once the node is complete, children before parents.  The roots of a tree's
pages are the leaves of the next round.  A node's position in the log follows from
the sizes of the subtrees before it, so a proof finds its siblings without an
index.  Proofs are put together from the top: each page hands its leaves the path
above it, so no node is looked up by more than one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.operators.ranking import rank_within

ARITY = 16
PAGE_HEIGHT = 3
#: Leaves of a page.
PAGE = ARITY**PAGE_HEIGHT
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each as byte count, colon and text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def height(n: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while ARITY**levels < n:
        levels += 1
    return levels


def append_nodes(leaves: Sequence[str], levels: int) -> list[str]:
    """Digests of all nodes, in the order in which they are complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        runs[level].append(digest)
        if len(runs[level]) == ARITY and level < levels:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(level + 1, sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def position(level: int, k: int, n: int) -> int:
    """Where the log of ``n`` leaves holds the ``k``-th node of a level.

    Before its first leaf, one node of each level is complete for every full
    subtree of that level.  The node ends its own subtree.
    """
    first = k * ARITY**level
    leaves = min(n - first, ARITY**level)
    before = sum(first // ARITY**x for x in range(height(first + 1) + 1))
    return before + sum(-(-leaves // ARITY**x) for x in range(level + 1)) - 1


def sibling_runs(log: Sequence[str], n: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each level and node below the root: its siblings to the left and to the right."""
    found = []
    for level in range(levels):
        nodes = [log[position(level, k, n)] for k in range(-(-n // ARITY**level))]
        sides = []
        for k in range(len(nodes)):
            start = k - k % ARITY
            sides.append(("".join(nodes[start:k]), "".join(nodes[k + 1 : start + ARITY])))
        found.append(sides)
    return found


def page_height(n: int) -> int:
    """Levels of a page in a tree of ``n`` leaves: even a short last page is as high as the others."""
    return PAGE_HEIGHT if n > PAGE else height(n)


def build_page(leaves: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    place, n = leaves["place"][0].as_py(), leaves["n"][0].as_py()
    log = append_nodes(leaves["digest"].to_pylist(), page_height(n))
    return pa.table(
        {
            "tree": leaves["tree"][:1],
            "page": pa.array([place // PAGE], pa.int64()),
            "n": pa.array([n], pa.int64()),
            "nodes": pa.array([log], pa.list_(pa.string())),
        }
    )


def write_pages(leaves: DataFrame, folder: str) -> list[tuple[DataFrame, DataFrame]]:
    """Build all trees of ``leaves`` (tree, place, n, digest), one round of pages after the other.

    Returns each round's leaves and pages.
    """
    spark, rounds = leaves.sparkSession, []
    page = F.floor(F.col("place") / PAGE).alias("page")
    while True:
        path = f"{folder}/round-{len(rounds)}"
        pages = leaves.select("tree", "place", "n", "digest").groupBy("tree", page)
        pages.applyInArrow(build_page, "tree string, page long, n long, nodes array<string>").write.parquet(path)
        pages = spark.read.parquet(path)
        rounds.append((leaves, pages))
        leaves = pages.where(F.col("n") > PAGE).select(
            "tree",
            F.col("page").alias("place"),
            F.ceil(F.col("n") / PAGE).alias("n"),
            F.element_at("nodes", -1).alias("digest"),
        )
        if leaves.isEmpty():
            return rounds


def tree_roots(rounds: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """tree, subroot of every tree."""
    roots = None
    for _, pages in rounds:
        top = pages.where(F.col("n") <= PAGE).select("tree", F.element_at("nodes", -1).alias("subroot"))
        roots = top if roots is None else roots.unionByName(top)
    return roots


def find_paths(rounds: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """The first round's leaves with ``path``, the siblings on every level from leaf to root.

    ``above`` has for every tree its subroot and the path from there on.
    """
    known = None
    for leaves, pages in reversed(rounds):
        top = pages.where(F.col("n") <= PAGE).join(above, "tree")
        if known is not None:
            inner = pages.where(F.col("n") > PAGE).join(
                known.select("tree", F.col("place").alias("page"), "subroot", "path"), ["tree", "page"]
            )
            top = top.unionByName(inner)
        known = add_paths(leaves, top)
    return known


def add_paths(leaves: DataFrame, pages: DataFrame) -> DataFrame:
    """Leaves with the subroot and path that their pages know."""
    columns = [c for c in leaves.columns if c != "n"]

    def prove(rows: pa.Table, page: pa.Table) -> pa.Table:
        n, number = page["n"][0].as_py(), page["page"][0].as_py()
        own = min(n - number * PAGE, PAGE)
        runs = sibling_runs(page["nodes"][0].as_py(), own, page_height(n))
        upper = [(run["left"], run["right"]) for run in page["path"][0].as_py()]
        sides, ends = [], [0]
        for place in rows["place"].to_pylist():
            k = place - number * PAGE
            sides += [run[k // ARITY**level] for level, run in enumerate(runs)]
            sides += upper
            ends.append(len(sides))
        left, right = (pa.array([side[x] for side in sides], pa.string()) for x in (0, 1))
        path = pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.StructArray.from_arrays([left, right], ["left", "right"])
        )
        subroot = pa.array(page["subroot"].to_pylist() * rows.num_rows, pa.string())
        return rows.select(columns).append_column("subroot", subroot).append_column("path", path)

    schema = T.StructType([leaves.schema[c] for c in columns]).add("subroot", "string")
    schema = schema.add("path", T.DataType.fromDDL(PATH))
    own_page = leaves.withColumn("page", F.floor(F.col("place") / PAGE)).groupBy("tree", "page")
    return own_page.cogroup(pages.groupBy("tree", "page")).applyInArrow(prove, schema)


def fold(path: Column, leaf: Column) -> Column:
    """The root that a leaf leads to when it is hashed with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def placed_leaves(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Leaves with their ``place`` in the tree, from 0, and the tree's size ``n``."""
    ranked = rank_within(leaves, "tree", [F.col(c) for c in order], "rank", folder)
    sizes = leaves.sparkSession.read.parquet(folder).groupBy("tree").agg(F.count("*").alias("n"))
    return ranked.join(sizes, "tree").withColumn("place", F.col("rank") - 1).drop("rank")


def prove_rows(
    rows: DataFrame, folder: str, group_col: str, id_col: str, leaf_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Write the manifest of ``rows`` to ``folder``; returns each row with its proof.

    ``leaf_col`` holds the rows' digests, ``keep`` names columns to carry along.
    Columns of the result: ``id_col``, those kept, leaf, subroot, root and path;
    :func:`fold` leads from a leaf over its path to the root.

    A group's leaves are ordered by id, null first; rows with equal ids by digest,
    so repeated rows are leaves of their own.  Groups are ordered by their UTF-8
    bytes; a null group is a group like others and comes first.  An empty table has
    no root and gives no rows; columns not named are ignored.
    """
    spark = rows.sparkSession
    # A mark before each name keeps the null group apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), rows[group_col].cast("string")), F.lit(""))
    kept = [rows[c].alias(f"keep_{k}") for k, c in enumerate(keep)]
    leaves = rows.select(tree.alias("tree"), rows[id_col].alias("id"), rows[leaf_col].alias("digest"), *kept)
    trees = write_pages(placed_leaves(leaves, ["id", "digest"], f"{folder}/leaves"), f"{folder}/groups")

    roots = tree_roots(trees).select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("subroot").alias("digest"))
    groups = write_pages(placed_leaves(roots, ["id"], f"{folder}/subroots"), f"{folder}/dataset")
    top = tree_roots(groups).first()
    nothing = F.lit("").alias("subroot"), F.array().cast(PATH).alias("path")
    above = find_paths(groups, spark.range(1).select(F.lit("").alias("tree"), *nothing)).select(
        F.col("id").alias("tree"), F.col("digest").alias("subroot"), "path"
    )
    return find_paths(trees, above).select(
        F.col("id").alias(id_col),
        *[F.col(f"keep_{k}").alias(c) for k, c in enumerate(keep)],
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(top["subroot"] if top else None).cast("string").alias("root"),
        "path",
    )
