"""Groups of similar documents: an n-gram Jaccard join by an LSH forest.

Documents are sets of word n-grams.  In each tree of the forest a distinct set has a
label of several MinHash values.  Sorted labels form a prefix trie: sets that share a
prefix stand next to each other.  The matched prefix is shortened from the full label
until the expected share of found pairs at the threshold reaches the target recall, and
once more for sets that have found no match in any tree.  Sets below one such prefix are
candidates.

Candidates are then verified exactly.  Connected candidates are dealt out in
blocks, and a task compares two blocks at a time, counting common n-grams by
matrix products.  It gives back one row per set, never the pairs, so large
groups of near copies grow no output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.operators.components import connected_components
from tagsift.llm.hashing import mix, shingles
from tagsift.sources.storage import checkpointed, shared_path, stored

#: Bits kept of each MinHash value in a label.
VALUE_BITS = 5
LINK_COLUMNS = ["tree", "label", "set", "b", "common"]
LINK_SCHEMA = "tree int, label long, set long, b long, common int"


def prefix_length(threshold: float, trees: int, depth: int, recall: float) -> int:
    """Shorten the matched prefix from full depth until pairs at the threshold reach the recall."""
    for length in range(depth, 0, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    return 1


def trie_labels(sets: list[np.ndarray], trees: int, depth: int, seed: int = 11) -> np.ndarray:
    """For each set and tree, ``depth`` MinHash values of ``VALUE_BITS`` bits, first value highest."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, (trees, depth), np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, (trees, depth), np.uint32)
    labels = np.empty((len(sets), trees), np.int64)
    at = 0
    while at < len(sets):  # slices that fit the processor's cache
        end, n = at, 0
        while end < len(sets) and (n < 30_000 or end == at):
            n += len(sets[end])
            end += 1
        values = (np.concatenate(sets[at:end]) >> np.uint64(32)).astype(np.uint32)
        first = np.cumsum([0] + [len(s) for s in sets[at : end - 1]])
        for tree in range(trees):
            label = np.zeros(end - at, np.uint64)
            for a, b in zip(factors[tree], offsets[tree]):
                least = mix(np.minimum.reduceat(values * a + b, first).astype(np.uint64))
                label = label << np.uint64(VALUE_BITS) | least >> np.uint64(64 - VALUE_BITS)
            labels[at:end, tree] = label.view(np.int64)
        at = end
    return labels


def trie_links(
    batches: Iterator[pa.RecordBatch], depth: int, length: int, shorter: int
) -> Iterator[pa.RecordBatch]:
    """Links between sets with a common prefix, from rows sorted by tree, label and set.

    Sets that share ``length`` values are linked to one of them; neighbours that share only
    ``shorter`` values, to each other.  The first and the last row come back with their
    label and without a partner, to be compared with those of other tasks.
    """
    limits = np.int64(1) << np.arange(0, VALUE_BITS * depth, VALUE_BITS, np.int64)

    def linked(a: np.ndarray, b: np.ndarray, common: int) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays(
            [*none, pa.array(a), pa.array(b), pa.array(np.full(len(a), common, np.int32))], LINK_COLUMNS
        )

    def end_row(row: list[np.ndarray]) -> pa.RecordBatch:
        known = [pa.array(column.astype(kind)) for column, kind in zip(row, (np.int32, np.int64, np.int64))]
        return pa.RecordBatch.from_arrays([*known, pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32())], LINK_COLUMNS)

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if last is None:
            yield end_row([column[:1] for column in rows])
        else:
            rows = [np.concatenate(pair) for pair in zip(last, rows)]
        last = [column[-1:] for column in rows]
        tree, label, sets = rows
        common = depth - np.searchsorted(limits, label[1:] ^ label[:-1], "right")
        common[tree[1:] != tree[:-1]] = 0
        starts = np.flatnonzero(np.r_[True, common < length])
        hubs = np.repeat(np.minimum.reduceat(sets, starts), np.diff(np.r_[starts, len(sets)]))
        yield linked(sets[sets != hubs], hubs[sets != hubs], length)
        loose = np.flatnonzero((common >= shorter) & (common < length))
        yield linked(sets[loose], sets[loose + 1], shorter)
    if last is not None:
        yield end_row(last)


def forest_candidates(labelled: DataFrame, depth: int, length: int, shorter: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all candidates, from sets with one label per tree (``labels``).

    All tries are sorted at once and cut into tasks of even size, also where many sets
    share a prefix.  A prefix that goes on in the next task is followed through the ends
    of the tasks, two rows each.
    """
    order = ["tree", "label", "set"]
    compare = lambda batches: trie_links(batches, depth, length, shorter)
    leaves = labelled.select(F.posexplode("labels").alias("tree", "label"), "set").select(*order)
    links = stored(leaves.orderBy(*order).mapInArrow(compare, LINK_SCHEMA))
    ends = links.where("b is null").select(*order).repartition(1).sortWithinPartitions(*order)
    links = links.unionByName(ends.mapInArrow(compare, LINK_SCHEMA)).where("b is not null")

    pairs = links.select(F.col("set").alias("a"), "b", "common").distinct()
    close, loose = pairs.where(F.col("common") == length), pairs.where(F.col("common") < length)
    matched = close.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    lonely = [loose.join(matched, loose[side] == matched["set"], "left_anti") for side in ("a", "b")]
    return close.unionByName(lonely[0]).unionByName(lonely[1]).select("a", "b")


def set_id(values: np.ndarray) -> int:
    """One number for a set; equal sets have equal numbers."""
    total = mix(values).sum(dtype=np.uint64) + np.uint64(len(values))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def common_counts(rows: list[np.ndarray], columns: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Size of the intersection of every row set with every column set."""
    sides = [rows, columns]
    values = [np.concatenate(side) for side in sides]
    owners = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in sides]
    shared = np.intersect1d(np.unique(values[0]), np.unique(values[1]), assume_unique=True)
    places = [np.searchsorted(shared, v) for v in values]
    known = [shared[np.minimum(p, len(shared) - 1)] == v if len(shared) else v < v for p, v in zip(places, values)]
    counts = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, len(shared), width):
        parts = []
        for side, place, owner, ok in zip(sides, places, owners, known):
            here = ok & (place >= start) & (place < start + width)
            part = np.zeros((len(side), width), np.float32)
            part[owner[here], place[here] - start] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts


def link_blocks(
    sets: list[np.ndarray], copies: np.ndarray, block: np.ndarray, threshold: float, tile: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set and the first set it is connected with, comparing tile by tile.

    With two blocks, only pairs across them count; with one, all pairs.
    """
    links, parent = np.zeros(len(sets), np.int64), np.arange(len(sets))

    def find(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    sides = [np.flatnonzero(block == b) for b in np.unique(block)]
    one = len(sides) == 1
    sizes = np.array([len(s) for s in sets])
    for x in range(0, len(sides[0]), tile):
        for y in range(x if one else 0, len(sides[-1]), tile):
            a, b = sides[0][x : x + tile], sides[-1][y : y + tile]
            common = common_counts([sets[k] for k in a], [sets[k] for k in b])
            linked = common >= threshold * (sizes[a][:, None] + sizes[b] - common) - 1e-3
            if one and x == y:
                np.fill_diagonal(linked, False)
            links[a] += linked @ copies[b]
            if not (one and x == y):
                links[b] += copies[a] @ linked
            # Connect each row with its first partner, and each further partner through its first row.
            some = linked.any(1)
            for k, partner in zip(a[some].tolist(), b[linked.argmax(1)[some]].tolist()):
                parent[find(max(k, partner))] = find(min(k, partner))
            for i in np.flatnonzero(some).tolist():
                root = find(int(a[i]))
                for k in b[linked[i]].tolist():
                    if parent[k] != root:
                        parent[find(k)] = root
    return links, np.array([find(k) for k in range(len(sets))], np.int64)


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    n: int = 5,
    trees: int = 50,
    depth: int = 12,
    recall: float = 0.995,
    lonely_recall: float = 0.999,
    block_sets: int = 2000,
) -> DataFrame:
    """id, row_key, class_id, n_links and first for every document.

    Two documents are linked if the Jaccard similarity of their ``n``-word
    shingles is at least ``threshold``.  ``class_id`` numbers the groups that
    links connect; ``n_links`` counts a document's links, copies included.
    ``first`` marks the row of each class with the smallest id.  ``row_key`` is a
    hash of id and text, by which results can be joined back.

    ``recall`` is the expected share of found pairs at the threshold, and
    ``lonely_recall`` that for texts without any match so far.  More similar pairs are
    found more surely.  A label holds at most 12 values (``depth``).

    Texts with fewer than ``n`` words are linked only to those with the same
    words; null texts count as empty, and all texts without words are copies of
    each other.  Null ids and repeated rows are documents like others; an empty
    table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    length, shorter = (prefix_length(threshold, trees, depth, share) for share in (recall, lonely_recall))
    texts = docs.select(
        docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
    ).withColumn("row_key", F.xxhash64("id", "text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = shingles([t.encode() for t in part.column(1).to_pylist()], n)
                filled = [s for s in sets if len(s)]
                labels = iter(trie_labels(filled, trees, depth)) if filled else iter(())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(2),
                        pa.array([set_id(s) for s in sets], pa.int64()),
                        pa.array([next(labels) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    ],
                    ["id", "row_key", "set", "labels"],
                )

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("row_key", T.LongType()),
            T.StructField("set", T.LongType()),
            T.StructField("labels", T.ArrayType(T.LongType())),
        ]
    )
    path = shared_path(spark, "sketches", uuid.uuid4().hex)
    texts.mapInArrow(sketch, schema).write.option("compression", "zstd").parquet(path)
    sketches = spark.read.parquet(path)

    distinct = sketches.groupBy("set").agg(
        F.count("*").alias("copies"), F.min("row_key").alias("row_key"), F.first("labels").alias("labels")
    )
    candidates = connected_components(forest_candidates(distinct, depth, length, shorter))

    members = candidates.join(distinct.select(F.col("set").alias("node"), "copies", "row_key"), "node")
    verified = checkpointed(
        verify_candidates(texts.select("row_key", "text"), members, threshold, n, block_sets)
    )
    links = verified.groupBy("set").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select(F.col("set").alias("a"), F.col("root").alias("b")))

    of_set = (
        distinct.select("set", "copies")
        .join(links, "set", "left")
        .join(classes.select(F.col("node").alias("set"), "component"), "set", "left")
        .select(
            "set",
            F.coalesce("component", "set").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    rows = sketches.select("id", "row_key", "set").join(of_set, "set")
    order = F.struct(F.col("id").isNull(), "id", "row_key")
    firsts = rows.groupBy("class_id").agg(F.min(order)["row_key"].alias("first_key"))
    return rows.join(firsts, "class_id").select(
        F.col("id").alias(id_col),
        "row_key",
        "class_id",
        "n_links",
        (F.col("row_key") == F.col("first_key")).alias("first"),
    )


def verify_candidates(
    texts: DataFrame, candidates: DataFrame, threshold: float, n: int, block_sets: int
) -> DataFrame:
    """set, root, links: exact links between the sets of each component of candidates.

    Components of more than ``block_sets`` sets are cut into blocks, and every
    pair of blocks is a group of its own.
    """
    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    blocks = candidates.join(sizes, "component").select(
        "row_key",
        "component",
        "copies",
        F.ceil(F.col("size") / block_sets).cast("int").alias("n_blocks"),
    )
    own = F.pmod(F.hash("row_key"), F.col("n_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    dealt = (
        texts.join(blocks, "row_key")
        .select("text", "component", "copies", own.alias("block"), other.alias("other"))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other")
    )

    def verify(rows: pa.Table) -> pa.Table:
        distinct: dict[int, tuple[np.ndarray, int, int]] = {}
        for batch in rows.select(["text", "copies", "block"]).to_batches(256):
            encoded = [t.encode() for t in batch.column(0).to_pylist()]
            for values, copies, block in zip(
                shingles(encoded, n), batch.column(1).to_pylist(), batch.column(2).to_pylist()
            ):
                distinct[set_id(values)] = values, copies, block
        ids = sorted(distinct)
        sets, copies, block = zip(*(distinct[k] for k in ids))
        crossing = rows["low"][0].as_py() != rows["high"][0].as_py()
        if crossing and len(set(block)) == 1:
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        else:
            links, root = link_blocks(list(sets), np.array(copies), np.array(block), threshold)
        ids = np.array(ids, np.int64)
        return pa.table({"set": ids, "root": ids[root], "links": links})

    return dealt.groupBy("component", "low", "high").applyInArrow(verify, "set long, root long, links long")
