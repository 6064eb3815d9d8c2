"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if their sets of word shingles overlap enough.  Banding finds the candidates:
documents meet in a table if a group of their minhashes is equal.  Many tables of long keys would need
many minhashes.  Here two small collections of half keys are computed, and every pair of a first and a
second half is the key of a table: 12 + 12 half keys of three minhashes serve 144 tables of six.

What candidates reach is a candidate group.  To find the groups, a document is paired only with the
smallest id of a table key, chosen within every task first, so that a key holding a third of all documents
sends one row a task.  Then all documents of a group are compared with each other on their full shingle
sets, since two copies may each be close to an original and not to one another.  Large groups are compared
in tiles of two blocks.  A tile reports for each document the smallest id that it reaches there, not the pairs.

Rows: a null or empty text, or one without words, has an empty set and is linked with nothing.  A text of
fewer words than a shingle has one shingle, all its words.  Documents with equal sets are joined before
the search.  Document ids must be unique integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.text_codes import LOWER, chunks, distinct_by_text, mix, shingle_codes, word_codes
from ledgerlake.llm.vector_duplicates import reach
from ledgerlake.session import fresh_dir

#: Half keys in each collection, and minhashes in each half key.
HALVES, ROWS = 12, 3

#: Documents in a block; a tile holds two blocks of a candidate group.
BLOCK = 256

_SEEDS = mix(np.arange(1, 2 * HALVES * ROWS + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, distinct shingle codes, ranges) for runs of rows, A-Z lower-cased."""
    for row, end, data, offsets in chunks(column):
        yield row, end, *distinct_by_text(*shingle_codes(*word_codes(LOWER[data], offsets), width))


def _half_keys(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Half keys of all non-empty sets: one row a set, first then second collection."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    keys = np.zeros((len(starts), 2 * HALVES), np.uint64)
    if len(starts):
        for i, seed in enumerate(_SEEDS):
            x = (codes ^ seed) * np.uint64(0x9FB21C651E98DF25)
            low = np.minimum.reduceat(x ^ (x >> np.uint64(32)), starts)
            keys[:, i // ROWS] = mix(keys[:, i // ROWS] + low + np.uint64(i))
    return keys


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_code, halves`` of every document; the last two are null for empty sets."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, codes, bounds in shingle_sets(batch.column("text"), width):
                sizes = np.diff(bounds)
                keys, full = _half_keys(codes, bounds), np.flatnonzero(sizes)
                marks, halves = [None] * len(sizes), [None] * len(sizes)
                for k, i in enumerate(full):
                    own = codes[bounds[i]:bounds[i + 1]]
                    marks[i] = np.array([own.sum(), mix(own).sum()], np.uint64).tobytes()
                    halves[i] = keys[k].tobytes()
                yield pa.record_batch({"doc_id": batch.column("doc_id")[row:end].cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                                       "set_code": pa.array(marks, pa.binary()), "halves": pa.array(halves, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_code binary, halves binary")


def _meet(first: np.ndarray, seconds: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (smallest id, other id) of the rows with equal first half and equal second half, for each
    column of ``seconds``; clears the second halves (sets them to 0) that the smallest id stands for."""
    pairs = [np.zeros((0, 2), np.int64)]
    for j in range(seconds.shape[1]):
        key = mix(first) ^ seconds[:, j]
        order = np.lexsort((ids, key))
        order = order[seconds[order, j] != 0]
        if not len(order):
            continue
        begin = np.concatenate([[True], key[order][1:] != key[order][:-1]])
        lowest = order[np.maximum.accumulate(np.where(begin, np.arange(len(order)), 0))]
        later = order[~begin]
        pairs.append(np.column_stack([ids[lowest[~begin]], ids[later]]))
        seconds[later, j] = 0
    return np.unique(np.concatenate(pairs), axis=0), seconds


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of documents that share the key of some table with ``a`` the smallest there."""
    def emit(pairs: np.ndarray, **more: pa.Array) -> pa.RecordBatch:
        n = len(pairs)
        return pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1]),
                                "first": more.get("first", pa.nulls(n, pa.int64())), "seconds": more.get("seconds", pa.nulls(n, pa.binary()))})

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("doc_id").to_numpy(), np.frombuffer(b"".join(b.column("halves").to_pylist()), np.uint64)) for b in batches if len(b)]
        if not parts:
            return
        ids, halves = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).reshape(-1, 2 * HALVES)
        for i in range(HALVES):
            first = mix(halves[:, i] + np.uint64(i))
            pairs, seconds = _meet(first, halves[:, HALVES:].copy(), ids)
            yield emit(pairs)
            open_ = np.flatnonzero(seconds.any(1))
            yield emit(np.column_stack([ids[open_]] * 2), first=pa.array(first[open_].view(np.int64)),
                       seconds=pa.array([r.tobytes() for r in seconds[open_].astype(np.uint32)], pa.binary()))

    def across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("a").to_numpy(), b.column("first").to_numpy().view(np.uint64),
                  np.frombuffer(b"".join(b.column("seconds").to_pylist()), np.uint32)) for b in batches if len(b)]
        if parts:
            ids, first, seconds = (np.concatenate(p) for p in zip(*parts))
            yield emit(_meet(first, seconds.reshape(-1, HALVES).astype(np.uint64), ids)[0]).select(["a", "b"])

    spark = signed.sparkSession
    path = fresh_dir(spark, "near-duplicate-keys")
    (signed.select("doc_id", "halves").where("halves is not null")
     .mapInArrow(within_task, "a long, b long, first long, seconds binary").write.parquet(path))
    rows = spark.read.parquet(path)
    met = rows.where("first is not null").select("a", "first", "seconds").repartition("first").mapInArrow(across_tasks, "a long, b long")
    return rows.where("first is null").select("a", "b").unionByName(met).distinct()


def overlaps(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` hold ``100 * |intersection| >= percent * |union|``; none is empty."""
    sizes = np.array([len(s) for s in right])
    starts = np.cumsum(sizes) - sizes
    codes, index = np.unique(np.concatenate(right), return_inverse=True)
    links = np.zeros((len(left), len(right)), bool)
    for i, own in enumerate(left):
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        held = np.zeros(len(codes), np.int32)
        held[at[codes[at] == own]] = 1
        common = np.add.reduceat(held[index], starts)
        links[i] = 100 * common >= percent * (len(own) + sizes - common)
    return links


def group_links(groups: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: for every document ``a`` of a tile the smallest ``b`` that links reach within the tile.

    ``groups`` has the documents to compare (``node``) and their candidate group (``component``).
    """
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ids, own = table["doc_id"].to_numpy(), table["own"].to_numpy()
        sets = [c[x:y] for _, _, c, b in shingle_sets(table["text"], width) for x, y in zip(b, b[1:])]
        left, right = (np.flatnonzero(own == k.as_py()) for k in key[1:])
        pairs = np.zeros((0, 2), np.int64)
        if len(left) and len(right):
            roots = reach(overlaps([sets[i] for i in left], [sets[i] for i in right], percent), ids[left], ids[right])
            pairs = np.unique(np.column_stack([np.concatenate([ids[left], ids[right]]), np.concatenate(roots)]), axis=0)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = groups.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("own"))
    # The ids and texts to join grow with the documents, so they are shuffled at every size.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members.hint("merge"), "doc_id")
    tiles = texts.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return (tiles.select("doc_id", "text", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .groupBy("component", "i", "j").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of each row of ``docs`` (``doc_id``, ``text``).

    Documents whose shingle sets overlap by at least ``percent`` are linked; a component is what links
    reach, named by its smallest id, and only that document is kept.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "near-duplicate-signatures")
    signatures(docs, width).write.parquet(path)
    signed = spark.read.parquet(path)
    equal = signed.where("set_code is not null").groupBy("set_code").agg(F.min(F.struct("doc_id", "halves")).alias("first"), F.count("*").alias("n"))
    groups = connected_components(candidate_pairs(equal.select("first.*")))
    components = connected_components(group_links(groups, docs, width, percent)).withColumnsRenamed({"node": "first_id", "component": "found"})
    firsts = equal.select("set_code", F.col("first.doc_id").alias("first_id")).join(components, "first_id", "left")
    component = F.coalesce("found", "first_id", "doc_id")
    return (signed.join(firsts, "set_code", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=2)
