"""Scores documents with a hierarchical Pitman-Yor language model of words.

Each word that may stand before another (or the border of a text) has a restaurant, whose customers are the
words that follow it.  Customers of one word sit at one or more tables, and each table is one customer of the
common parent, the restaurant of all words.  The parent's own tables draw from the vocabulary, all entries alike.
Seating is sampled by Gibbs sweeps: all customers leave and come back by the Chinese-restaurant rule, given
everybody else.  What the seatings of the last sweeps say is averaged.

Texts are read once and kept in blocks of numbered words.  A block asks for each of its distinct words, and
later for each of its distinct pairs of neighbours.  Questions meet by word, or by first word of the pair, are
counted and seated, and the answers return in the order of the questions.  So a frequent word costs no more
than a rare one.  Chance is drawn from the words' numbers, which depend on the corpus alone: scores are the
same however the work is split.

The vocabulary has one more entry, for every word that no training document holds; ``score`` gives each such
word the whole chance of that entry.  A null text is empty and has one token, the end.  Without training
documents all counts are 0.  Document ids are integers or null; rows that repeat one are scored each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.text_codes import LOWER, chunks, mix, word_codes
from ledgerlake.session import fresh_dir

#: Text in a block of documents.
BLOCK_BYTES = 12 << 20

DISCOUNT, STRENGTH = 0.7, 1.0
SWEEPS, KEPT = 4, 2


def seat(customers: np.ndarray, mass: np.ndarray, parent: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Tables of each word after its customers came back one by one; ``keys`` decide the draws.

    ``mass`` is strength + discount * tables of the restaurant's other words.  Beyond the hundredth customer,
    one percent come at once and open as many tables as expected, rounded up or down by chance.
    """
    tables = np.minimum(customers, 1).astype(float)
    many = np.flatnonzero(customers > 1)
    order = many[np.argsort(customers[many], kind="stable")]
    sizes, mass, parent, keys, seated = (v[order] for v in (customers, mass, parent, keys, tables))
    present = 1
    while (at := np.searchsorted(sizes, present, side="right")) < len(order):
        own = seated[at:]
        coming = np.minimum(max(1, present // 100), sizes[at:] - present)
        new = (mass[at:] + DISCOUNT * own) * parent[at:]
        draw = (mix(keys[at:] + np.uint64(present)) >> np.uint64(11)) / 2.0**53
        own += np.floor(coming * new / (new + present - DISCOUNT * own) + draw)
        present += max(1, present // 100)
    tables[order] = seated
    return tables


def seat_contexts(pairs: np.ndarray, customers: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tables of each pair after the last sweep, and their sum over the sweeps kept.

    ``pairs`` are sorted and distinct, the first word in the upper half; ``chance`` is what the parent gives
    to the second.
    """
    first = pairs >> np.uint64(32)
    context = np.cumsum(np.append(False, first[1:] != first[:-1])[:len(pairs)])
    tables, kept = np.minimum(customers, 1).astype(float), np.zeros(len(pairs))
    for sweep in range(SWEEPS):
        others = np.bincount(context, tables)[context] - tables if len(pairs) else tables
        tables = seat(customers, STRENGTH + DISCOUNT * others, chance, mix(pairs + np.uint64(sweep << 31)))
        kept += tables * (sweep >= SWEEPS - KEPT)
    return tables, kept


def seat_parent(words: np.ndarray, customers: np.ndarray, totals: list[float], vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for words of the parent; ``totals`` has the tables of all words before each sweep."""
    tables, kept = np.minimum(customers, 1).astype(float), np.zeros(len(words))
    chance = np.full(len(words), 1 / (vocabulary + 1))
    for sweep, total in enumerate(totals[:SWEEPS]):
        tables = seat(customers, STRENGTH + DISCOUNT * (total - tables), chance, mix(words.astype(np.uint64) + np.uint64(sweep << 32)))
        kept += tables * (sweep >= SWEEPS - KEPT)
    return tables, kept


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second ones."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def _unpack(parts: list[bytes], kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(zstandard.decompress(p), np.uint8).reshape(size, -1).T).view(kind).ravel() for p in parts]


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def _split(values: np.ndarray, like: list[np.ndarray]) -> list[bytes]:
    """``values`` packed in parts as long as those of ``like``."""
    cut = np.cumsum([0, *map(len, like)])
    return [_pack(values[a:b]) for a, b in zip(cut, cut[1:])]


def _schema(*packed: str) -> pa.Schema:
    return pa.schema([("block", pa.int64()), ("bucket", pa.int32()), *[(name, pa.binary()) for name in packed]])


def _buckets(upper: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """(bucket, from, to) of each bucket that has values; ``upper`` are their upper 16 bits, in order."""
    cut = np.searchsorted((upper.astype(np.int64) * buckets) >> 16, np.arange(buckets + 1))
    return ((i, a, b) for i, (a, b) in enumerate(zip(cut.tolist(), cut[1:].tolist())) if b > a)


def _number_words(codes: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """32-bit numbers of distinct sorted codes: their upper 16 bits, then the rank by frequency among these."""
    upper = (codes >> np.uint64(48)).astype(np.int64)
    order = np.lexsort((codes, -customers, upper))
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.arange(len(codes)) - np.searchsorted(upper, upper)[order]
    if len(rank) and rank.max() >= 1 << 16:
        raise OverflowError("more than four billion different words")
    return (upper << 16 | rank).astype(np.uint32)


def _block_pairs(block: dict, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a block as places in its list of words, its distinct pairs in order, and the pair of each token.

    Texts end with an end token, so the one before a text's first word is an end too.
    """
    tokens = _unpack([block["tokens"]], np.uint32)[0]
    second = words[tokens].astype(np.uint64)
    pairs, index = np.unique(np.roll(second, 1) << np.uint64(32) | second, return_inverse=True)
    return tokens, pairs, index


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each row of ``docs``.

    The model learns from the rows for which ``training`` holds.  ``score`` is log10 of the text's
    probability, ``base_score`` the same for smoothed word frequencies.  ``n_known`` counts the tokens that
    training documents hold.
    """
    spark = docs.sparkSession
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    folder = fresh_dir(spark, "language-model")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, block = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, learns, named = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("doc_id", "training", "named"))
            for a, b, data, offsets in chunks(batch.column("text")):
                codes, bounds = word_codes(LOWER[data], offsets)
                held.append((ids[a:b], named[a:b], learns[a:b], np.diff(bounds) + 1, np.insert(np.maximum(codes, np.uint64(1)), bounds[1:], 0)))
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield numbered(block, held)
                    held, size, block = [], 0, block + 1
        if held:
            yield numbered(block, held)

    def numbered(block: int, held: list[tuple]) -> pa.RecordBatch:
        """One row with the block's texts, and one for each bucket with its words and how often they are learnt."""
        ids, named, learns, sizes, tokens = (np.concatenate(c) for c in zip(*held))
        codes, places = np.unique(tokens, return_inverse=True)
        counts = np.bincount(places[np.repeat(learns, sizes)], minlength=len(codes)).astype(np.uint32)
        rows = [{"block": block, "docs": _pack(ids), "named": _pack(named), "learns": _pack(learns), "sizes": _pack(sizes.astype(np.uint32)), "tokens": _pack(places.astype(np.uint32))}]
        rows += [{"block": block, "bucket": i, "codes": _pack(codes[a:b]), "counts": _pack(counts[a:b])} for i, a, b in _buckets(codes >> np.uint64(48), buckets)]
        return pa.RecordBatch.from_pylist(rows, _schema("codes", "counts", "docs", "named", "learns", "sizes", "tokens"))

    def count_words(key: tuple, table: pa.Table) -> pa.Table:
        asked = _unpack(table["codes"].to_pylist(), np.uint64)
        codes, index = np.unique(_joined(asked, np.uint64), return_inverse=True)
        customers = np.bincount(index, _joined(_unpack(table["counts"].to_pylist(), np.uint32), np.uint32), len(codes)).astype(np.int64)
        return pa.table({"block": pa.array([*table["block"].to_pylist(), None], pa.int64()), "bucket": pa.array([key[0].as_py()] * (len(asked) + 1), pa.int32()),
                         "words": pa.array([*_split(_number_words(codes, customers)[index], asked), None], pa.binary()),
                         "counts": pa.array([*_split(customers[index], asked), None], pa.binary()),
                         "total": pa.array([0] * len(asked) + [int(customers.sum())]), "known": pa.array([0] * len(asked) + [int((customers > 0).sum())])})

    def ask_pairs(key: tuple, block: pa.Table, found: pa.Table) -> pa.Table:
        found, block = found.sort_by("bucket"), block.to_pylist()[0]
        words, counts = (_joined(_unpack(found[n].to_pylist(), kind), kind) for n, kind in (("words", np.uint32), ("counts", np.int64)))
        tokens, pairs, index = _block_pairs(block, words)
        learnt = np.repeat(_unpack([block["learns"]], bool)[0], _unpack([block["sizes"]], np.uint32)[0])
        customers = np.bincount(index[learnt], minlength=len(pairs)).astype(np.uint32)
        # How frequent the second word is, in steps of an eighth of a power of two.
        common = np.zeros(len(pairs), np.uint16)
        common[index] = np.round(8 * np.log2(counts[tokens] + 1))
        rows = []
        for i, a, b in _buckets(pairs >> np.uint64(48), buckets):
            first, followers = np.unique((pairs[a:b] >> np.uint64(32)).astype(np.uint32), return_counts=True)
            rows.append({"block": block["block"], "bucket": i, "first": _pack(np.diff(first, prepend=np.uint32(0))), "followers": _pack(followers.astype(np.uint32)),
                         "second": _pack(pairs[a:b].astype(np.uint32)), "customers": _pack(customers[a:b]), "common": _pack(common[a:b])})
        return pa.Table.from_pylist(rows, _schema("first", "followers", "second", "customers", "common"))

    def answer_pairs(key: tuple, table: pa.Table) -> pa.Table:
        """Customers and tables of each pair for the blocks, and tables of each second word for the parent."""
        get = lambda name, kind: _unpack(table[name].to_pylist(), kind)
        second = get("second", np.uint32)
        first = _joined([np.repeat(np.cumsum(f, dtype=np.uint32), n) for f, n in zip(get("first", np.uint32), get("followers", np.uint32))], np.uint32)
        pairs, at, index = np.unique(first.astype(np.uint64) << np.uint64(32) | _joined(second, np.uint32), return_index=True, return_inverse=True)
        customers = np.bincount(index, _joined(get("customers", np.uint32), np.uint32), len(pairs)).astype(np.int64)
        chance = 2 ** (_joined(get("common", np.uint16), np.uint16)[at] / 8) / (total + 1)
        tables, kept = seat_contexts(pairs, customers, chance)
        of_context = np.bincount(np.unique(pairs >> np.uint64(32), return_inverse=True)[1], kept)
        contexts = np.unique(pairs >> np.uint64(32))
        asked = [np.cumsum(f, dtype=np.uint32) for f in get("first", np.uint32)]
        rows = [{"block": b, "customers": c, "tables": t, "of_context": _pack(of_context[np.searchsorted(contexts, f)].astype(np.int64))} for b, c, t, f in
                zip(table["block"].to_pylist(), _split(customers[index], second), _split(kept[index].astype(np.int64), second), asked)]
        words, index = np.unique(pairs[customers > 0].astype(np.uint32), return_inverse=True)
        opened = np.bincount(index, tables[customers > 0], len(words)).astype(np.int64)
        rows += [{"bucket": i, "words": _pack(words[a:b]), "tables": _pack(opened[a:b])} for i, a, b in _buckets(words >> np.uint32(16), buckets)]
        return pa.Table.from_pylist(rows, _schema("words", "customers", "tables", "of_context")).append_column("part", pa.array([key[0].as_py()] * len(rows), pa.int32()))

    def count_tables(key: tuple, asked: pa.Table, opened: pa.Table) -> pa.Table:
        """Add to each block's words their customers in the parent; the last row has all words of the bucket."""
        wanted = _unpack(asked["words"].to_pylist(), np.uint32)
        words, index = np.unique(_joined(wanted, np.uint32), return_inverse=True)
        at = np.searchsorted(words, _joined(_unpack(opened["words"].to_pylist(), np.uint32), np.uint32))
        customers = np.bincount(at, _joined(_unpack(opened["tables"].to_pylist(), np.int64), np.int64), len(words)).astype(np.int64)
        return pa.table({"block": pa.array([*asked["block"].to_pylist(), None], pa.int64()), "part": pa.array([*asked["bucket"].to_pylist(), None], pa.int32()),
                         "words": pa.array([*asked["words"].to_pylist(), _pack(words)], pa.binary()), "counts": pa.array([*asked["counts"].to_pylist(), None], pa.binary()),
                         "parent": pa.array([*_split(customers[index], wanted), _pack(customers)], pa.binary()), "total": pa.array([0] * len(wanted) + [int(customers.sum())])})

    def sweep_parent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tables, kept = seat_parent(_unpack([row["words"]], np.uint32)[0], _unpack([row["parent"]], np.int64)[0], totals, known)
                yield pa.record_batch({"tables": [float(tables.sum())], "kept": [float(kept.sum())]})

    def score(key: tuple, block: pa.Table, found: pa.Table) -> pa.Table:
        found, block = found.sort_by("part"), block.to_pylist()[0]
        def get(name: str, kind: type) -> np.ndarray:
            return _joined(_unpack(found[name].drop_null().to_pylist(), kind), kind)
        words, counts, parent = get("words", np.uint32), get("counts", np.int64), get("parent", np.int64)
        tokens, pairs, index = _block_pairs(block, words)
        of_all = (parent - DISCOUNT * seat_parent(words, parent, totals, known)[1] / KEPT + rest / (known + 1)) / (STRENGTH + seated)
        first = np.unique(pairs >> np.uint64(32), return_inverse=True)[1]
        own, left = get("customers", np.int64) - DISCOUNT * get("tables", np.int64) / KEPT, STRENGTH + DISCOUNT * get("of_context", np.int64)[first] / KEPT
        model = np.log10((own[index] + left[index] * of_all[tokens]) / (STRENGTH + np.roll(counts[tokens], 1)))
        base = np.log10((counts + 0.1) / (total + 0.1 * (vocabulary + 1)))[tokens]
        sizes = _unpack([block["sizes"]], np.uint32)[0].astype(np.int64)
        sums = lambda v: np.add.reduceat(v, np.cumsum(sizes) - sizes)
        return pa.table({"doc_id": pa.array(_unpack([block["docs"]], np.int64)[0], mask=~_unpack([block["named"]], bool)[0]), "held_out": ~_unpack([block["learns"]], bool)[0], "n_tokens": sizes,
                         "n_known": sums((counts > 0)[tokens].astype(np.int64)), "train_tokens": np.full(len(sizes), total, np.int64),
                         "base_score": sums(base), "score": sums(model)})

    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    numbers = stored(docs.mapInArrow(number, "block long, bucket int, codes binary, counts binary, docs binary, named binary, learns binary, sizes binary, tokens binary"), "blocks")
    blocks = numbers.where("bucket is null").select("block", "docs", "named", "learns", "sizes", "tokens").groupBy("block")
    words = stored(numbers.where("bucket is not null").select("block", "bucket", "codes", "counts").groupBy("bucket")
                   .applyInArrow(count_words, "block long, bucket int, words binary, counts binary, total long, known long"), "words")
    total, vocabulary = (n or 0 for n in words.agg(F.sum("total"), F.sum("known")).first())
    words = words.where("block is not null").select("block", "bucket", "words", "counts")
    pairs = stored(blocks.cogroup(words.groupBy("block"))
                   .applyInArrow(ask_pairs, "block long, bucket int, first binary, followers binary, second binary, customers binary, common binary")
                   .groupBy("bucket").applyInArrow(answer_pairs, "block long, bucket int, words binary, customers binary, tables binary, of_context binary, part int"), "pairs")
    parents = stored(words.groupBy("bucket").cogroup(pairs.where("bucket is not null").select("bucket", "words", "tables").groupBy("bucket"))
                     .applyInArrow(count_tables, "block long, part int, words binary, counts binary, parent binary, total long"), "parents")
    seated, known = parents.agg(F.sum("total")).first()[0] or 0, vocabulary
    totals, kept = [float(known)], 0.0
    for _ in range(SWEEPS):
        tables, kept = parents.where("block is null").select("words", "parent").mapInArrow(sweep_parent, "tables double, kept double").agg(F.sum("tables"), F.sum("kept")).first()
        totals.append(tables or 0.0)
    rest = STRENGTH + DISCOUNT * (kept or 0.0) / KEPT
    answers = (parents.where("block is not null").select("block", "part", "words", "counts", "parent")
               .unionByName(pairs.where("block is not null").select("block", "part", "customers", "tables", "of_context"), allowMissingColumns=True))
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; every tenth by id checksum is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
