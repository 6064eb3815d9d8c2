"""Removes passages that an earlier document already holds, by sorting suffixes.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller id.  To find
such strings, the suffixes of all texts would have to be sorted.  Two facts make this small.  First, every
50-byte window is known by one anchor, the smallest hash of its 24-byte strings: equal windows have equal
anchors, so windows whose anchor occurs in one text only can't repeat and need no sorting.  Second, the
windows that share an anchor lie next to each other, so they travel as one snippet.

The snippets of equal anchors meet in one task, which sorts their suffixes deep-shallow: a multikey
quicksort, eight bytes a step, orders them to a depth of 24 bytes; what is still equal then has a long common
prefix, and blind tries order it, with one comparison of whole strings for each suffix.  Windows that end
up together are equal, and all but those of the smallest document are removed.

Equal snippets are merged within each task before they are sent, so a passage that a third of all documents
share sends one snippet a task.

Rows: a null text is empty; texts under 50 bytes lose nothing.  An exact copy of an earlier document loses
everything.  Overlapping strings count, and matches never cross documents.  Ids must be unique integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.text_codes import chunks, mix, span_codes, window_codes

LENGTH = 50
ANCHOR = 24
SHALLOW = 24

#: Bytes of text whose anchors or snippets are sent together.
FLUSH_BYTES = 24 << 20

#: Answers that a task gathers before it sends them.
FLUSH_ANSWERS = 2_000_000

_LOW = np.uint64(0xFFFFFFFF)


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the windows that share an anchor, the anchor's hash, and their text."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = window_codes(data, ANCHOR)
    # The upper half of a hash and its position in one number: the least is the leftmost of the smallest.
    low, span, wanted = codes & ~_LOW | np.arange(len(codes), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while span < wanted:  # the least of up to twice as many in each step
        step = min(span, wanted - span)
        low = np.minimum(low[step:], low[:-step])
        span += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text[:len(low)] == text[LENGTH - 1:])
    anchor, text = (low[starts] & _LOW).astype(np.int64), text[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last[:len(first)]], codes[anchor[first]], text[first]


def _gathered(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[list[tuple[list[pa.Array], np.ndarray, np.ndarray]]]:
    """Chunks (columns, bytes, offsets) of several batches with together about FLUSH_BYTES of text."""
    held, size = [], 0
    for batch in batches:
        for row, end, data, offsets in chunks(batch.column("text")):
            held.append(([batch.column(c)[row:end] for c in columns], data, offsets))
            size += len(data)
            if size >= FLUSH_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _cut(order_key: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal values."""
    return np.concatenate([[0], np.flatnonzero(order_key[1:] != order_key[:-1]) + 1, [len(order_key)]]) if len(order_key) else np.zeros(1, np.int64)


def _lowest(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row the first id of its run."""
    return np.repeat(ids[bounds[:-1]], np.diff(bounds))


def _lists(keys: np.ndarray, *values: np.ndarray) -> tuple[pa.Array, ...]:
    """Distinct keys of sorted ``keys``, and for each the list of its values."""
    bounds = _cut(keys)
    return pa.array(keys[bounds[:-1]]), *[pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(v)) for v in values]


def _by_bucket(batches: Iterator[pa.RecordBatch], names: dict[str, type]) -> Iterator[list[np.ndarray]]:
    """The arrays of all rows of one bucket after the other; rows come sorted by bucket."""
    bucket, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != bucket and held:
                yield [np.concatenate(x) for x in zip(*held)]
                held = []
            bucket = row["bucket"]
            held.append([np.frombuffer(row[n], kind) for n, kind in names.items()])
    if held:
        yield [np.concatenate(x) for x in zip(*held)]


def _bucket_rows(buckets: np.ndarray, arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket (sorted), with the bytes of its part of each array."""
    bounds = _cut(buckets)
    pairs = list(zip(bounds[:-1], bounds[1:]))
    return pa.record_batch({"bucket": pa.array([int(buckets[a]) for a, _ in pairs], pa.int32()),
                            **{n: pa.array([v[a:b].tobytes() for a, b in pairs], pa.binary()) for n, v in arrays.items()}})


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, codes``: for each text, the anchors (low half of their hash) that other texts hold too.

    Of equal texts only one is told.
    """
    request = "bucket int, docs binary, marks binary, counts binary, codes binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered(batches, ["doc_id"]):
            found = []
            for (doc_id,), data, offsets in held:
                _, _, code, text = window_runs(data, offsets)
                ids = doc_id.cast(pa.int64()).to_numpy()
                found.append((code, ids[text], span_codes(data, offsets[:-1], offsets[1:])[text]))
            code, ids, mark = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((ids, mark, code))
            code, ids, mark = code[order], ids[order], mark[order]
            new = np.ones(len(code), bool)
            new[1:] = (code[1:] != code[:-1]) | (mark[1:] != mark[:-1])  # one of equal texts
            code, ids, mark = code[new], ids[new], mark[new]
            bounds = _cut(code)
            sizes = np.diff(bounds)
            many = np.repeat(sizes > 1, sizes)
            if many.any():  # known to be shared without asking
                order = np.argsort(ids[many], kind="stable")
                yield told(ids[many][order], code[many][order])
            ids[many], mark[many] = 0, 0
            once = ~many
            once[bounds[:-1]] = True
            code, ids, mark, many = code[once], ids[once], mark[once], many[once]
            bucket = ((code >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((ids, many, bucket))
            bucket, ids, mark, code, many = bucket[order], ids[order], mark[order], code[order], many[order]
            owner = _cut(bucket * (1 << 32) + 2 * np.unique(ids, return_inverse=True)[1] + many)
            heads = owner[:-1]
            # Counts below zero stand for anchors that several texts here hold.
            counts = np.where(many[heads], -1, 1) * np.diff(owner)
            rows = _bucket_rows(bucket[heads], {"docs": ids[heads], "marks": mark[heads], "counts": counts.astype(np.int32)})
            codes = _bucket_rows(bucket, {"codes": (code & _LOW).astype(np.uint32)})
            yield pa.record_batch([*rows.columns, codes.column("codes")], names=["bucket", "docs", "marks", "counts", "codes"])

    def told(ids: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        """Answers known at once travel on under a bucket of their own, below zero."""
        return pa.record_batch({"bucket": pa.array([-1 - int(ids[0]) % buckets], pa.int32()), "docs": pa.array([ids.tobytes()]), "marks": pa.array([b""]),
                                "counts": pa.array([b""]), "codes": pa.array([(code & _LOW).astype(np.uint32).tobytes()])})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for found in shared(batches):
            held.append(found)
            size += len(found[0])
            if size >= FLUSH_ANSWERS:
                yield by_range(held)
                held, size = [], 0
        if size:
            yield by_range(held)

    def by_range(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """One row for each part of the documents, not for each document, as many tasks know something about each."""
        ids, code = (np.concatenate(x) for x in zip(*held))
        part = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        return _bucket_rows(part[order], {"docs": ids[order], "codes": code[order]})

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, code in _by_bucket(batches, {"docs": np.int64, "codes": np.uint32}):
            order = np.argsort(ids, kind="stable")
            doc_id, codes = _lists(ids[order], code[order].view(np.int32))
            yield pa.record_batch([doc_id, codes], names=["doc_id", "codes"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for ids, mark, counts, code in _by_bucket(batches, {"docs": np.int64, "marks": np.uint64, "counts": np.int32, "codes": np.uint32}):
            if len(counts):
                ids, mark, many = (np.repeat(x, np.abs(counts)) for x in (ids, mark, counts < 0))
                order = np.lexsort((ids, mark, code))
                ids, mark, code, many = ids[order], mark[order], code[order], many[order]
                bounds = _cut(code)
                met = np.repeat((mark[bounds[:-1]] != mark[bounds[1:] - 1]) | np.logical_or.reduceat(many, bounds[:-1]), np.diff(bounds))
                met &= np.concatenate([[True], (code[1:] != code[:-1]) | (mark[1:] != mark[:-1])]) & ~many
                ids, code = ids[met], code[met]
            yield ids, code

    dealt = lambda df: df.repartition("bucket").sortWithinPartitions("bucket")
    answers = dealt(docs.select("doc_id", "text").mapInArrow(ask, request)).mapInArrow(answer, "bucket int, docs binary, codes binary")
    return dealt(answers).mapInArrow(by_document, "doc_id long, codes array<int>")


def snippets(docs: DataFrame, buckets: int) -> DataFrame:
    """Snippets around the anchors in ``codes`` of each text, dealt into buckets by anchor.

    Of equal snippets within a task only that of the smallest document goes on.  The others are known to
    be repeated; they travel as finished ranges (``sizes`` below zero).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered(batches, ["doc_id", "codes"]):
            found, texts, base = [], [], 0
            for (doc_id, codes), data, offsets in held:
                first, last, code, text = window_runs(data, offsets)
                flat, sizes = codes.flatten().to_numpy().view(np.uint32).astype(np.uint64), np.diff(codes.offsets.to_numpy())
                wanted = np.unique(np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(32) | flat)
                own = np.isin(text.astype(np.uint64) << np.uint64(32) | code & _LOW, wanted)
                first, last, code, text = first[own], last[own] + LENGTH, code[own], text[own]
                ids = doc_id.cast(pa.int64()).to_numpy()[text]
                found.append((code, ids, first - offsets[text], last - first, first + base, mix(span_codes(data, first, last)) ^ code))
                texts.append(data)
                base += len(data)
            code, ids, start, size, at, snippet = (np.concatenate(x) for x in zip(*found))
            bucket = ((code >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((ids, snippet, bucket))
            bucket, ids, start, size, at = bucket[order], ids[order], start[order], size[order], at[order]
            repeated = ids != _lowest(ids, _cut(snippet[order]))
            yield _bucket_rows(bucket, {"docs": ids, "starts": start.astype(np.int32), "sizes": np.where(repeated, -size, size).astype(np.int16)}
                               ).append_column("texts", _bytes_by_bucket(np.concatenate(texts), at[~repeated], size[~repeated], bucket[~repeated], bucket))

    return docs.select("doc_id", "text", "codes").mapInArrow(cut, "bucket int, docs binary, starts binary, sizes binary, texts binary")


def _spans(at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the spans that start at ``at``, one after the other."""
    begins = np.cumsum(size) - size
    return np.repeat(at - begins, size) + np.arange(int(size.sum()))


def _bytes_by_bucket(data: np.ndarray, at: np.ndarray, size: np.ndarray, own: np.ndarray, buckets: np.ndarray) -> pa.Array:
    joined = data[_spans(at, size)]
    ends = np.concatenate([[0], np.cumsum(size)])
    names = buckets[_cut(buckets)[:-1]]
    low, high = np.searchsorted(own, names), np.searchsorted(own, names, "right")
    return pa.array([joined[ends[a]:ends[b]].tobytes() for a, b in zip(low, high)], pa.binary())


def blind_trie(keys: list[int], bits: int) -> list[int]:
    """For each key the index of the first equal one.

    The trie holds only the bit positions at which keys part.  A new key follows its own bits down to some
    leaf without looking at what was skipped; one comparison with that leaf then shows where it belongs.
    """
    root, equal = 0, [0] * len(keys)  # a leaf is a key's index, a node is [bit, left, right]
    for i in range(1, len(keys)):
        key, node = keys[i], root
        while type(node) is list:
            node = node[1 + (key >> node[0] & 1)]
        bit = (key ^ keys[node]).bit_length() - 1
        if bit < 0:
            equal[i] = node
            continue
        equal[i], above, side, node = i, None, 0, root
        while type(node) is list and node[0] > bit:
            above, side = node, 1 + (key >> node[0] & 1)
            node = node[side]
        new = [bit, i, node] if not key >> bit & 1 else [bit, node, i]
        if above is None:
            root = new
        else:
            above[side] = new
    return equal


def equal_windows(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each suffix; suffixes have the same one if their first 50 bytes are equal."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(text)]
    group, count = np.zeros(len(starts), np.int64), 1
    open_ = np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        word = words[starts[open_] + depth]
        order = np.lexsort((word, group[open_]))
        open_, word = open_[order], word[order]
        own = group[open_]
        bounds = _cut(own)[:-1] if len(own) else np.zeros(0, np.int64)
        new = np.zeros(len(open_), bool)
        new[bounds] = True
        new[1:] |= word[1:] != word[:-1]
        number = np.cumsum(new) - 1
        group[open_] = count + number
        count += len(new)
        sizes = np.bincount(number)
        open_ = open_[sizes[number] > 1]
    raw, rest = text.tobytes(), LENGTH - SHALLOW
    bounds, positions = _cut(group[open_]), starts[open_] + SHALLOW
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        first = blind_trie([int.from_bytes(raw[p:p + rest]) for p in positions[a:b].tolist()], 8 * rest)
        group[open_[a:b]] = count + np.array(first)
        count += b - a
    return group


def repeated_ranges(rows: DataFrame) -> DataFrame:
    """``doc_id, begins, ends`` of what snippets show to be held by a smaller document."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, start, size, text in _by_bucket(batches, {"docs": np.int64, "starts": np.int32, "sizes": np.int16, "texts": np.uint8}):
            known = size < 0
            done = [(ids[known], start[known], start[known] - size[known])]
            ids, start, size = ids[~known], start[~known].astype(np.int64), size[~known].astype(np.int64)
            if len(ids):
                at = np.cumsum(size) - size
                # Of equal snippets only those of the smallest document need sorting.
                snippet = span_codes(text, at, at + size)
                order = np.lexsort((ids, snippet))
                ids, start, size, at = ids[order], start[order], size[order], at[order]
                first = ids == _lowest(ids, _cut(snippet[order]))
                done.append((ids[~first], start[~first], (start + size)[~first]))
                ids, start, size, at = ids[first], start[first], size[first], at[first]
                windows = size - LENGTH + 1
                owner = np.repeat(ids, windows)
                suffix = _spans(at, windows)
                group = equal_windows(text, suffix)
                order = np.lexsort((owner, group))
                gone = np.zeros(len(suffix), bool)
                gone[order] = owner[order] != _lowest(owner[order], _cut(group[order]))
                begin = (suffix - np.repeat(at - start, windows))[gone]
                done.append((owner[gone], begin, begin + LENGTH))
            ids, begin, end = (np.concatenate(x).astype(np.int64) for x in zip(*done))
            order = np.lexsort((begin, ids))
            ids, begin, end = ids[order], begin[order], end[order]
            if len(ids):  # join ranges of the same length that follow each other
                new = np.ones(len(ids), bool)
                new[1:] = (ids[1:] != ids[:-1]) | (begin[1:] > end[:-1])
                first = np.flatnonzero(new)
                ids, begin, end = ids[first], begin[first], np.maximum.reduceat(end, first)
            doc_id, begins, ends = _lists(ids, begin.astype(np.int32), end.astype(np.int32))
            yield pa.record_batch([doc_id, begins, ends], names=["doc_id", "begins", "ends"])

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(settle, "doc_id long, begins array<int>, ends array<int>")


def _merged(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the ranges; ranges that touch are one run."""
    order = np.argsort(begins)
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], begins[1:] > ends[:-1]])
    return begins[new], ends[np.append(np.flatnonzero(new)[1:], len(ends)) - 1]


def removed_ranges(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``copy`` (an earlier document has the same text) and, for the
    others, ``begins`` and ``ends`` of ranges to remove, in bytes; ranges may overlap."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both joins deal out the same rows of the texts, so Spark shuffles the texts once.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    lists = lambda df, *names: df.groupBy("doc_id").agg(*[F.flatten(F.collect_list(n)).alias(n) for n in names])
    asked = docs.join(shared_anchors(docs, 2 * parts).hint("merge"), "doc_id")
    ranges = lists(repeated_ranges(snippets(asked, 4 * parts)), "begins", "ends")
    digests = docs.where("text is not null").select("doc_id", F.sha2(F.encode("text", "UTF-8"), 256).alias("digest"))
    copies = (digests.join(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "digest")
              .where("doc_id > first_id").select("doc_id", F.lit(True).alias("copy")))
    return docs.join(ranges.hint("merge"), "doc_id", "left").join(copies.hint("merge"), "doc_id", "left")


def deduplicate_passages(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` of each row; ``kept`` is what remains, as bytes.

    Removal may cut a character of several bytes.  ``whole_characters`` drops what is left of such a
    character, which makes ``kept`` valid UTF-8; the counts are those of the exact removal.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for text, copy, begins, ends in zip(*(part.column(c).to_pylist() for c in ("text", "copy", "begins", "ends"))):
                    data = (text or "").encode()
                    if copy and len(data) >= LENGTH:
                        begins, ends = [0], [len(data)]
                    if begins:
                        begins, ends = _merged(np.array(begins), np.array(ends))
                        kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(data)]))
                        whole = kept.decode(errors="ignore").encode() if whole_characters else kept
                        rows.append((whole, len(data), len(data) - len(kept), len(begins)))
                    else:
                        rows.append((data, len(data), 0, 0))
                kept, *counts = zip(*rows)
                yield pa.record_batch([part.column("doc_id"), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in counts]],
                                      names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return removed_ranges(docs).mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages in ``text``, and without the rows that lost all their text.

    Bytes of a character that was cut go too.  Other columns stay as they are.
    """
    done = deduplicate_passages(docs, whole_characters=True).where("n_removed < n_bytes or n_bytes = 0")
    rest = docs.drop("text").hint("merge")
    return done.select("doc_id", F.decode("kept", "UTF-8").alias("text")).join(rest, "doc_id").select(docs.columns)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier documents hold."""
    done = deduplicate_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
