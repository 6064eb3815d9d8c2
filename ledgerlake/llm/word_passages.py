"""Removes passages of 50 words that an earlier document already holds, found by difference-cover anchors.

A word goes if it lies in a window of 50 words that also starts in a document with a smaller id.  Hashing every
window of every text would be too much to shuffle, so only few are looked at first.  Of each 31 word positions, six
are in the cover; at these, the next 20 words are hashed to an anchor.  The six are chosen so that any two positions,
moved on by the same 0 to 30 words, both come to lie in the cover.  So wherever a window stands in two texts, both
hash the same anchor within it.

Texts then learn which of their anchors others hold too, and extend these: all windows around such an anchor are
hashed and compared.  All but those of the smallest document are removed.

A task that meets an anchor or a window in several documents asks about it once, so a passage that a third of all
documents share makes a few rows a task.  It also asks once if the window stands at several places of one text; what
is found for one place then holds for all places (``repeated_words``).  Windows are told apart by 64-bit hashes.

Rows: a null text has no words; one under 50 words loses nothing.  An exact copy of an earlier document loses all
words, if it has 50.  Rows without an id are neither searched nor changed.  Rows that repeat an id must repeat its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text_codes import chunks, word_codes, word_run_codes

WORDS = 50
PERIOD = 31
#: The differences of these six, modulo 31, are all numbers from 1 to 30.
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WORDS - PERIOD + 1

#: ``meet`` is the hash under which documents meet, or null for what is known already.  Only the latter needs ``end``.
MEETING = "meet long, doc_id long, begin int, end int"


def _rows(meet: np.ndarray | None, ids: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    meet = pa.nulls(len(ids), pa.int64()) if meet is None else pa.array(meet.view(np.int64))
    return pa.record_batch([meet, pa.array(ids, pa.int64()), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
                           names=["meet", "doc_id", "begin", "end"])


def anchors(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place within the text of each anchor."""
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - bounds[text]
    cover = np.isin(np.arange(PERIOD), COVER)
    at = np.flatnonzero(cover[place % PERIOD] & (place + ANCHOR <= sizes[text]) & (sizes[text] >= WORDS))
    return word_run_codes(words, at, ANCHOR), text[at], place[at]


def _first_of_each(codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by code and id, where each code's run begins, and for each row the first id of its run."""
    order = np.lexsort((ids, codes))
    codes = codes[order]
    begins = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[:len(codes)])
    first = np.repeat(ids[order][begins], np.diff(np.append(begins, len(codes))))
    return order, begins, first


def ask_for_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each anchor that a single text here holds; the others are told to their texts, and asked for once.

    The anchor travels in ``meet``, or, if known to be shared, in ``begin`` and ``end``.
    """
    for batch in batches:
        for row, end, data, offsets in chunks(batch.column("text")):
            codes, text, _ = anchors(*word_codes(data, offsets))
            ids = batch.column("doc_id")[row:end].to_numpy()[text]
            order, begins, first = _first_of_each(codes, ids)
            codes, ids = codes[order], ids[order]
            last = np.append(begins[1:], len(codes)) - 1
            shared = np.repeat(ids[last] != first[begins], np.diff(np.append(begins, len(codes)))) if len(codes) else np.zeros(0, bool)
            yield _rows(codes[begins], first[begins], *np.zeros((2, len(begins)), np.int32))
            halves = codes[shared].view(np.int32).reshape(-1, 2)
            yield _rows(None, ids[shared], halves[:, 0], halves[:, 1])


def _ranges(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places the ranges cover."""
    steps = np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each different window around the shared anchors (``codes``), and the ranges of those repeated here."""
    for batch in batches:
        for row, end, data, offsets in chunks(batch.column("text")):
            words, bounds = word_codes(data, offsets)
            codes, text, place = anchors(words, bounds)
            lists = batch.column("codes")[row:end]
            wanted = np.repeat(np.arange(end - row), np.diff(lists.offsets.to_numpy()))
            # An anchor is shared if its text was told so: both are hashed with the text's number.
            own = np.isin(_with_text(codes, text), _with_text(lists.flatten().to_numpy().view(np.uint64), wanted))
            at, text = place[own] + bounds[text[own]], text[own]
            low, high = np.maximum(at - (PERIOD - 1), bounds[text]), np.minimum(at, bounds[text + 1] - WORDS)
            start = np.flatnonzero(_ranges(low, high + 1, len(words)))
            text = np.searchsorted(bounds, start, side="right") - 1
            ids = batch.column("doc_id")[row:end].to_numpy()[text]
            codes, place = word_run_codes(words, start, WORDS), start - bounds[text]
            order, begins, first = _first_of_each(codes, ids)
            ask = order[begins]
            yield _rows(codes[ask], ids[ask], place[ask], np.zeros(len(ask), np.int32))
            again = np.sort(order[ids[order] != first])
            if len(again):  # windows that follow each other make one range
                new = np.flatnonzero(np.concatenate([[True], (np.diff(start[again]) != 1) | (np.diff(text[again]) != 0)]))
                until = again[np.append(new[1:], len(again)) - 1]
                yield _rows(None, ids[again[new]], place[again[new]], place[until] + WORDS)


def _with_text(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return codes ^ (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)


def _met():
    """Rows that meet; what is known already stays with its document."""
    return Window.partitionBy(F.col("meet").isNull(), F.coalesce("meet", F.xxhash64("doc_id", "begin")))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id, begins, ends``: ranges of words, which may overlap, that earlier documents hold."""
    asked = docs.mapInArrow(ask_for_anchors, MEETING).withColumn("askers", F.count("*").over(_met()))
    code = F.coalesce("meet", F.shiftleft(F.col("end").cast("long"), 32) + F.col("begin").cast("long").bitwiseAND(0xFFFFFFFF))
    shared = asked.where("meet is null or askers > 1").groupBy("doc_id").agg(F.collect_list(code).alias("codes"))
    windows = docs.join(shared.hint("merge"), "doc_id").mapInArrow(compare_windows, MEETING)
    found = windows.withColumn("first", F.min("doc_id").over(_met())).where("meet is null or doc_id > first")
    end = F.when(F.col("meet").isNull(), F.col("end")).otherwise(F.col("begin") + WORDS)
    return found.groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list(end).alias("ends"))


def repeated_words(text: bytes, begins: list[int], ends: list[int], size: int) -> np.ndarray:
    """Which of the ``size`` words go: those of the windows in the ranges, and of equal windows elsewhere in the text."""
    words, _ = word_codes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    windows = word_run_codes(words, np.arange(size - WORDS + 1), WORDS)
    known = _ranges(np.array(begins), np.array(ends) - (WORDS - 1), len(windows))
    start = np.flatnonzero(np.isin(windows, windows[known]))
    return _ranges(start, start + WORDS, size)


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_words, n_removed`` of each row; ``kept`` is the remaining words with a space between."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for text, begins, ends in zip(*(part.column(c).to_pylist() for c in ("text", "begins", "ends"))):
                    text = (text or "").encode()
                    words = text.split()  # at spaces and 0x09-0x0D only, as these are bytes
                    kept = words
                    if begins:
                        kept = list(compress(words, (~repeated_words(text, begins, ends, len(words))).tolist()))
                    rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
                kept, *counts = zip(*rows)
                yield pa.record_batch([part.column("doc_id"), pa.array(kept, pa.string()), *[pa.array(c, pa.int64()) for c in counts]],
                                      names=["doc_id", "kept", "n_words", "n_removed"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Both joins to the texts deal out the same rows, so Spark shuffles the texts once.
    known = docs.where("doc_id is not null")
    found = known.join(repeated_ranges(known).hint("merge"), "doc_id", "left")
    rest = docs.where("doc_id is null").withColumns({c: F.lit(None).cast("array<int>") for c in ("begins", "ends")})
    schema = "doc_id long, kept string, n_words long, n_removed long"
    return found.mapInArrow(remove, schema).unionByName(rest.mapInArrow(remove, schema))


def document_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 50 words that earlier documents hold."""
    done = remove_repeated_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
