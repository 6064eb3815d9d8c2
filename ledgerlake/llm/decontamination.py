"""Finds benchmark items inside documents by a size-partitioned MinHash containment search.

An item leaks into a document if the document holds at least ``containment`` of the item's five-word
shingles, wherever they stand.  Comparing MinHashes of whole documents fails here, since a long document
shares little with a short item.  So only the items are sketched: items are partitioned by size, and an
item is known by its smallest shingle hashes.  A partition's sketches are long enough that a document with
the wanted share of an item's shingles must hold at least one of its sketch.  Documents are scanned for
sketch hashes, and the items met are confirmed by exact containment of all their shingles.

The items are the query set.  They are taken in blocks of bounded size, and each block is one scan of the
documents, so the documents are never shuffled and what each task holds of the items stays bounded.

Rows: letters A-Z are lower-cased and other ASCII signs count as spaces.  Null or empty texts, and texts
without words, leak nothing.  An item of fewer than five words is one shingle of its own length, and is found
wherever a document has these words in a row.  Repeated items are reported each under its own id,
which may be null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.text_codes import PLAIN, chunks, distinct_by_text, mix, shingle_codes, word_codes

WORDS = 5

#: Shingles of the items that one scan of the documents looks for; 16 bytes each.
BLOCK_SHINGLES = 2_000_000

#: Upper bits of a hash by which most shingles of the documents are passed over.
_FILTER_BITS = 22


def sketch_length(n_shingles: int, containment: float) -> int:
    """Smallest hashes to keep for the items whose size has as many bits as ``n_shingles``.

    An item of n shingles may miss n - ceil(containment * n) of them, so one more always meets.
    """
    largest = (1 << int(n_shingles).bit_length()) - 1
    return largest - int(np.ceil(containment * largest - 1e-9)) + 1


def _shingle_sets(column: pa.Array, widths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingle codes, ranges) for runs of rows, once for each width."""
    for row, _, data, offsets in chunks(column):
        words = word_codes(PLAIN[data], offsets)
        for width in widths:
            yield row, *shingle_codes(*words, width)


def _item_sets(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Width and distinct shingles of each item; the width is 0 for an item without words."""
    for _, _, data, offsets in chunks(pa.array(texts, pa.string())):
        words, spans = word_codes(PLAIN[data], offsets)
        widths = np.minimum(np.diff(spans), WORDS).tolist()
        sets = {w: distinct_by_text(*shingle_codes(words, spans, w)) for w in {*widths, WORDS} if w}
        for i, width in enumerate(widths):
            codes, bounds = sets[width or WORDS]
            yield width, codes[bounds[i]:bounds[i + 1]]


class ItemBlock:
    """Shingles and sketches of some items, as sorted arrays that a task can search."""

    def __init__(self, ids: list[int | None], texts: list[str], containment: float):
        widths, sets = zip(*_item_sets(texts))
        self.widths = sorted({*widths} - {0})
        self.ids, self.sets, self.containment = pa.array(ids, pa.int64()), sets, containment
        sketches = [s[np.argsort(mix(s))[:sketch_length(len(s), containment)]] for s in sets]
        codes = np.concatenate([np.zeros(0, np.uint64), *sketches])
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
        order = np.argsort(codes, kind="stable")
        self.codes, self.owner = codes[order], owner[order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.codes >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, shingles in common, shingles of the item) for all items contained."""
        met = np.flatnonzero(self.seen[codes >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.codes, codes[met], side) for side in ("left", "right"))
        met, low, high = met[high > low], low[high > low], high[high > low]
        text = np.searchsorted(bounds, met, side="right") - 1
        for t in np.unique(text):
            own = np.unique(codes[bounds[t]:bounds[t + 1]])
            ranges = {(a, b) for a, b in zip(low[text == t].tolist(), high[text == t].tolist())}
            for item in sorted({int(i) for a, b in ranges for i in self.owner[a:b]}):
                wanted = self.sets[item]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                common = int((own[at] == wanted).sum())
                if common >= self.containment * len(wanted) - 1e-9:
                    yield int(t), item, common, len(wanted)


def item_blocks(items: DataFrame, containment: float) -> Iterator[ItemBlock]:
    """The items (``item_id``, ``text``) in blocks of about BLOCK_SHINGLES shingles at most."""
    # A text of n characters has at most n / 2 words.
    items = items.where("text is not null").select("item_id", "text", (F.length("text") / 2 + 1).cast("long").alias("size"))
    blocks = 2 * (items.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES + 1
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).select("item_id", "text").toArrow()
        if len(rows):
            yield ItemBlock(rows["item_id"].to_pylist(), rows["text"].to_pylist(), containment)


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """``doc_id, item_id, n_common, n_item, containment`` of every item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    """
    schema = "doc_id long, item_id long, n_common int, n_item int, containment double"

    def scan(block: ItemBlock) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id")
                for row, codes, bounds in _shingle_sets(batch.column("text"), block.widths):
                    hits = list(block.search(codes, bounds))
                    if hits:
                        text, item, common, size = (np.array(x) for x in zip(*hits))
                        yield pa.record_batch([ids.take(pa.array(text + row)).cast(pa.int64()), block.ids.take(pa.array(item)), pa.array(common, pa.int32()),
                                               pa.array(size, pa.int32()), pa.array(common / size)], names=["doc_id", "item_id", "n_common", "n_item", "containment"])
        return docs.select("doc_id", "text").mapInArrow(find, schema)

    found = [scan(block) for block in item_blocks(items, containment)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all their columns; the documents aren't shuffled."""
    def without(docs: DataFrame, block: ItemBlock) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for row, codes, bounds in _shingle_sets(batch.column("text"), block.widths):
                    clean[[row + hit[0] for hit in block.search(codes, bounds)]] = False
                yield batch.filter(pa.array(clean))
        return docs.mapInArrow(keep, docs.schema)

    return reduce(without, item_blocks(items, containment), docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds at least 80 % of."""
    return contained_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
