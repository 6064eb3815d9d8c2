"""Toxicity scores from a classifier chain.

Categories are predicted one after the other.  The linear model of each category sees, besides the
text's features, the probabilities that the earlier models gave, so that it learns how categories go
together.  While training, those probabilities come from models fitted on other folds; otherwise a
later model would trust the earlier ones more than they deserve on new texts.

The features say how densely byte five-grams stand in a text: a long clean text holds some suspicious ones
by chance, a toxic one holds them all along.  The ones used differ most between the labelled classes.

Rows: a null or empty text has no feature and is scored as such.  Rows whose labels are null, or whose
id is not labelled, take no part in training.  Without labelled rows of both classes nothing is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.linear import fit_logistic, probability
from ledgerlake.llm.text_codes import LOWER, chunks
from ledgerlake.session import fresh_dir

#: Five-grams are hashed to this many values, of which ``FEATURES`` are used for each category.
HASHES, FEATURES, WIDTH = 1 << 20, 600, 5
FOLDS = 4

#: A five-gram that stands once in this many counts half.
DENSE = 300
PENALTY = 2e-4

#: Documents of each class that a model is fitted on, about.
PER_CLASS = 3000

_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class ToxicityModel:
    categories: list[str]
    column: np.ndarray          # HASHES -> feature or -1
    weights: list[np.ndarray]   # of each category: features, earlier categories, intercept
    threshold: float


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed five-grams of all texts and the text that each is from."""
    if len(data) < WIDTH:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    b = _LETTERS[data].astype(np.uint64)
    n = len(b) - WIDTH + 1
    code = b[:n].copy()
    for i in range(1, WIDTH):
        code = code << np.uint64(8) | b[i:i + n]
    code = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.uint32)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    inside = row[:n] == row[WIDTH - 1:]
    return code[inside], row[:n][inside]


def _density(count: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """From 0 to 1, how densely ``count`` occurrences stand among ``size`` five-grams."""
    return count * DENSE / (count * DENSE + size)


def _features(column: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts x features: the density of each feature."""
    code, row = _grams(data, offsets)
    n, width = len(offsets) - 1, int(column.max()) + 1
    feature = column[code]
    used = feature >= 0
    cells, counts = np.unique(row[used].astype(np.int64) * width + feature[used], return_counts=True)
    x = np.zeros(n * width, np.float32)
    x[cells] = _density(counts, np.bincount(row, minlength=n)[cells // width])
    return x.reshape(n, width)


def _chain(x: np.ndarray, y: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of each category's model and the out-of-fold probabilities of the last one."""
    fold, weights = np.arange(len(x)) % FOLDS, []
    for k in range(y.shape[1]):
        held = np.zeros(len(x), np.float32)
        for f in range(FOLDS):
            w = fit_logistic(x[fold != f], y[fold != f, k], penalty=PENALTY)
            held[fold == f] = probability(x[fold == f], w)
        weights.append(fit_logistic(x, y[:, k], penalty=PENALTY))
        x = np.column_stack([x, held])
    return weights, x[:, -1]


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The middle of the widest gap among the thresholds that make fewest mistakes."""
    order = np.argsort(p)
    p, y = np.concatenate([[0], p[order], [1]]), y[order]
    wrong = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    gaps = np.where(wrong == wrong.min(), np.diff(p), -1)
    at = int(gaps.argmax())
    return float((p[at] + p[at + 1]) / 2)


def _telling_grams(sample: DataFrame, labels: list[str]) -> list[int]:
    """The FEATURES five-grams whose density differs most between the classes of each label, in order."""
    unit = 1 << 20  # densities are summed as whole numbers, so the order of the tasks changes nothing
    sides = [(label, value) for label in labels for value in (0, 1)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(sides), HASHES))
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                code, of = _grams(data, offsets)
                cells, counts = np.unique(of.astype(np.int64) * HASHES + code, return_counts=True)
                of, code = cells // HASHES, cells % HASHES
                dense = np.rint(unit * _density(counts, np.bincount(of, counts, minlength=end - row)[of]))
                for total, (label, value) in zip(sums, sides):
                    own = batch.column(label)[row:end].to_numpy()[of] == value
                    total += np.bincount(code[own], dense[own], minlength=HASHES)
        held = np.flatnonzero(sums.any(0))
        yield pa.record_batch({"gram": pa.array(held, pa.int32()), **{f"s{i}": pa.array(v[held].astype(np.int64)) for i, v in enumerate(sums)}})

    sizes = sample.agg(*[F.count_if(F.col(label) == value) for label, value in sides]).first()
    sums = (sample.select("text", *labels).mapInArrow(add_up, "gram int, " + ", ".join(f"s{i} long" for i in range(len(sides))))
            .groupBy("gram").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(sides))]))
    chosen: set[int] = set()
    for i in range(0, len(sides), 2):
        (a, n), (b, m) = ((F.col(f"s{k}") / unit, max(1, sizes[k])) for k in (i, i + 1))
        weight = F.abs(F.log((b + 0.5) / (m + 1)) - F.log((a + 0.5) / (n + 1))) * F.sqrt(F.abs(b / m - a / n))
        chosen.update(r.gram for r in sums.orderBy(weight.desc(), "gram").limit(FEATURES).collect())
    return sorted(chosen) or [0]


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: list[str], per_class: int = PER_CLASS) -> DataFrame:
    """Texts and labels (``y0``, ``y1``, ...) of about ``per_class`` documents for each value of the last category.

    Ids are chosen from the labels alone, by their hash.  They are few, however many documents there are, so the
    texts are picked out where they lie, and stored for all passes over them.
    """
    last = categories[-1]
    rows = labels.where(" and ".join(f"`{c}` is not null" for c in categories))
    sizes = {int(r[0]): r[1] for r in rows.groupBy(last).count().collect()}
    chance = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col(last) == 1, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))
    chosen = rows.where(chance < share).select("doc_id", *[F.col(c).cast("int").alias(f"y{i}") for i, c in enumerate(categories)])
    path = fresh_dir(docs.sparkSession, "labelled-sample")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, categories: list[str], per_class: int = PER_CLASS) -> ToxicityModel | None:
    """Fit the chain on documents (``doc_id``, ``text``) and ``labels``, a 0/1 column for each category, the last one ``toxic``.

    It learns from a sample (:func:`labelled_sample`), which bounds what reaches the driver.
    """
    wanted = [f"y{i}" for i in range(len(categories))]
    sample = labelled_sample(docs, labels, categories, per_class)
    if {r[0] for r in sample.select(wanted[-1]).distinct().collect()} != {0, 1}:
        return None

    chosen = _telling_grams(sample, wanted)
    column = np.full(HASHES, -1, np.int16)
    column[chosen] = np.arange(len(chosen))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                x = _features(column, data, offsets).astype(np.float16)
                yield pa.record_batch({"doc_id": batch.column("doc_id")[row:end], **{c: batch.column(c)[row:end] for c in wanted},
                                       "x": pa.array([v.tobytes() for v in x], pa.binary())})

    kind = sample.schema["doc_id"].dataType.simpleString()
    got = sample.mapInArrow(featurize, f"doc_id {kind}, " + ", ".join(f"{c} int" for c in wanted) + ", x binary").toArrow()
    got = got.sort_by("doc_id")  # the folds don't depend on the order in which tasks end
    y = np.column_stack([got[c].to_numpy() for c in wanted]).astype(np.float32)
    x = np.frombuffer(b"".join(got["x"].to_pylist()), np.float16).reshape(len(got), -1).astype(np.float32)
    weights, held = _chain(x, y)
    return ToxicityModel(categories, column, weights, _best_threshold(held, y[:, -1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): a probability ``p_<category>`` each, and ``toxic``."""
    names = model.categories if model else []
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *[f"`p_{c}` double" for c in names], "toxic boolean"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                toxic, found = np.zeros(end - row, bool), []
                if model:
                    x = _features(model.column, data, offsets)
                    for w in model.weights:
                        found.append(probability(x, w))
                        x = np.column_stack([x, found[-1]])
                    toxic = found[-1] > model.threshold
                yield pa.record_batch([batch.column("doc_id")[row:end], *[pa.array(p.astype(float)) for p in found], pa.array(toxic)],
                                      names=["doc_id", *[f"p_{c}" for c in names], "toxic"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with all their columns."""
    if model is None:
        return docs

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                x = _features(model.column, data, offsets)
                for w in model.weights:
                    p = probability(x, w)
                    x = np.column_stack([x, p])
                yield batch.slice(row, end - row).filter(pa.array(p <= model.threshold))

    return docs.mapInArrow(judge, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by a chain over the labelled categories: quality, then toxicity."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(docs, fit_toxicity_model(docs, labels, ["quality", "toxic"]))
