"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a linear classifier over hashed byte trigrams
predicts its value, and a text belongs to the language whose codeword the predictions miss least,
each miss weighted by how sure the classifier was.  Wrong bits are made good by the others, and a text
that lies between two codewords is flagged as ambiguous.

Rows: a null text, or one without a letter, is ``und`` with score 0; so is every text if no labelled
row exists.  Rows without a label take no part in training.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.linear import fit_logistic
from ledgerlake.llm.text_codes import LOWER, chunks

UNDETERMINED = "und"
FEATURES = 4096

_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class LanguageModel:
    labels: list[str]
    codewords: np.ndarray  # labels x bits, -1 or 1
    weights: np.ndarray    # features + 1 x bits


def trigram_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, one row for each text."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, FEATURES), np.float32)
    b = _LETTERS[data].astype(np.uint32)
    code = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    row = np.repeat(np.arange(n), np.diff(offsets))[:len(code)]
    whole = (b[:-2] != 32) | (b[1:-1] != 32)
    ends = offsets[1:]
    for back in (1, 2):  # trigrams that would cross into the next text
        at = ends - back
        whole[at[(at >= 0) & (at < len(whole))]] = False
    counts = np.bincount((row * FEATURES + code)[whole], minlength=n * FEATURES).reshape(n, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def make_codewords(n_labels: int, seed: int = 7) -> np.ndarray:
    """Codewords of -1 and 1 that lie far apart, drawn as the best of many random code books."""
    if n_labels == 1:
        return np.ones((1, 1), np.int8)
    bits = max(7, int(np.ceil(8 * np.log2(n_labels))))
    rng, best, found = np.random.default_rng(seed), -1, None
    for _ in range(200):
        book = rng.choice(np.array([-1, 1], np.int8), size=(n_labels, bits))
        if (np.abs(book.sum(0, dtype=int)) == n_labels).any():
            continue  # a bit that is the same for all languages says nothing
        apart = (bits - book.astype(int) @ book.T.astype(int)) // 2
        least = apart[~np.eye(n_labels, dtype=bool)].min()
        if least > best:
            best, found = least, book
    return found


def fit_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                       id_col: str = "doc_id", per_label: int = 500) -> LanguageModel | None:
    """Fit the bit classifiers on about ``per_label`` rows of each label, chosen by a hash of the id.

    The sample bounds what reaches the driver, whatever the size of ``labelled``.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not sizes:
        return None
    labels = sorted(sizes)
    shares = F.create_map(*[F.lit(x) for k in labels for x in (k, per_label / sizes[k])])
    chance = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)) / float(1 << 30)
    sample = (rows.where(chance < shares[F.col(label_col)])
              .select(F.col(text_col).alias("text"), F.col(label_col).alias("label")))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("text")):
                x = trigram_features(data, offsets).astype(np.float16)
                yield pa.record_batch({"label": batch.column("label")[row:end].cast(pa.string()),
                                       "x": pa.array([v.tobytes() for v in x], pa.binary())})

    got = sample.mapInArrow(featurize, "label string, x binary").toArrow()
    y = np.searchsorted(labels, got["label"].to_pylist())
    x = np.array([np.frombuffer(v, np.float16) for v in got["x"].to_pylist()], np.float32).reshape(-1, FEATURES)
    present = sorted(set(y.tolist()))
    labels, y = [labels[i] for i in present], np.searchsorted(present, y)
    if not labels:
        return None
    book = make_codewords(len(labels))
    weights = [fit_logistic(x, (book[y, b] > 0).astype(np.float32), penalty=1e-5) for b in range(book.shape[1])]
    return LanguageModel(labels, book, np.column_stack(weights))


def decode(model: LanguageModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword of each row, its share of all languages' weight, and the lead over the next."""
    margins = x @ model.weights[:-1] + model.weights[-1]
    loss = np.logaddexp(0, -margins[:, None, :] * model.codewords[None]).sum(2)
    share = np.exp(loss.min(1, keepdims=True) - loss)
    share /= share.sum(1, keepdims=True)
    ranked = np.sort(share, axis=1)
    lead = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
    return share.argmax(1), ranked[:, -1], lead


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                     ambiguous_below: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to all columns of ``docs`` but the text.

    Only ``text_col`` is looked at.
    """
    kept = [c for c in docs.columns if c not in (text_col, "lang_pred", "score", "ambiguous")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col).alias("_text"),
                       F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False)).alias("_letters"))
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:len(kept)]]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column("_text")):
                part = batch.slice(row, end - row)
                letters = part.column("_letters").to_numpy(zero_copy_only=False)
                names, score, lead = np.full(end - row, UNDETERMINED, object), np.zeros(end - row), np.zeros(end - row)
                if model is not None:
                    best, score, lead = decode(model, trigram_features(data, offsets))
                    names = np.where(letters, np.array(model.labels, object)[best], UNDETERMINED)
                    score = np.where(letters, score, 0.0)
                yield pa.record_batch([*part.columns[:len(kept)], pa.array(names.tolist(), pa.string()),
                                       pa.array(score.astype(float)), pa.array((lead < ambiguous_below) | ~letters)],
                                      names=[*kept, "lang_pred", "score", "ambiguous"])

    return rows.mapInArrow(predict, ", ".join([*types, "lang_pred string", "score double", "ambiguous boolean"]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; every fifth document by id checksum is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    model = fit_language_model(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out, "text"), model)
