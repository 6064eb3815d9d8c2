"""SentencePiece BPE encoding by backtracking, and decoding.

Byte-pair encoding merges, again and again, the neighbouring pieces whose union ranks highest.  Its result
is the only way to cut a text into pieces such that every two neighbours would also be the result for their
own text.  So a text can be cut from left to right: take the longest piece that an Aho-Corasick automaton
finds, check it against the piece before, else try its next shorter prefix, else step back.  Whether two
pieces may stand side by side is found by merging their characters once and is remembered, and a bit field
holds the positions from which no way leads on.

No piece spans certain pairs of characters (a letter and the space after it, for example), so no merge does
either.  Texts are cut at these pairs first, and each part is encoded once and kept in a bounded cache.

Rows: a null or empty text has no ids.  Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"

#: Parts of texts whose ids a task keeps, and their greatest length; the cache is emptied when it is full.
CACHE_PARTS, CACHE_LENGTH = 300_000, 64

#: Ways to cut a text into parts, finest first: letters and digits, or other signs, each with the spaces before
#: them; all signs up to the next space; the whole text.  A model takes the first one that cuts none of its pieces.
_PARTS = [re.compile(p) for p in (rf"{SPACE}*(?:[^\W_¹²³]+|(?:[^\w{SPACE}]|[_¹²³])+)|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s).+")]


class PieceEncoder:
    """Encodes texts as the library does for a BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        library = self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.bytes = {library.id_to_piece(i): i for i in range(size) if library.is_byte(i)}
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i) for i in range(size)]
        self.ids = {library.id_to_piece(i): i for i in range(size) if not special[i]}
        self.rank = {p: -library.get_score(i) for p, i in self.ids.items()}
        self.pairs = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.letters = {p for p in self.ids if len(p) == 1}
        self.parts = next(cut for cut in _PARTS if all(cut.fullmatch(p) for p in self.ids))
        # A piece that merging never makes can't be part of a result.
        made = [p for p in self.ids if self.merge(p) == [p]]
        known = set(made)
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in known), None) for p in made}
        self.automaton = ahocorasick.Automaton()
        for p in made:
            self.automaton.add_word(p, (len(p) - 1, p))
        self.automaton.make_automaton()
        self.agree: dict[tuple[str, str], bool] = {}
        self.cache: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Plain byte-pair merging of a short text."""
        parts, rank = list(text), self.rank
        while len(parts) > 1:
            best, at = min((rank.get(a + b, 1e18), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == 1e18:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, a: str, b: str) -> bool:
        known = self.agree.get((a, b))
        if known is None:
            if len(self.agree) >= 4 * CACHE_PARTS:
                self.agree.clear()
            known = self.agree[a, b] = a[-1] + b[0] not in self.pairs or self.merge(a + b) == [a, b]
        return known

    def backtrack(self, text: str) -> list[str]:
        """Pieces of a text all of whose characters are in the vocabulary."""
        longest: list[str | None] = [None] * (len(text) + 1)
        for end, (before, piece) in self.automaton.iter(text):
            longest[end - before] = piece  # ends ascend, so the longest stays
        pieces: list[str] = []
        at, failed, piece = 0, 0, longest[0]
        while piece is not None:
            end = at + len(piece)
            if not failed >> end & 1 and (not pieces or self._compatible(pieces[-1], piece)):
                pieces.append(piece)
                at, piece = end, longest[end]
            elif (shorter := self.shorter[piece]) is not None:
                piece = shorter
            else:
                failed |= 1 << at
                piece = pieces.pop()
                at -= len(piece)
        return pieces

    def _part_ids(self, part: str) -> tuple[int, ...]:
        """Ids of a part; characters outside the vocabulary stand between the runs that can be cut into pieces."""
        if self.letters.issuperset(part):
            found = [self.ids[p] for p in self.backtrack(part)]
        else:
            found = []
            for known, run in groupby(part, self.letters.__contains__):
                own = "".join(run)
                found.extend([self.ids[p] for p in self.backtrack(own)] if known else [self.bytes[f"<0x{b:02X}>"] for b in own.encode()])
        ids = tuple(found)
        if len(part) <= CACHE_LENGTH:
            if len(self.cache) >= CACHE_PARTS:
                self.cache.clear()
            self.cache[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        known, make = self.cache.get, self._part_ids
        return list(chain.from_iterable([known(p) or make(p) for p in self.parts.findall(SPACE + text.replace(" ", SPACE))]))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_encoders: dict[str, PieceEncoder] = {}


def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of a model file; a worker process keeps it and its caches for later tasks."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, decoded`` of each row of ``docs`` (``doc_id``, ``text``), ``ids`` an array of int."""
    def encode(doc_id: pa.Array, ids: list[list[int]], decoded: list[str]) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": doc_id, "ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.string())})

    return _coded(docs, model_path, encode, "ids array<int>, decoded string")


def _coded(docs: DataFrame, model_path: str, report, schema: str) -> DataFrame:
    """Encode and decode in batches of bounded text; ``report`` makes a record batch of each."""
    with open(model_path, "rb") as file:  # the driver reads it; tasks get it with their code
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                yield report(part.column("doc_id"), ids, [encoder.decode(i) for i in ids])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests that show whether two encodings agree."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def digest(doc_id: pa.Array, ids: list[list[int]], decoded: list[str]) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": doc_id, "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                                "ids_sha256": pa.array([sha(str(i)[1:-1].replace(" ", "")) for i in ids], pa.string()),
                                "decoded_sha256": pa.array([sha(t) for t in decoded], pa.string())})

    return _coded(docs, model_path, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; the model is found in ``TOKENIZER_DIR`` unless given."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path)
