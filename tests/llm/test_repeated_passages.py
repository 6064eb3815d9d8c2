"""Removal of repeated passages against a search for every 50-byte string."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.repeated_passages import LENGTH, deduplicate_passages, drop_repeated_passages


def expected(rows):
    first = {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        for p in range(len(texts[i]) - LENGTH + 1):
            first.setdefault(texts[i][p:p + LENGTH], i)
    out = {}
    for i, data in texts.items():
        gone = bytearray(len(data))
        for p in range(len(data) - LENGTH + 1):
            if first[data[p:p + LENGTH]] < i:
                gone[p:p + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for p, g in enumerate(gone) if g and (p == 0 or not gone[p - 1]))
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    return out


def made_up_documents():
    """Invented texts that share passages of 49 bytes and more, whole copies, runs and odd rows."""
    rng = random.Random(11)
    text = lambda n, letters="abcdefgh \u00e9\u4e2d": "".join(rng.choice(letters) for _ in range(n))
    shared = [text(n) for n in (30, 45, 50, 51, 80, 400)] + ["z" * 49, "z" * 50, "z" * 130, "ab" * 60]
    rows = ["".join(rng.choice([text(rng.randrange(90)), rng.choice(shared)]) for _ in range(rng.randrange(1, 9))) for _ in range(120)]
    rows += rows[:10] + [None, "", "short", "short", "z" * 1000, shared[5][:50], shared[5][1:51], text(30_000) + shared[4]]
    rng.shuffle(rows)
    return [(3 * i - 50, t) for i, t in enumerate(rows)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, codes string, bucket int")


def test_matches_brute_force(spark):
    rows = made_up_documents()
    got = deduplicate_passages(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected(rows)


def test_passage_in_every_document(spark):
    line = "This very line of more than fifty bytes stands in each of the documents."
    rows = [(i, f"{i:06d} {line} {i * 7919:08d}") for i in range(2000)]
    got = {r.doc_id: r.n_removed for r in deduplicate_passages(frame(spark, rows)).collect()}
    assert got == {i: v[2] for i, v in expected(rows).items()}


@pytest.mark.parametrize("first", [-1, 0, -2, 3])
def test_any_first_id_counts(spark, first):
    """Each document is a task of its own, so none knows by itself that the passage is shared."""
    passage = "This made-up passage has eighty bytes, give or take a few, and stands in three texts"
    rows = [(first, passage), (5, f"five {passage}"), (6, f"six {passage} more")]
    got = {r.doc_id: r.n_removed for r in deduplicate_passages(frame(spark, rows).repartitionByRange(3, "doc_id")).collect()}
    assert got == {i: v[2] for i, v in expected(rows).items()} and got[5] >= len(passage)


def test_dropping_keeps_columns_and_valid_text(spark):
    rows = made_up_documents()
    want = {i: v for i, v in expected(rows).items() if not v[1] or v[2] < v[1]}
    got = drop_repeated_passages(frame(spark, rows))
    assert got.columns == ["doc_id", "text", "codes", "bucket"]
    assert {r.doc_id: r.text for r in got.collect()} == {i: v[0].decode(errors="ignore") for i, v in want.items()}


def test_empty_table(spark):
    assert deduplicate_passages(frame(spark, [])).where(F.lit(True)).count() == 0
