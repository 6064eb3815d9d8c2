"""Removal of repeated passages of words against a search for every window."""

import random
import re
from hashlib import sha256

import pytest

from ledgerlake.llm.word_passages import COVER, PERIOD, WORDS, document_word_passages


def expected(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - WORDS + 1):
            first.setdefault(tuple(words[i][p:p + WORDS]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for p in range(len(own) - WORDS + 1):
            if first[tuple(own[p:p + WORDS])] < i:
                gone.update(range(p, p + WORDS))
        kept = " ".join(w for p, w in enumerate(own) if p not in gone)
        out[i] = (len(own), len(gone), sha256(kept.encode()).hexdigest())
    return out


def run(spark, tmp_path, rows, parts=6):
    frame = spark.createDataFrame([(i, t, 3, "x", 7) for i, t in rows], "doc_id long, text string, meet int, codes string, begin int")
    frame.repartition(parts).write.parquet(str(tmp_path / "documents.parquet"))
    got = document_word_passages(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got}


def made_up_documents():
    """Invented texts that share passages of 49 words and more at any offset, whole copies, runs and odd rows."""
    rng = random.Random(2)
    words = lambda n, kinds=5000: [f"w{rng.randrange(kinds)}é" for _ in range(n)]
    shared = [words(n) for n in (30, 49, 50, 51, 60, 81, 200)] + [["same"] * 49, ["same"] * 50, ["a", "b"] * 60]
    rows = []
    for _ in range(150):
        own = []
        for _ in range(rng.randrange(1, 6)):
            own += rng.choice([words(rng.randrange(70)), rng.choice(shared)])
        rows.append(rng.choice([" ", "\n", " \t "]).join(own))
    rows += rows[:9] + [None, None, "", " \n", "few words", "few words", "x y " * 60, " ".join(words(30_000) + shared[3]), "z" * 100_000]
    rng.shuffle(rows)
    return [(5 * i - 300, t) for i, t in enumerate(rows)]


def test_cover_holds_a_common_shift_for_any_two_places():
    assert all(any((a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER for s in range(PERIOD)) for a in range(PERIOD) for b in range(PERIOD))


@pytest.mark.parametrize("parts", [1, 40])
def test_matches_brute_force(spark, tmp_path, parts):
    rows = made_up_documents()
    assert run(spark, tmp_path, rows, parts) == expected(rows)


def test_passage_in_every_document(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(55))
    rows = [(i, f"{i} {passage} {-i}") for i in range(1500)]
    assert run(spark, tmp_path, rows) == expected(rows)


def test_passage_at_several_places_of_a_later_text(spark, tmp_path):
    """Texts of over 1 MB are compared one at a time, so the later one has to ask about its windows."""
    passage, line = " ".join(f"p{i}" for i in range(55)), "again and " * 40
    rows = [(i, f"{passage} {i} {line} {'z' * 1_100_000} {passage} {-i} {line}") for i in range(1, 4)]
    assert run(spark, tmp_path, rows) == expected(rows)


def test_empty_table_and_rows_without_an_id(spark, tmp_path):
    assert run(spark, tmp_path / "a", []) == {}
    assert run(spark, tmp_path / "b", [(None, "word " * 60), (4, "word " * 60)]) == {
        None: (60, 0, sha256(" ".join(["word"] * 60).encode()).hexdigest()), 4: (60, 0, sha256(" ".join(["word"] * 60).encode()).hexdigest())}
