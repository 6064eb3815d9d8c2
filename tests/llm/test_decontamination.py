"""Benchmark items in documents against exact containment of every pair."""

import random
import re

from ledgerlake.llm.decontamination import contained_items, drop_contaminated


def words_of(text):
    words = re.sub(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+", " ", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")).split(" ")
    return [w for w in words if w]


def shingles(text, width):
    words = words_of(text)
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


def made_up_tables():
    """Invented items, and documents that hold them whole, in part, reworded or not at all."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(5))
    items = [[word() for _ in range(rng.choice([5, 9, 14, 30, 90]))] for _ in range(60)]
    docs = []
    for _ in range(150):
        own = [word() for _ in range(rng.choice([0, 20, 400, 3000]))]
        for item in rng.sample(items, rng.choice([0, 0, 1, 3])):
            part = list(item[rng.randrange(3):len(item) - rng.randrange(4)])
            if rng.random() < 0.4 and part:
                part[rng.randrange(len(part))] = word()
            own += part + [word()]
        docs.append(" ".join(own))
    items = [" ".join(i).title() + "?" for i in items] + [None, "", "...", "two words", "One", "a b c d"]
    docs += [None, "", " ?! ", "Two, words!", "two words more", "not words two", "here are two words.", "so a B c, d e", "a b c", "no one"]
    return [(i * 3, t) for i, t in enumerate(docs)], [(i, t) for i, t in enumerate(items + items[:2])]


def test_matches_exact_containment(spark):
    docs, items = made_up_tables()
    held = {width: {i: shingles(t, width) for i, t in docs} for width in range(6)}
    want = set()
    for item, text in items:
        width = min(5, len(words_of(text)))
        own = shingles(text, width)
        want |= {(d, item) for d, s in held[width].items() if own and len(own & s) >= 0.8 * len(own) - 1e-9}
    d = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    b = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    got = contained_items(d, b).collect()
    assert len(want) > 30 and sorted((r.doc_id, r.item_id) for r in got) == sorted(want)
    kept = drop_contaminated(d, b)
    assert kept.columns == d.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in docs} - {i for i, _ in want}


def test_items_without_an_id(spark):
    docs = spark.createDataFrame([(1, "here lies some text of six words"), (2, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "some text of six words"), (None, None), (7, "lies some text")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()} == {(1, None), (1, 7)}
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contained_items(docs, none).count() == 0
    assert drop_contaminated(docs, none).count() == 1
    assert drop_contaminated(docs.limit(0), spark.createDataFrame([(1, "some text")], none.schema)).count() == 0
