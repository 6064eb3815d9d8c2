"""Near-duplicate documents and their components against brute force."""

import random
import re

import pytest

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.near_duplicates import near_duplicates

# Column names that the operator uses inside must not disturb it.
SCHEMA = "doc_id long, text string, a long, first string, set_code string, component_id long"


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def lowest_reachable(ids, links):
    """Smallest id that each id reaches over the links."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= (low[a], low[b]) != (least, least)
            low[a] = low[b] = least
    return low


def expected(rows, width, percent=80):
    sets = {i: shingles(t, width) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = lowest_reachable(ids, links)
    return {i: (len(sets[i]), low[i], low[i] == i) for i in ids}


def found(spark, rows, width):
    docs = spark.createDataFrame([(i, t, 1, "x", "y", 0) for i, t in rows], SCHEMA)
    got = near_duplicates(docs, width=width).collect()
    assert len(got) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got}


def made_up_documents():
    """Invented texts: families of near copies with one to many changed words, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([12, 60, 300]))]
        for _ in range(rng.randint(1, 6)):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, len(own) // 40])):
                own[rng.randrange(len(own))] = word()
            rows.append(rng.choice([" ", "  ", "\n"]).join(own))
    rows += [None, None, "", "", " \t\n", "one", "ONE", "one two", "One  TWO", "x\u00a0y", "\u00c9t\u00e9 \u00e9t\u00e9", "a " * 5000, "a " * 70]
    rng.shuffle(rows)
    return [(7 * i - 200, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force(spark, width):
    rows = made_up_documents()
    want, got = expected(rows, width), found(spark, rows, width)
    assert {i: v[0] for i, v in got.items()} == {i: v[0] for i, v in want.items()}
    # Banding may miss a pair that lies right at the threshold, never link others.
    assert all(got[i][1] >= want[i][1] for i in want)
    assert sum(got[i] != want[i] for i in want) <= 0.01 * len(want)


def test_large_group_of_copies(spark):
    text = "the same words again and again in this long enough text"
    rows = [(i, text) for i in range(3000)] + [(5000 + i, text + f" {i}") for i in range(50)]
    got = found(spark, rows, 2)
    assert {v[1] for v in got.values()} == {0}
    assert [i for i, v in got.items() if v[2]] == [0]


@pytest.mark.parametrize("place", [0, 150, 299])
def test_copies_that_only_their_original_links(spark, place):
    """Invented texts: each copy is close to the original, wherever its id stands, and to no other copy."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(304)]
    texts = []
    for n in range(300):
        own = list(base)
        for at in rng.sample(range(5, 299, 6), 5 if n != place else 0):
            own[at] = f"x{n}"
        texts.append(" ".join(own))
    got = found(spark, list(enumerate(texts)), 5)
    assert {v[1] for v in got.values()} == {0}


def test_empty_table(spark):
    assert found(spark, [], 5) == {}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = ([(i, i + 1) for i in range(100, 180)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9), (9, 8)]
             + [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)])
    ids = {i for a, b in links if a != b for i in (a, b)}
    low = lowest_reachable(ids, [(a, b) for a, b in links if a != b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted(low.items())
