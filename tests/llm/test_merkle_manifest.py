"""Manifest, proofs and changed documents against a plain recursive statement of the rules."""

import zlib
from hashlib import sha256

import pytest

from ledgerlake.llm.merkle_manifest import document_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, at int, digest string, claimed string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    texts = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climb(nodes):
    """Root of ``nodes``, and for each of them its siblings on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a // 16 * 16
            paths[i] += [nodes[k] for k in range(run, min(run + 16, len(nodes))) if k != a]
            at[i] = a // 16
        nodes = [h(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(docs):
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(d for d in docs if d[1] == s) if s is not None else sorted((d for d in docs if d[1] is None), key=lambda d: d[0]) for s in sources}
    built = {s: climb([leaf(*d) for d in own]) for s, own in trees.items()}
    root, upper = climb([built[s][0] for s in sources])
    out = {}
    for s, top in zip(sources, upper):
        for d, path in zip(trees[s], built[s][1]):
            lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in d[4]) if d[4] is not None else None
            same = zlib.crc32(str(d[0]).encode()) % 5 or lower == d[4]
            out[d[0]] = (leaf(*d), built[s][0], root, h(*path, *top), bool(same))
    return out


def run(spark, tmp_path, docs):
    rows = [(i, text, lang, source, n, "x", 1, "y", "z") for i, source, lang, n, text in docs]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    return document_manifest(spark, str(tmp_path)).collect()


def made_up_documents(sizes):
    """Invented texts with capitals, some null or empty, in sources of the given sizes."""
    docs, i = [], -40
    for source, size in sizes.items():
        for _ in range(size):
            i += 3
            docs.append((i, source, [None, "en"][i % 2], [None, i][i % 3 > 0], [None, "", f"Text {i} ÉA\n", "plain"][i % 4]))
    return docs


@pytest.mark.parametrize("sizes", [
    {"b": 700, None: 17, "a": 1, "é": 16, "Z": 2, "": 33}, {f"s{i}": 1 + i % 3 for i in range(40)}, {"only": 20}, {None: 1}, {"a": 1, "b": 1}])
def test_matches_the_rules(spark, tmp_path, sizes):
    docs = made_up_documents(sizes)
    got = run(spark, tmp_path, docs)
    assert len(got) == len(docs)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == expected(docs)
    assert all((r.folded_root == r.root) == r.verified and len(r.folded_root) == 64 for r in got)


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
