"""Language identification, toxicity and language-model scores: held-out results and exact counts."""

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm.language_id import document_languages, fit_language_model, predict_language
from ledgerlake.llm.language_model import DISCOUNT, STRENGTH, document_scores, score_documents, seat, seat_contexts
from ledgerlake.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = document_languages(spark, folder)
    assert got.count() == docs.count()
    rows = got.where("held_out").join(docs.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows) > 50
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "123 !", None), (5, "", "fr"), (6, "\u4e2d", None)],
                                 "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(docs, fit_language_model(docs)).collect()}
    assert [got[i] for i in (3, 4, 5)] == [("und", 0.0)] * 3
    assert (got[1][0], got[2][0]) == ("en", "fr") and got[6][0] in ("en", "fr")
    assert {r.lang_pred for r in predict_language(docs, fit_language_model(docs.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity_model(docs, labels.where(~held_out), ["quality", "toxic"])
    rows = score_toxicity(docs, model).withColumnRenamed("toxic", "said").join(labels.where(held_out & F.col("toxic").isNotNull()), "doc_id").collect()
    bad = [r for r in rows if r.toxic == 1]
    assert len(bad) > 5 and sum(r.said for r in bad) >= 0.9 * len(bad)
    assert sum(r.said for r in rows if r.toxic == 0) <= 0.02 * len(rows)
    odd = spark.createDataFrame([(1, None, 3), (2, "", 4)], "doc_id long, text string, toxic int")
    assert score_toxicity(odd, model).count() == 2
    assert drop_toxic(odd, model).columns == odd.columns
    assert drop_toxic(odd, fit_toxicity_model(docs, labels.limit(0), ["quality", "toxic"])).count() == 2


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_scores_of_documents(spark, data_root):
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n"), (-4, "zzqqj"), (-5, "\u4e2d " * 20_000)], "doc_id long, text string")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").unionByName(odd).withColumn("own", F.lit(1))
    texts = {r.doc_id: r.text for r in docs.collect()}
    learns = {i: zlib.crc32(str(i).encode()) % 10 != 0 for i in texts}
    counts = Counter(w for i, t in texts.items() if learns[i] for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        own, row = [*words(text), None], got[i]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (not learns[i], len(own), sum(w in counts for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-6) and row.score < 0
    unseen = [r for i, r in got.items() if r.held_out and i >= 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_word_order_counts(spark):
    """Invented sentences: a text scores higher than its own words in another order."""
    rows = [(i, f"the {a} cat sat on the {b} mat and slept") for i, (a, b) in enumerate([("old", "red"), ("big", "new"), ("sly", "wet")] * 20)]
    rows += [(100, "the old cat sat on the wet mat and slept"), (101, "mat the on slept cat old and the sat wet")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") < 100).collect()}
    assert math.isclose(got[100].base_score, got[101].base_score)
    assert got[100].score > got[101].score + 5


def test_scores_without_training_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in score_documents(docs, F.lit(False)).collect())
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_scores_do_not_depend_on_partitions(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    before, got = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (2, 13):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got.append({r.doc_id: r.score for r in score_documents(docs.repartition(partitions), F.col("doc_id") % 7 != 0).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got[0].keys() == got[1].keys() and all(math.isclose(s, got[1][i], rel_tol=1e-9) for i, s in got[0].items())


def test_chances_of_all_texts_sum_to_one(spark):
    """All texts of up to nine words from an invented vocabulary of one known and one unknown word."""
    learnt = ["a"] * 6 + [""] * 5 + ["a a"]
    texts = [" ".join(t) for n in range(10) for t in product(["a", "unknown"], repeat=n)]
    docs = spark.createDataFrame(list(enumerate(learnt + texts)), "doc_id long, text string")
    total = sum(10 ** r.score for r in score_documents(docs, F.col("doc_id") < len(learnt)).collect() if r.held_out)
    assert 0.99 < total < 1


def test_tables_follow_the_restaurant_rule():
    """The mean number of tables equals that of seating customers one by one with a plain generator."""
    rng, n, customers, parent = np.random.default_rng(1), 4000, 40, 0.3
    plain = []
    for _ in range(n):
        tables = 1
        for present in range(1, customers):
            new = (STRENGTH + DISCOUNT * tables) * parent
            tables += rng.random() < new / (new + present - DISCOUNT * tables)
        plain.append(tables)
    got = seat(np.full(n, customers), np.full(n, STRENGTH), np.full(n, parent), rng.integers(0, 1 << 63, n).astype(np.uint64))
    assert abs(got.mean() - np.mean(plain)) < 0.2 and abs(got.std() - np.std(plain)) < 0.2
    pairs = np.array([1 << 32 | 1, 1 << 32 | 2, 2 << 32 | 1], np.uint64)
    tables, kept = seat_contexts(pairs, np.array([50, 1, 0]), np.array([0.2, 0.2, 0.2]))
    assert 1 <= tables[0] <= 50 and tables[1:].tolist() == [1, 0] and kept[2] == 0


def test_scores_of_the_whole_table(spark, data_root):
    rows = document_scores(spark, f"{data_root}/odd").collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id").collect())
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) and math.isfinite(r.score) for r in rows)
