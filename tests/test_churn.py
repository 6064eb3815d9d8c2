import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerlake.operators import churn, staging

from .helpers import frames, small_bank


def labelled(spark, as_of="2024-01-01", threshold=400, raw=None):
    tx, acc, cus = raw or small_bank(spark)
    tx, acc, cus = staging.stage_transactions(tx), staging.stage_accounts(acc), staging.stage_customers(cus)
    return churn.churn_labels(churn.churn_features(tx, acc, cus, as_of), threshold)


def test_features_and_labels(spark):
    rows = {r.transaction_id: r for r in labelled(spark).collect()}
    as_of = dt.date(2024, 1, 1)
    last = {71: dt.date(2023, 9, 9), 72: dt.date(2023, 9, 10), 73: dt.date(2023, 7, 31), 74: dt.date(2022, 2, 28)}
    assert {r.account_id: r.last_transaction_date for r in rows.values()} == last
    assert all(r.last_transaction_days_ago == (as_of - last[r.account_id]).days for r in rows.values())
    assert rows[900].join_days_ago == (as_of - dt.date(2018, 11, 20)).days
    assert {i for i, r in rows.items() if r.churn} == {905}


def test_threshold_boundary(spark):
    df = spark.createDataFrame([(400,), (401,), (None,)], "last_transaction_days_ago int")
    got = [r.churn for r in churn.churn_labels(df, 400).orderBy(F.col("last_transaction_days_ago").asc_nulls_last()).collect()]
    assert got == [0, 1, 0]


def test_missing_tenure_filled_with_mean(spark):
    tx, acc, cus = frames(
        spark,
        [("1", "1", "2024-01-01", "1", "debit"), ("2", "2", "2024-01-01", "1", "debit"),
         ("3", "3", "2024-01-01", "1", "debit")],
        [("1", "1", "checking", "0", "01/01/2020"), ("2", "2", "checking", "0", "01/01/2020"),
         ("3", "3", "checking", "0", "01/01/2020")],
        [("1", "A", None, "2024-06-30"), ("2", "B", None, "2024-06-29"), ("3", "C", None, "NA")])
    rows = {r.transaction_id: r.join_days_ago for r in labelled(spark, "2024-07-01", raw=(tx, acc, cus)).collect()}
    assert rows == {1: 1.0, 2: 2.0, 3: 1.5}


def test_class_guard(spark):
    """The last used account is 400 days silent on 2024-10-14 and churns the day after."""
    with pytest.raises(churn.ChurnDataError):
        churn.churn_class_balance(spark, labelled(spark, as_of="2024-10-15"))
    assert {c for c, _ in churn.class_counts(labelled(spark, as_of="2024-10-14"))} == {0, 1}


def test_split_is_stable_and_independent_of_partitioning(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "transaction_id").withColumn("churn", F.lit(0))
    a = churn.churn_split(df.coalesce(1)).where("split = 'test'").select("transaction_id").collect()
    b = churn.churn_split(df.repartition(7)).where("split = 'test'").select("transaction_id").collect()
    assert sorted(a) == sorted(b)
    share = len(a) / 5000
    assert 0.17 < share < 0.23
    digest = {i: hashlib.md5(f"42:{i}".encode()).hexdigest() for i in range(1, 5001)}
    assert {r.transaction_id for r in a} == {i for i, d in digest.items() if int(d[:8], 16) % 100 < 20}


def _newton(x, y, c):
    """Minimise 0.5*|w|^2 + c*sum(log-loss) with an unpenalised intercept."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = pen @ w + c * xb.T @ (p - y)
        hess = pen + c * (xb.T * (p * (1 - p))) @ xb
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_model_matches_the_regularised_objective(spark):
    rng = np.random.default_rng(7)
    n = 600
    f1 = rng.uniform(0, 5, n)
    f2 = rng.uniform(0, 3, n)
    logit = -1.0 + 0.8 * f1 - 0.6 * f2
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, int(y[i]), float(f1[i]), float(f2[i]), "train") for i in range(n)]
    df = spark.createDataFrame(rows, "transaction_id long, churn int, a double, b double, split string")
    model = churn.train_churn_model(df, features=("a", "b"))
    lr = model.stages[-1]
    expected = _newton(np.column_stack([f1, f2]), y, 1.0)
    got = np.concatenate([[lr.intercept], lr.coefficients.toArray()])
    assert np.allclose(got, expected, rtol=1e-4, atol=1e-5)


def test_model_roundtrip_predicts_the_same(spark, tmp_path):
    lab = churn.churn_split(labelled(spark))
    lab = lab.withColumn("split", F.lit("train")).unionByName(lab.withColumn("split", F.lit("test")))
    model = churn.train_churn_model(lab)
    before = sorted(churn.churn_predict(model, lab).collect())
    path = str(tmp_path / "model")
    churn.save_model(model, path)
    churn.save_model(model, path)
    after = sorted(churn.churn_predict(churn.load_model(path), lab).collect())
    assert [(r.transaction_id, r.prediction) for r in before] == [(r.transaction_id, r.prediction) for r in after]
    assert np.allclose([r.probability for r in before], [r.probability for r in after], rtol=1e-12)
    acc = churn.churn_accuracy(churn.churn_predict(model, lab)).first()
    assert acc.test_rows == 7 and 0.0 <= acc.accuracy <= 1.0


def test_model_predicts_in_a_session_that_has_observed_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    lab = labelled(spark)
    model = churn.train_churn_model(lab.withColumn("split", F.lit("train")))
    scored = churn.churn_predict(model, lab.withColumn("split", F.lit("test"))).collect()
    assert len(scored) == lab.count()


def test_multi_threshold_is_monotone(spark):
    feats = labelled(spark).drop("churn")
    multi = churn.churn_multi_threshold(feats, (30, 60, 90))
    assert multi.count() == 3 * feats.count()
    by = {(r.transaction_id, r.threshold_days): r.churn for r in multi.collect()}
    for (tid, t), c in by.items():
        if t == 90 and c == 1:
            assert by[(tid, 60)] == 1 and by[(tid, 30)] == 1
