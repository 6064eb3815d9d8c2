"""Churn forecasts: nothing that happens after a cutoff may change what is predicted from before it."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import churn, forecast
from ledgerlake.plans import jobs

AS_OF = dt.date(2024, 7, 1)
TEST = dt.date(2023, 5, 28)


def tables(spark, last_days, later=()):
    """Staged tables with one account for each of ``last_days`` (days before 2022-01-01) and ``later`` transactions."""
    start = dt.date(2022, 1, 1)
    tx = [(i, start - dt.timedelta(days)) for i, days in enumerate(last_days)] + list(later)
    return (spark.createDataFrame(tx, "account_id long, date date"),
            spark.createDataFrame([(i, i % 7) for i in range(len(last_days))], "account_id long, customer_id long"),
            spark.createDataFrame([(c, dt.date(2019, 1 + c, 1) if c < 5 else None) for c in range(6)], "customer_id long, join_date date"))


def test_features_stop_at_the_cutoff(spark):
    cutoff = dt.date(2022, 1, 1)
    later = [(0, cutoff), (1, dt.date(2023, 1, 1)), (9, cutoff), (None, dt.date(2021, 1, 1)), (2, None)]
    tx, acc, cus = tables(spark, [1, 10, 400, 5, 6, 7], later)
    rows = {r.account_id: r for r in forecast.churn_features_leak_free(tx, acc, cus, cutoff).collect()}
    assert {i: (r.last_transaction_days_ago, r.churn) for i, r in rows.items()} == {0: (1, 0), 1: (10, 0), 2: (400, 1), 3: (5, 1), 4: (6, 1), 5: (7, 1)}
    known = [(cutoff - dt.date(2019, 1 + c, 1)).days for c in range(5)]
    assert rows[3].join_days_ago == known[3] and rows[5].join_days_ago == pytest.approx(sum(known) / 5)


def test_owner_who_joins_after_the_cutoff_counts_as_unknown(spark):
    cutoff = dt.date(2022, 1, 1)
    tx, acc, _ = tables(spark, [3, 4])
    cus = spark.createDataFrame([(0, cutoff), (1, dt.date(2023, 1, 1))], "customer_id long, join_date date")
    assert {r.join_days_ago for r in forecast.churn_features_leak_free(tx, acc, cus, cutoff).collect()} == {None}


def random_history(seed, n=300):
    """Accounts that were last used before the training cutoff; a made-up third comes back, the recent ones more often."""
    rng = random.Random(seed)
    days = [rng.randrange(0, 700) for _ in range(n)]
    back = [(i, dt.date(2022, 4, 23) + dt.timedelta(rng.randrange(400))) for i, d in enumerate(days) if rng.random() < (0.8 if d < 200 else 0.2)]
    return days, back


def test_later_transactions_change_neither_model_nor_test_probabilities(spark, tmp_path):
    days, back = random_history(1)
    runs = []
    for name, after in {"a": [], "b": [(i, TEST + dt.timedelta(i)) for i in range(0, 300, 2)]}.items():
        runs.append(jobs.forecast_job(spark, *tables(spark, days, back + after), str(tmp_path / name), str(tmp_path / f"{name}-model"), AS_OF))
    first, second = (r.model.stages[-1] for r in runs)
    assert first.intercept == pytest.approx(second.intercept, rel=1e-9) and list(first.coefficients) == pytest.approx(list(second.coefficients), rel=1e-9)
    rows = [{(r.cutoff, r.account_id): r for r in run.forecast.collect()} for run in runs]
    tested = [k for k in rows[0] if k[0] == TEST]
    assert tested and all(rows[0][k].probability == pytest.approx(rows[1][k].probability, rel=1e-9) for k in tested)
    assert any(rows[0][k].churn != rows[1][k].churn for k in tested)
    assert {r.churn for k, r in rows[0].items() if k[0] == AS_OF} == {None}
    assert runs[1].test_rows == len(tested) and runs[1].accuracy == pytest.approx(sum(rows[1][k].churn == rows[1][k].prediction for k in tested) / len(tested))
    loaded = churn.load_model(str(tmp_path / "a-model"))
    assert loaded.stages[-1].intercept == first.intercept


def test_one_class_in_the_training_period(spark, tmp_path):
    with pytest.raises(churn.ChurnDataError):
        jobs.forecast_job(spark, *tables(spark, [5, 9, 30]), str(tmp_path / "out"), str(tmp_path / "model"), AS_OF)
    assert not (tmp_path / "out").exists() and not (tmp_path / "model").exists()
