"""Forecasting churn: features from before a cutoff, the label from what happened after it.

The churn label of :mod:`ledgerlake.operators.churn` is a threshold on one of its own features, which describes the
present but forecasts nothing.  Here an account's features stop at the cutoff, and it has churned if it was never used
again.  Training, test and forecast use cutoffs one silence apart, so no period is both learnt from and predicted.

All transactions are reduced to one row an account before any join, so a busy account costs one row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import churn


def churn_features_leak_free(tx: DataFrame, accounts: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per account used before ``cutoff``.

    ``churn`` is 1 if the account has no transaction on or after the cutoff; transactions from then on change
    nothing else.  ``join_days_ago`` counts from the owner's join date to the cutoff; where that date is missing or
    not before the cutoff, it is the mean over the other rows, or null if there are none.
    """
    day = F.lit(cutoff)
    used = (tx.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.max(F.when(F.col("date") < day, F.col("date"))).alias("_last"), F.max("date").alias("_latest"))
            .where(F.col("_last").isNotNull()))
    joined = (used.join(accounts.select("account_id", "customer_id"), "account_id", "left")
              .join(customers.select("customer_id", F.datediff(day, "join_date").alias("_days")), "customer_id", "left")
              .withColumn("_days", F.when(F.col("_days") > 0, F.col("_days"))))
    mean = joined.agg((F.sum("_days").cast("double") / F.count("_days")).alias("mean")).scalar()
    return joined.select("account_id", "customer_id", F.datediff(day, "_last").alias("last_transaction_days_ago"),
                         F.coalesce(F.col("_days").cast("double"), mean).alias("join_days_ago"),
                         (F.col("_latest") < day).cast("int").alias("churn"))


@dataclass(frozen=True)
class Cutoffs:
    """First days after the periods that features are taken from, for training, test and forecast."""

    train: dt.date
    test: dt.date
    forecast: dt.date

    @classmethod
    def before(cls, as_of: dt.date, days: int = churn.DEFAULT_THRESHOLD) -> Cutoffs:
        """Forecast from ``as_of`` on; test and training ``days`` and twice ``days`` earlier."""
        return cls(as_of - dt.timedelta(2 * days), as_of - dt.timedelta(days), as_of)


def training_rows(tx: DataFrame, accounts: DataFrame, customers: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Features at the training cutoff; their labels know nothing of the time after the test cutoff."""
    return churn_features_leak_free(tx.where(F.col("date") < F.lit(cutoffs.test)), accounts, customers, cutoffs.train)


def fit_forecast(rows: DataFrame) -> PipelineModel:
    """Logistic regression on all ``rows``; raises :class:`churn.ChurnDataError` if they hold one class only."""
    return churn.train_churn_model(rows.withColumn("split", F.lit("train")))


def forecast_churn(model: PipelineModel, tx: DataFrame, accounts: DataFrame, customers: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Probability of churn per account at the test and the forecast cutoff; at the latter, ``churn`` isn't known yet."""
    parts = []
    for cutoff in (cutoffs.test, cutoffs.forecast):
        rows = churn_features_leak_free(tx, accounts, customers, cutoff).withColumn("cutoff", F.lit(cutoff))
        parts.append(rows if cutoff == cutoffs.test else rows.withColumn("churn", F.lit(None).cast("int")))
    rows = parts[0].unionByName(parts[1])
    return churn.predict(model, rows, keep=("cutoff", "account_id", *churn.DEFAULT_FEATURES, "churn"))
