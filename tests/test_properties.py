"""Properties that tie the reports together, checked on a real landing folder."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import churn, reports, staging
from ledgerlake.sources.extracts import extract_path, read_extract


@pytest.fixture(scope="module")
def tx(spark, data_root):
    raw = read_extract(spark, extract_path(os.path.join(data_root, "sf0.001"), schemas.TRANSACTIONS))
    return staging.stage_transactions(raw).cache()


def test_monthly_totals_add_up(tx):
    monthly = reports.monthly_metrics(tx).agg(F.sum("total_amount"), F.sum("transaction_count")).first()
    direct = tx.where(F.col("date").isNotNull()).agg(F.sum("amount"), F.count("amount")).first()
    assert monthly[0] == direct[0] and monthly[1] == direct[1]
    by_type = reports.monthly_metrics_by_type(tx).agg(F.sum("total_amount")).first()[0]
    typed = tx.where(F.col("date").isNotNull() & F.col("transaction_type").isNotNull()).agg(F.sum("amount")).first()[0]
    assert by_type == typed


def test_last_running_balance_is_the_final_balance(tx):
    rows = reports.running_balances_by_row(tx).where(F.col("cumulative_balance").isNotNull())
    last = rows.withColumn("_rn", F.row_number().over(
        Window.partitionBy("account_id").orderBy(F.desc("transaction_id")))).where("_rn = 1")
    got = {r.account_id: r.cumulative_balance for r in last.collect()}
    final = {r.account_id: r.cumulative_balance for r in reports.final_balances(tx).collect()}
    assert {k: v for k, v in final.items() if k in got} == got
    assert all(v == 0 for k, v in final.items() if k not in got), "accounts with only null amounts total 0"


def test_running_sum_independent_of_segments(tx):
    a = sorted(reports.running_balances_by_row(tx).collect())
    from ledgerlake.operators.running import running_sum
    rows = tx.where(F.col("account_id").isNotNull()).select("transaction_id", "account_id", "date", "amount")
    b = sorted(running_sum(rows, "account_id", ["transaction_id"], "amount", "cumulative_balance",
                           segments=3).collect())
    assert a == b


def test_split_is_disjoint_and_complete(tx):
    labelled = tx.select("transaction_id").withColumn("churn", F.lit(0))
    split = churn.churn_split(labelled)
    counts = {r.split: r.n for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(counts) == {"train", "test"}
    assert sum(counts.values()) == labelled.count() == split.select("transaction_id").distinct().count()
