"""Jobs whose results SQL cannot state: checked against the operators they compose."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import churn
from ledgerlake.plans import catalog, jobs
from ledgerlake.session import fresh_dir
from ledgerlake.sources.extracts import spread_splits


def test_reports_job_writes_the_five_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    staging_dir, transformed = fresh_dir(spark, "t-staging"), fresh_dir(spark, "t-transformed")
    jobs.landing_to_staging(spark, folder, staging_dir)
    summary = {r.report: r.rows for r in jobs.reports_job(spark, staging_dir, transformed).collect()}
    assert set(summary) == set(jobs.REPORT_LABELS)
    monthly = spark.read.parquet(f"{transformed}/monthly_transactions")
    assert monthly.columns == ["Month", "Total Amount", "Average Amount", "Transaction Count"]
    expected = catalog.monthly_metrics(spark, folder)
    first = sorted(monthly.collect())
    assert first == sorted(expected.collect())
    assert summary["aggregated_transactions_data"] == catalog.totals_by_customer_and_type(spark, folder).count()
    # Running the job again replaces the reports with identical ones.
    jobs.reports_job(spark, staging_dir, transformed)
    assert sorted(spark.read.parquet(f"{transformed}/monthly_transactions").collect()) == first


def test_staging_counts_lines_without_keeping_them(spark, tmp_path, monkeypatch):
    # Made-up lines: a good one, its repeat, one with two bad values and one without an id.
    rows = [("1", "7", "credit", "5.00", "01/02/2020")] * 2 + [("2", "x", "credit", "y", "01/02/2020"), (None, "7", "credit", "1", "NA")]
    raw = spark.createDataFrame(rows, "account_id string, customer_id string, account_type string, balance string, created_date string")
    monkeypatch.setattr(type(raw), "persist", lambda *_: pytest.fail("typed lines are kept"))
    for lines, counts in ((raw, (4, 2, 1, 3)), (raw.where("account_type = 'none'"), (0, 0, 0, 0))):
        result = jobs.stage_extract(spread_splits(lines), schemas.ACCOUNTS, str(tmp_path))
        bad = spark.read.parquet(str(tmp_path / "quarantine_accounts"))
        assert (result.input_lines, result.quarantined_lines, result.staged.count(), bad.count()) == counts


def test_stage_parquet_round_trips_the_extracts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    written = {r.table_name: (r.path, r.rows) for r in catalog.stage_parquet(spark, folder).collect()}
    assert set(written) == {"customers", "accounts", "transactions"}, "the missing extract is skipped"
    for name, extract in catalog.INGEST_REQUEST.items():
        if name in written:
            path, rows = written[name]
            assert path.endswith(f"/{name}_cleaned.parquet")
            original = spark.read.parquet(os.path.join(folder, f"{extract}.parquet"))
            assert rows == original.count()
            assert spark.read.parquet(path).drop("extracted_at").exceptAll(original.drop("extracted_at")).count() == 0


def test_scored_accounts_follow_the_model(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    inputs = catalog._ChurnInputs(spark, folder)
    split = inputs.pinned_split()
    model = churn.train_churn_model(split)
    scored = churn.churn_score_accounts(model, inputs.facts, inputs.mean)
    active = churn.churned_accounts(inputs.facts).where(F.col("last_transaction_days_ago").isNotNull())
    assert scored.count() == active.count() == scored.select("account_id").distinct().count()
    lr = model.stages[-1]
    w = lr.coefficients.toArray()
    for r in scored.limit(50).collect():
        z = lr.intercept + w[0] * r.last_transaction_days_ago + w[1] * r.join_days_ago
        p = 1 / (1 + math.exp(-z)) if z > -700 else 0.0
        assert abs(p - r.probability) <= 1e-9 + 1e-9 * abs(p)
        assert r.prediction == int(r.probability > 0.5)


def test_single_precision_copies_keep_rows_and_other_columns(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    table = spark.createDataFrame([(1, 0.1, 1e300, nan, 0.25), (1, 0.1, 1.0, inf, None), (None, -7.5, 2.0, -inf, 1e6)],
                                  "id long, near double, huge double, odd double, far double").withColumn("far", F.col("far") + 0.3)
    report = {r.column_name: (r.max_error, r.narrow_type) for r in jobs.narrow_floats({"t": table}, str(tmp_path)).collect()}
    assert report["huge"] == (inf, "double") and report["odd"] == (0.0, "float")
    assert report["near"][1] == "float" and 0 < report["near"][0] < 1e-8 and report["far"][1] == "double"
    copy = spark.read.parquet(str(tmp_path / "t"))
    assert copy.dtypes == [("id", "bigint"), ("near", "float"), ("huge", "double"), ("odd", "float"), ("far", "double")]
    assert copy.select("id", "huge", "far").exceptAll(table.select("id", "huge", "far")).count() == 0 and copy.count() == 3
