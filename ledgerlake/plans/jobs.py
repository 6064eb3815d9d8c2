"""End-to-end jobs over a landing folder, a staging folder and a transformed folder.

Folders are caller-supplied paths.  Every table is written under its own name and replaces an
earlier copy, so running a job twice gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import churn, forecast, quality, reports, staging
from ledgerlake.sources.extracts import extract_path, read_extract
from ledgerlake.sources.sinks import read_report, write_report, write_table

#: Transformed report names and the display labels of their columns.
REPORT_LABELS = {
    "aggregated_transactions_data": {},
    "high_risk_transactions": {},
    "cumulative_balances": {},
    "monthly_transactions": {"month": "Month", "total_amount": "Total Amount",
                             "average_amount": "Average Amount",
                             "transaction_count": "Transaction Count"},
    "average_transaction_per_customer": {"customer_id": "Customer ID",
                                         "average_transaction_amount": "Average Transaction Amount"},
}
CHURN_RESULTS = "customer_churn_results"
CHURN_ACCURACY = "customer_churn_accuracy"
CHURN_FORECAST = "account_churn_forecast"
QUARANTINE = "quarantine"


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


@dataclass
class StagedExtract:
    """What staging one extract wrote, with its line counts."""

    staged: DataFrame
    input_lines: int
    quarantined_lines: int


def stage_extract(raw: DataFrame, layout: schemas.ExtractLayout, staging_dir: str) -> StagedExtract:
    """Write one staged table and its quarantined values.

    Lines are counted while the quarantine is written.  The extract is parsed for each of the two tables:
    that takes less time than keeping all typed lines between them, and no memory or disk.
    """
    cleaned, seen = staging.clean_lines(raw, layout), Observation()
    staged_path = write_table(staging.stage_from_lines(cleaned, layout), _join(staging_dir, layout.staged))
    counted = cleaned.observe(seen, F.count(F.lit(1)).alias("input_lines"),
                              F.count(F.when(~F.col(staging.VALID), 1)).alias("quarantined_lines"))
    write_table(staging.quarantine_from_lines(counted, layout), _join(staging_dir, f"{QUARANTINE}_{layout.staged}"))
    return StagedExtract(raw.sparkSession.read.parquet(staged_path), **seen.get)


def stage_one(raw: DataFrame, layout: schemas.ExtractLayout, staging_dir: str) -> DataFrame:
    """Write one staged table and its quarantined values; return the staged table as written."""
    return stage_extract(raw, layout, staging_dir).staged


def stage_once(raws: dict[str, DataFrame], staging_dir: str) -> dict[str, DataFrame]:
    """Write each extract's staged table and read it back, so that jobs with several readers parse the text once."""
    for name, raw in raws.items():
        write_table(staging.stage(raw, schemas.LAYOUTS[name]), _join(staging_dir, name))
    return {name: df.sparkSession.read.parquet(_join(staging_dir, name)) for name, df in raws.items()}


def read_staged(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(_join(staging_dir, name)) for name in schemas.LAYOUTS}


def read_quarantine(spark: SparkSession, staging_dir: str) -> DataFrame:
    parts = [spark.read.parquet(_join(staging_dir, f"{QUARANTINE}_{name}")) for name in schemas.LAYOUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_to_staging(spark: SparkSession, landing_dir: str, staging_dir: str,
                       fmt: str = "parquet") -> DataFrame:
    """Stage the three landing extracts and reconcile line counts.

    Writes ``<staging>/customers``, ``accounts``, ``transactions`` and a quarantine table per
    extract.  Returns one row per table: input_lines, quarantined_lines (lines with at least one
    bad value), staged_rows, dropped_lines (repeats and older versions merged away) and
    staged_columns.
    """
    suffix = ".csv" if fmt == "csv" else ".parquet"
    rows = []
    for name, layout in schemas.LAYOUTS.items():
        raw = read_extract(spark, extract_path(landing_dir, layout, suffix), fmt, malformed=True)
        result = stage_extract(raw, layout, staging_dir)
        staged_rows = result.staged.count()
        rows.append((name, result.input_lines, result.quarantined_lines, staged_rows,
                     result.input_lines - result.quarantined_lines - staged_rows,
                     len(result.staged.columns)))
    return spark.createDataFrame(
        rows, "table_name string, input_lines bigint, quarantined_lines bigint, staged_rows bigint, "
              "dropped_lines bigint, staged_columns int")


def write_named_report(df: DataFrame, transformed_dir: str, name: str) -> DataFrame:
    """Write a transformed report under ``name`` with its display labels; return it as written."""
    labels = REPORT_LABELS.get(name, {})
    if name == "monthly_transactions":
        df = df.orderBy("month")  # one row a month; other reports grow with the data and stay unsorted
    path = write_report(df, _join(transformed_dir, name), labels)
    return read_report(df.sparkSession, path, labels)


def reports_job(spark: SparkSession, staging_dir: str, transformed_dir: str,
                threshold=reports.DEFAULT_HIGH_RISK) -> DataFrame:
    """Write the five transformed reports from staged tables; return (report, rows) per report."""
    staged = read_staged(spark, staging_dir)
    tx, acc, cus = staged["transactions"], staged["accounts"], staged["customers"]
    built = {
        "aggregated_transactions_data": reports.totals_by_customer_and_type(tx, acc, cus),
        "high_risk_transactions": reports.high_risk_totals(tx, threshold),
        "cumulative_balances": reports.running_balances(tx),
        "monthly_transactions": reports.monthly_metrics(tx),
        "average_transaction_per_customer": reports.avg_per_customer_by_owner(tx, acc, cus),
    }
    rows = []
    for name, df in built.items():
        written = write_named_report(df, transformed_dir, name)
        rows.append((name, _join(transformed_dir, name), written.count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


@dataclass
class ChurnRun:
    """Result of :func:`churn_job`."""

    labelled: DataFrame
    model: PipelineModel
    accuracy: float
    test_rows: int
    model_path: str
    results_path: str


def churn_job(spark: SparkSession, tx: DataFrame, accounts: DataFrame, customers: DataFrame,
              transformed_dir: str, model_path: str, as_of=None,
              threshold: int = churn.DEFAULT_THRESHOLD) -> ChurnRun:
    """Features, labels, class guard, split, fit, evaluation, model save and labelled-rows sink.

    The labelled table is written first (Snappy Parquet) and every later step reads the written
    copy, so the joins behind it run once and a lost executor does not redo them.
    """
    facts = churn.account_facts(tx, accounts, customers, as_of)
    mean = churn.mean_join_days(facts)
    labelled = churn.churn_labels(churn.churn_features(tx, accounts, customers, as_of, facts, mean),
                                  threshold)
    churn.require_both_classes(churn.class_counts(labelled))  # before an earlier result is replaced
    results_path = write_table(labelled, _join(transformed_dir, CHURN_RESULTS), compression="snappy")
    labelled = spark.read.parquet(results_path)
    split = churn.churn_split(labelled)
    model = churn.train_churn_model(split)
    scores = churn.churn_predict(model, split)
    accuracy_path = write_table(churn.churn_accuracy(scores), _join(transformed_dir, CHURN_ACCURACY))
    acc = spark.read.parquet(accuracy_path).first()
    churn.save_model(model, model_path)
    return ChurnRun(labelled, model, acc["accuracy"], acc["test_rows"], model_path, results_path)


@dataclass
class ForecastRun:
    """Result of :func:`forecast_job`: a row per account and cutoff, and how well the model did at the test cutoff."""

    forecast: DataFrame
    model: PipelineModel
    accuracy: float
    test_rows: int


def forecast_job(spark: SparkSession, tx: DataFrame, accounts: DataFrame, customers: DataFrame, transformed_dir: str,
                 model_path: str, as_of: dt.date, threshold: int = churn.DEFAULT_THRESHOLD) -> ForecastRun:
    """Learn churn from one period, test it on the next and forecast the one that begins with ``as_of``.

    Saves the model, and writes the forecast and the test accuracy under ``transformed_dir``.  Raises
    :class:`churn.ChurnDataError` if the training period holds one class only; nothing is written then.
    """
    cutoffs = forecast.Cutoffs.before(as_of, threshold)
    model = forecast.fit_forecast(forecast.training_rows(tx, accounts, customers, cutoffs))
    churn.save_model(model, model_path)
    path = write_table(forecast.forecast_churn(model, tx, accounts, customers, cutoffs), _join(transformed_dir, CHURN_FORECAST))
    rows = spark.read.parquet(path)
    accuracy_path = write_table(churn.churn_accuracy(rows.where(F.col("churn").isNotNull())), _join(transformed_dir, f"{CHURN_FORECAST}_accuracy"))
    accuracy = spark.read.parquet(accuracy_path).first()
    return ForecastRun(rows, model, accuracy["accuracy"], accuracy["test_rows"])


def narrow_floats(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Error of single precision per double column; copies with the columns that keep their values are written to ``out_dir``."""
    report = quality.float_error_report(tables)
    choices = report.collect()  # one row per double column
    for name, df in tables.items():
        types = {r["column_name"]: "float" for r in choices if r["table_name"] == name and r["narrow_type"] == "float"}
        write_table(quality.apply_narrow_types(df, types), _join(out_dir, name))
    return report.sparkSession.createDataFrame(choices, report.schema)


def narrow_staged_tables(spark: SparkSession, staged: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Choose narrow number types per staged table and write narrowed copies under ``out_dir``."""
    report = quality.narrow_type_report(staged)
    choices = report.collect()  # one row per integer or double column
    for name, df in staged.items():
        types = {r["column_name"]: r["narrow_type"] for r in choices if r["table_name"] == name}
        write_table(quality.apply_narrow_types(df, types), _join(out_dir, name))
    return spark.createDataFrame(choices, report.schema)
