"""Named queries over a landing folder.

Each function takes ``(spark, data_dir)``: ``data_dir`` holds the three landing extracts
``customer_extract``, ``account_extract`` and ``transaction_extract`` (Parquet text tables, or CSV
with ``fmt="csv"`` where offered).  Queries stage the extracts they need with the rules of
:mod:`ledgerlake.operators.staging` and return a DataFrame.  Queries whose job writes output
(staged tables, transformed reports, models) write under :func:`ledgerlake.session.output_root`,
in a fresh folder per call, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import behaviour, churn, estimates, forecast, monthly, quality, reports, staging
from ledgerlake.plans import jobs
from ledgerlake.session import fresh_dir
from ledgerlake.sources.extracts import (
    extract_path, header_report, open_extract, read_extract, read_extract_if_present,
)

#: As-of date and thresholds of the standard churn run.
AS_OF = "2024-07-01"
CHURN_THRESHOLD = 400
HIGH_RISK_THRESHOLD = 10000


def _raw(spark: SparkSession, data_dir: str, layout: schemas.ExtractLayout, spread: bool = True) -> DataFrame:
    return read_extract(spark, extract_path(data_dir, layout), spread=spread)


def _raws(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _raw(spark, data_dir, layout) for name, layout in schemas.LAYOUTS.items()}


def _tx(spark, data_dir) -> DataFrame:
    return staging.stage_transactions(_raw(spark, data_dir, schemas.TRANSACTIONS))


def _accounts(spark, data_dir) -> DataFrame:
    return staging.stage_accounts(_raw(spark, data_dir, schemas.ACCOUNTS))


def _customers(spark, data_dir) -> DataFrame:
    return staging.stage_customers(_raw(spark, data_dir, schemas.CUSTOMERS))


def _all_staged(spark, data_dir):
    return _tx(spark, data_dir), _accounts(spark, data_dir), _customers(spark, data_dir)


def _stored_staging(spark, data_dir) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged transactions, accounts and customers, written once for queries that read them several times."""
    staged = jobs.stage_once(_raws(spark, data_dir), fresh_dir(spark, "staging"))
    return staged["transactions"], staged["accounts"], staged["customers"]


def _tx_lines(spark, data_dir) -> DataFrame:
    return staging.typed_lines(_raw(spark, data_dir, schemas.TRANSACTIONS), schemas.TRANSACTIONS)


# --- ingest and staging -------------------------------------------------------------------------

def _stage_and_write(spark, data_dir, layout) -> DataFrame:
    return jobs.stage_one(_raw(spark, data_dir, layout), layout, fresh_dir(spark, "staging"))


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers (written with their quarantine), one row per customer_id."""
    return _stage_and_write(spark, data_dir, schemas.CUSTOMERS)


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged accounts (written with their quarantine), one row per account_id."""
    return _stage_and_write(spark, data_dir, schemas.ACCOUNTS)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions (written with their quarantine): latest valid line per transaction_id."""
    return _stage_and_write(spark, data_dir, schemas.TRANSACTIONS)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad landing value of the three extracts, written beside the staged tables."""
    staging_dir = fresh_dir(spark, "staging")
    for name, raw in _raws(spark, data_dir).items():
        jobs.stage_one(raw, schemas.LAYOUTS[name], staging_dir)
    return jobs.read_quarantine(spark, staging_dir)


def landing_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job: staged tables and quarantine written; reconciliation per extract."""
    return jobs.landing_to_staging(spark, data_dir, fresh_dir(spark, "staging"))


def clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction line trimmed and typed, with ``valid`` marking lines without bad values."""
    return _tx_lines(spark, data_dir)


def clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and trimmed column names of each landing extract."""
    raws = {layout.extract: open_extract(spark, extract_path(data_dir, layout))
            for layout in schemas.LAYOUTS.values()}
    return header_report(spark, raws)


#: Requested names of the standard ingest and the extracts they map to (one does not exist).
INGEST_REQUEST = {
    "customers": "customer_extract",
    "accounts": "account_extract",
    "transactions": "transaction_extract",
    "refunds": "refund_extract",
}


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a named set of extracts; report each as loaded (lines, columns) or missing."""
    loaded = {name: read_extract_if_present(spark, extract_path(data_dir, extract), spread=False)
              for name, extract in INGEST_REQUEST.items()}
    return quality.ingest_report(spark, loaded)


def stage_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the named extracts (trimmed headers, raw text) as ``<name>_cleaned.parquet``.

    Missing extracts are skipped without shifting names; returns (table_name, path, rows) of what
    was written, counted from the written files.
    """
    from ledgerlake.sources.sinks import write_named_tables
    loaded = {name: read_extract_if_present(spark, extract_path(data_dir, extract))
              for name, extract in INGEST_REQUEST.items()}
    paths = write_named_tables({k: v for k, v in loaded.items() if v is not None},
                               fresh_dir(spark, "staging-raw"))
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
             for name, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """All transaction extract files in one job: per source_file lines, bad lines and kept rows."""
    raw = _raw(spark, data_dir, schemas.TRANSACTIONS)
    staged = jobs.stage_one(raw, schemas.TRANSACTIONS, fresh_dir(spark, "staging"))
    lines = staging.typed_lines(raw, schemas.TRANSACTIONS)
    per_file = lines.groupBy("source_file").agg(
        F.min("extracted_at").alias("extracted_at"), F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("bad_lines"))
    kept = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("kept_rows"))
    return (per_file.join(kept, "source_file", "left")
            .select("source_file", "extracted_at", "lines", "bad_lines",
                    F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows")))


def shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each extract against its staged table."""
    raws = _raws(spark, data_dir)
    staged = {name: staging.stage(raw, schemas.LAYOUTS[name]) for name, raw in raws.items()}
    return quality.shape_check(raws, staged)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type (long, double, string) of every text column of the extracts."""
    raws = {layout.extract: read_extract(spark, extract_path(data_dir, layout))
            for layout in schemas.LAYOUTS.values()}
    return quality.infer_column_types(raws)


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest integer types of the staged tables; narrowed copies written to a new folder."""
    tx, acc, cus = _stored_staging(spark, data_dir)
    staged = {"customers": cus, "accounts": acc, "transactions": tx}
    return jobs.narrow_staged_tables(spark, staged, fresh_dir(spark, "narrowed"))


def narrow_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of single precision in the double columns of the sales tables and in staged money; narrowed copies are written."""
    tx, acc, _ = _stored_staging(spark, data_dir)
    tables = {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("lineitem", "orders", "part", "customer")}
    tables |= {"accounts": acc.withColumn("balance", F.col("balance").cast("double")),
               "transactions": tx.withColumn("amount", F.col("amount").cast("double"))}
    return jobs.narrow_floats(tables, fresh_dir(spark, "narrowed"))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, padded, NA, malformed and distinct counts per landing column."""
    profile = quality.column_quality_profile({
        name: _raw(spark, data_dir, layout) for name, layout in schemas.LAYOUTS.items()})
    names = {layout.staged: layout.extract for layout in schemas.LAYOUTS.values()}
    mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return profile.withColumn("table_name", mapping[F.col("table_name")])


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings per trimmed account_type and transaction_type value."""
    return quality.category_spellings({
        "account_extract": (_raw(spark, data_dir, schemas.ACCOUNTS, spread=False), "account_type"),
        "transaction_extract": (_raw(spark, data_dir, schemas.TRANSACTIONS, spread=False), "transaction_type"),
    })


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, telling re-sends from corrections."""
    return quality.duplicate_transaction_report(_tx_lines(spark, data_dir))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions first delivered more than 30 days after their value date."""
    return quality.late_transactions(_tx_lines(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions whose account is not staged."""
    return quality.orphan_transactions(_tx(spark, data_dir), _accounts(spark, data_dir))


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged accounts whose owner is not staged."""
    return quality.orphan_accounts(_accounts(spark, data_dir), _customers(spark, data_dir))


def transactions_before_account_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions dated before their account was opened (a finding, not a rejection)."""
    return quality.transactions_before_account_open(_tx(spark, data_dir), _accounts(spark, data_dir))


# --- reports ------------------------------------------------------------------------------------

def _written(df: DataFrame, name: str) -> DataFrame:
    return jobs.write_named_report(df, fresh_dir(df.sparkSession, "transformed"), name)


def totals_by_customer_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount per customer, account type and transaction type; written as aggregated_transactions_data."""
    tx, acc, cus = _all_staged(spark, data_dir)
    return _written(reports.totals_by_customer_and_type(tx, acc, cus), "aggregated_transactions_data")


def totals_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-book amount and count per account type and transaction type."""
    return reports.totals_by_account_type(_tx(spark, data_dir), _accounts(spark, data_dir))


def high_risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with an amount strictly above 10000."""
    return reports.high_risk_rows(_tx(spark, data_dir), HIGH_RISK_THRESHOLD)


def high_risk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, total of its high-risk amounts; written as high_risk_transactions."""
    return _written(reports.high_risk_totals(_tx(spark, data_dir), HIGH_RISK_THRESHOLD),
                    "high_risk_transactions")


def high_risk_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owning customer, count and total of high-risk transactions."""
    tx, acc, cus = _all_staged(spark, data_dir)
    return reports.high_risk_by_customer(tx, acc, cus, HIGH_RISK_THRESHOLD)


def high_risk_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, count, total and accounts of high-risk transactions."""
    return reports.high_risk_monthly(_tx(spark, data_dir), HIGH_RISK_THRESHOLD)


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct running balances per account in transaction_id order; written as cumulative_balances."""
    return _written(reports.running_balances(_tx(spark, data_dir)), "cumulative_balances")


def running_balances_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological running balance of every dated transaction."""
    return reports.running_balances_by_date(_tx(spark, data_dir))


def final_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the total of all its amounts."""
    return reports.final_balances(_tx(spark, data_dir))


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total, mean and count; written as monthly_transactions with display labels."""
    return _written(reports.monthly_metrics(_tx(spark, data_dir)), "monthly_transactions")


def monthly_metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly metrics per transaction type."""
    return reports.monthly_metrics_by_type(_tx(spark, data_dir))


def monthly_totals_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals, counts and accounts per account type."""
    return reports.monthly_totals_by_account_type(_tx(spark, data_dir), _accounts(spark, data_dir))


def monthly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active accounts and transactions per month."""
    return reports.monthly_active_accounts(_tx(spark, data_dir))


def account_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date, count and total per account."""
    return reports.account_activity_span(_tx(spark, data_dir))


def avg_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per customer by the original direct id matching; written as a report."""
    return _written(reports.avg_per_customer(_tx(spark, data_dir), _customers(spark, data_dir)),
                    "average_transaction_per_customer")


def avg_per_customer_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per customer through account ownership; written as a report."""
    tx, acc, cus = _all_staged(spark, data_dir)
    return _written(reports.avg_per_customer_by_owner(tx, acc, cus), "average_transaction_per_customer")


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: accounts, transactions, total, mean and last activity."""
    tx, acc, cus = _all_staged(spark, data_dir)
    return reports.customer_summary(tx, acc, cus)


def net_balance_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balance plus credits minus debits, per staged account."""
    return reports.net_balance_by_account(_tx(spark, data_dir), _accounts(spark, data_dir))


def monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly credits, debits and net flow."""
    return reports.monthly_net_flow(_tx(spark, data_dir))


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and corrected deliveries changed each month's total after it was first known."""
    return monthly.monthly_restatements(_tx_lines(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per join month, the share of customers active in each later month."""
    tx, acc, cus = _all_staged(spark, data_dir)
    return monthly.customer_retention(tx, acc, cus, dt.date.fromisoformat(AS_OF))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of every account, its balance carried from month to month."""
    return monthly.account_statements(_tx(spark, data_dir), _accounts(spark, data_dir))


def silence_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long accounts stay silent before they are used again, to choose a churn threshold from."""
    return behaviour.silence_survival(_tx(spark, data_dir), dt.date.fromisoformat(AS_OF))


def overdraft_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which an account was overdrawn."""
    return behaviour.overdraft_periods(_tx(spark, data_dir), _accounts(spark, data_dir))


def split_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who move more than 10000 within a week in transactions of at most that much."""
    tx, acc, cus = _all_staged(spark, data_dir)
    return behaviour.split_high_risk(tx, acc, cus, HIGH_RISK_THRESHOLD)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active customer scored on how recently, how often and for how much they transact."""
    return behaviour.customer_segments(*_stored_staging(spark, data_dir), dt.date.fromisoformat(AS_OF))


def reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the extracts, then write the five transformed reports; one row per report."""
    staging_dir = fresh_dir(spark, "staging")
    jobs.landing_to_staging(spark, data_dir, staging_dir)
    return jobs.reports_job(spark, staging_dir, fresh_dir(spark, "transformed"), HIGH_RISK_THRESHOLD)


# --- estimates ----------------------------------------------------------------------------------

def approx_monthly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of active accounts per month."""
    return estimates.approx_monthly_active_accounts(_tx(spark, data_dir))


def approx_monthly_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per month."""
    return estimates.approx_monthly_amount_quantiles(_tx(spark, data_dir))


def approx_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts carrying at least about 1% of transactions."""
    return estimates.top_accounts(_tx(spark, data_dir))


# --- churn --------------------------------------------------------------------------------------

class _ChurnInputs:
    """Staged tables, account facts and fill mean of one churn run, built once."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=AS_OF):
        self.spark = spark
        # Staged rows feed the feature rows, the per-account facts and the fill mean; they are
        # written once so that the three readers do not each re-parse the extracts.
        self.tx, self.accounts, self.customers = _stored_staging(spark, data_dir)
        self.facts = churn.account_facts(self.tx, self.accounts, self.customers, as_of)
        self.mean = churn.mean_join_days(self.facts)
        self.as_of = as_of

    def features(self) -> DataFrame:
        return churn.churn_features(self.tx, self.accounts, self.customers, self.as_of,
                                    self.facts, self.mean)

    def labels(self) -> DataFrame:
        return churn.churn_labels(self.features(), CHURN_THRESHOLD)

    def split(self) -> DataFrame:
        return churn.churn_split(self.labels())

    def pinned_split(self) -> DataFrame:
        """The split rows written once, so training, scoring and evaluation reuse them."""
        path = fresh_dir(self.spark, "churn-split")
        self.split().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per staged transaction (as of 2024-07-01)."""
    return _ChurnInputs(spark, data_dir).features()


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows labelled churn at 400 days."""
    return _ChurnInputs(spark, data_dir).labels()


def churn_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per churn class; fails when only one class is present."""
    return churn.churn_class_balance(spark, _ChurnInputs(spark, data_dir).labels())


def churn_multi_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels at 30, 60 and 90 days, stacked."""
    return churn.churn_multi_threshold(_ChurnInputs(spark, data_dir).features(), (30, 60, 90))


def churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train/test assignment; fails if training lacks a class."""
    split = _ChurnInputs(spark, data_dir).split()
    churn.require_both_classes(churn.class_counts(split.where(F.col("split") == "train")), "training rows")
    return split.select("transaction_id", "churn", "split")


def _trained(spark, data_dir):
    inputs = _ChurnInputs(spark, data_dir)
    split = inputs.pinned_split()
    return inputs, split, churn.train_churn_model(split)


def churn_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the churn model fitted on training rows; the model is saved for later scoring."""
    _, _, model = _trained(spark, data_dir)
    churn.save_model(model, fresh_dir(spark, "churn-model"))
    return churn.model_terms(spark, model)


def churn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and prediction for each held-out row."""
    _, split, model = _trained(spark, data_dir)
    return churn.churn_predict(model, split)


def churn_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out row count and accuracy."""
    _, split, model = _trained(spark, data_dir)
    return churn.churn_accuracy(churn.churn_predict(model, split))


def churn_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the model after saving and loading it again."""
    _, split, model = _trained(spark, data_dir)
    path = fresh_dir(spark, "churn-model")
    churn.save_model(model, path)
    churn.save_model(model, path)  # replacing an earlier copy must work
    return churn.churn_predict(churn.load_model(path), split)


def churn_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole churn job; returns the labelled rows it wrote as customer_churn_results."""
    tx, acc, cus = _stored_staging(spark, data_dir)
    run = jobs.churn_job(spark, tx, acc, cus, fresh_dir(spark, "transformed"),
                         fresh_dir(spark, "churn-model"), AS_OF, CHURN_THRESHOLD)
    return run.labelled


def churn_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features per account from before 2023-05-28, labelled by whether the account was used from then on."""
    cutoffs = forecast.Cutoffs.before(dt.date.fromisoformat(AS_OF), CHURN_THRESHOLD)
    return forecast.churn_features_leak_free(*_stored_staging(spark, data_dir), cutoffs.test)


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole forecast job; returns each account's probability of churn at the test and the forecast cutoff."""
    return jobs.forecast_job(spark, *_stored_staging(spark, data_dir), fresh_dir(spark, "transformed"), fresh_dir(spark, "forecast-model"),
                             dt.date.fromisoformat(AS_OF), CHURN_THRESHOLD).forecast


def churned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per active account with its last activity and churn label."""
    return churn.churned_accounts(_ChurnInputs(spark, data_dir).facts, CHURN_THRESHOLD)


def churn_rate_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of churned accounts per account type."""
    inputs = _ChurnInputs(spark, data_dir)
    return churn.churn_rate_by_account_type(churn.churned_accounts(inputs.facts, CHURN_THRESHOLD),
                                            inputs.accounts)


def churn_score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every active account with the saved churn model."""
    inputs, _, model = _trained(spark, data_dir)
    path = churn.save_model(model, fresh_dir(spark, "churn-model"))
    return churn.churn_score_accounts(churn.load_model(path), inputs.facts, inputs.mean)


def inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged accounts unused for more than 400 days before 2024-07-01, or never used."""
    return churn.inactive_accounts(_tx(spark, data_dir), _accounts(spark, data_dir), AS_OF, CHURN_THRESHOLD)


def incremental_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the transaction deliveries into a staged table: the earlier half, the rest, then a rerun.

    The rerun finds nothing pending and changes nothing.  Returns the final staged table.
    """
    from ledgerlake.plans import upsert
    raw = _raw(spark, data_dir, schemas.TRANSACTIONS)
    table_dir = fresh_dir(spark, "staged-transactions")
    halfway = raw.agg(F.percentile_approx("extracted_at", 0.5)).first()[0]
    for until in (halfway, None, None):
        upsert.apply_run(spark, raw, table_dir, until)
    return upsert.staged_rows(spark, table_dir)
