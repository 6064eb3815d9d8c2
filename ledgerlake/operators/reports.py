"""Reports over staged transactions, accounts and customers.

Inputs are staged tables (see :mod:`ledgerlake.operators.staging`): ``tx`` has transaction_id,
account_id, date, amount, transaction_type, source_file, extracted_at; ``accounts`` has
account_id, customer_id, account_type, balance, created_date; ``customers`` has customer_id,
name, email, join_date.

Scale notes.  Transactions are by far the largest table and one account may carry a large share
of them.  Reports that go through accounts or customers therefore first aggregate transactions
per account (a partial aggregate on each map task, then one row per account), and only that
per-account result is joined, so a hot account costs one row in the join.  Null grouping keys are
dropped, sums of only nulls are 0, and money stays decimal so totals do not depend on order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cleaning import month_key
from ledgerlake.functions.numbers import half_even_mean
from ledgerlake.operators.running import running_sum

TOTAL_TYPE = "decimal(28,2)"
DEFAULT_HIGH_RISK = 10000


def _total(c: str = "amount") -> F.Column:
    """Sum of non-null values as DECIMAL(28,2), 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_TYPE)


def _per_account(tx: DataFrame, *extra_keys: str) -> DataFrame:
    """Transactions with an account, pre-aggregated per account (and extra keys).

    Columns: keys, ``_sum`` (sum of non-null amounts, null if none), ``_n`` (non-null amounts),
    ``_rows`` (rows), ``_last`` (latest date).
    """
    return (tx.where(F.col("account_id").isNotNull())
            .groupBy("account_id", *extra_keys)
            .agg(F.sum("amount").alias("_sum"), F.count("amount").alias("_n"),
                 F.count(F.lit(1)).alias("_rows"), F.max("date").alias("_last")))


def totals_by_customer_and_type(tx: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum of amounts per (customer_id, account_type, transaction_type) through account and owner.

    Transactions without both an account and an owner among the staged tables drop out; debits
    and credits both add.
    """
    per_account = _per_account(tx.where(F.col("transaction_type").isNotNull()), "transaction_type")
    owned = (per_account
             .join(accounts.select("account_id", "customer_id", "account_type")
                   .where(F.col("customer_id").isNotNull() & F.col("account_type").isNotNull()),
                   "account_id")
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    return (owned.groupBy("customer_id", "account_type", "transaction_type")
            .agg(_total("_sum").alias("amount")))


def totals_by_account_type(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Whole-book amount and transaction count per (account_type, transaction_type)."""
    per_account = _per_account(tx.where(F.col("transaction_type").isNotNull()), "transaction_type")
    typed = per_account.join(
        accounts.select("account_id", "account_type").where(F.col("account_type").isNotNull()),
        "account_id")
    return (typed.groupBy("account_type", "transaction_type")
            .agg(_total("_sum").alias("amount"), F.sum("_rows").cast("bigint").alias("transactions")))


def high_risk(tx: DataFrame, threshold=DEFAULT_HIGH_RISK) -> DataFrame:
    """Transactions whose own amount is strictly above ``threshold`` (the test is per row)."""
    return tx.where(F.col("amount").isNotNull() & (F.col("amount") > F.lit(threshold)))


def high_risk_rows(tx: DataFrame, threshold=DEFAULT_HIGH_RISK) -> DataFrame:
    """The high-risk transactions themselves, all staged columns unchanged."""
    return high_risk(tx, threshold)


def high_risk_totals(tx: DataFrame, threshold=DEFAULT_HIGH_RISK) -> DataFrame:
    """Per account with a high-risk transaction: the sum of its high-risk amounts."""
    return (high_risk(tx, threshold).where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(_total("amount").alias("amount")))


def high_risk_by_customer(tx: DataFrame, accounts: DataFrame, customers: DataFrame,
                          threshold=DEFAULT_HIGH_RISK) -> DataFrame:
    """Per owning customer: count and total of high-risk transactions on their accounts."""
    per_account = _per_account(high_risk(tx, threshold))
    owned = (per_account
             .join(accounts.select("account_id", "customer_id").where(F.col("customer_id").isNotNull()),
                   "account_id")
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    return owned.groupBy("customer_id").agg(
        F.sum("_rows").cast("bigint").alias("high_risk_count"), _total("_sum").alias("high_risk_amount"))


def high_risk_monthly(tx: DataFrame, threshold=DEFAULT_HIGH_RISK) -> DataFrame:
    """Per month with a high-risk transaction: count, total and distinct accounts."""
    flagged = high_risk(tx, threshold).where(F.col("date").isNotNull())
    per_account = (flagged.groupBy(month_key("date").alias("month"), "account_id")
                   .agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_sum")))
    return per_account.groupBy("month").agg(
        F.sum("_rows").cast("bigint").alias("high_risk_count"),
        _total("_sum").alias("high_risk_amount"),
        F.count("account_id").alias("accounts"))


def running_balances_by_row(tx: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Every transaction with an account, with its running balance within the account.

    ``order`` defaults to ``transaction_id``; pass ``["date", "transaction_id"]`` for
    chronological order.  The balance is a sum of amounts (the opening balance is not used) and is
    null on a row whose amount is null.
    """
    order = order or ["transaction_id"]
    rows = tx.where(F.col("account_id").isNotNull()).select("transaction_id", "account_id", "date", "amount")
    return running_sum(rows, "account_id", order, "amount", "cumulative_balance")


def running_balances(tx: DataFrame) -> DataFrame:
    """Distinct (account_id, cumulative_balance) pairs of the running sum in transaction_id order."""
    return running_balances_by_row(tx).select("account_id", "cumulative_balance").distinct()


def running_balances_by_date(tx: DataFrame) -> DataFrame:
    """Chronological running balance of each dated transaction within its account."""
    dated = tx.where(F.col("date").isNotNull())
    return (running_balances_by_row(dated, ["date", "transaction_id"])
            .select("transaction_id", "account_id", "date", "amount",
                    F.col("cumulative_balance").alias("running_balance")))


def final_balances(tx: DataFrame) -> DataFrame:
    """Per account: total of all its amounts, equal to the last running balance."""
    return (tx.where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(_total("amount").alias("cumulative_balance")))


def _monthly(tx: DataFrame, *keys: str) -> DataFrame:
    dated = tx.where(F.col("date").isNotNull())
    for k in keys:
        dated = dated.where(F.col(k).isNotNull())
    grouped = dated.groupBy(month_key("date").alias("month"), *keys).agg(
        F.sum("amount").alias("_sum"), F.count("amount").alias("transaction_count"))
    return grouped.select(
        "month", *keys,
        F.coalesce(F.col("_sum"), F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
        half_even_mean(F.col("_sum"), F.col("transaction_count")).alias("average_amount"),
        "transaction_count")


def monthly_metrics(tx: DataFrame) -> DataFrame:
    """Per calendar month: total, exact mean (half to even, 2 places) and count of amounts."""
    return _monthly(tx)


def monthly_metrics_by_type(tx: DataFrame) -> DataFrame:
    """Monthly metrics split by transaction type."""
    return _monthly(tx, "transaction_type")


def monthly_totals_by_account_type(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (month, account_type): total amount, transactions and distinct accounts."""
    per_account = _per_account(tx.where(F.col("date").isNotNull()).withColumn("month", month_key("date")),
                               "month")
    typed = per_account.join(
        accounts.select("account_id", "account_type").where(F.col("account_type").isNotNull()),
        "account_id")
    return typed.groupBy("month", "account_type").agg(
        _total("_sum").alias("total_amount"),
        F.sum("_rows").cast("bigint").alias("transaction_count"),
        F.count(F.lit(1)).alias("accounts"))


def monthly_active_accounts(tx: DataFrame) -> DataFrame:
    """Per month: distinct accounts with a transaction, and the number of transactions."""
    per_account = (tx.where(F.col("date").isNotNull() & F.col("account_id").isNotNull())
                   .groupBy(month_key("date").alias("month"), "account_id")
                   .agg(F.count(F.lit(1)).alias("_rows")))
    return per_account.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_accounts"), F.sum("_rows").cast("bigint").alias("transactions"))


def account_activity_span(tx: DataFrame) -> DataFrame:
    """Per account: first and last date, number of transactions and their total."""
    return (tx.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("transactions"), _total("amount").alias("total_amount")))


def _mean_per_customer(per_customer_sums: DataFrame) -> DataFrame:
    return per_customer_sums.select(
        "customer_id",
        half_even_mean(F.col("_sum"), F.col("_n")).alias("average_transaction_amount"))


def avg_per_customer(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean amount per customer, matching a transaction's account_id directly to a customer_id.

    This reproduces the original report's matching on purpose: it compares account ids with
    customer ids, so on real data it usually matches nothing.  Use
    :func:`avg_per_customer_by_owner` for attribution through the account's owner.
    """
    per_account = _per_account(tx)
    matched = per_account.join(customers.select(F.col("customer_id").alias("account_id")),
                               "account_id", "left_semi")
    return _mean_per_customer(matched.select(F.col("account_id").alias("customer_id"), "_sum", "_n"))


def avg_per_customer_by_owner(tx: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean amount per customer over the transactions of the accounts they own."""
    per_account = _per_account(tx)
    owned = (per_account
             .join(accounts.select("account_id", "customer_id").where(F.col("customer_id").isNotNull()),
                   "account_id")
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    sums = owned.groupBy("customer_id").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return _mean_per_customer(sums)


def customer_summary(tx: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per staged customer: accounts held, transactions, total, mean and last date."""
    owned_accounts = accounts.select("account_id", "customer_id").where(F.col("customer_id").isNotNull())
    held = owned_accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"))
    activity = (_per_account(tx).join(owned_accounts, "account_id")
                .groupBy("customer_id")
                .agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"),
                     F.sum("_n").alias("_n"), F.max("_last").alias("_last")))
    joined = (customers.select("customer_id", "name", "email")
              .join(held, "customer_id", "left")
              .join(activity, "customer_id", "left"))
    return joined.select(
        "customer_id", "name", "email",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
        half_even_mean(F.col("_sum"), F.coalesce(F.col("_n"), F.lit(0))).alias("average_amount"),
        F.col("_last").alias("last_transaction_date"))


def net_balance_by_account(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per staged account: opening balance, credits, debits and the resulting net balance.

    Unlike the running balance (a plain sum of amounts), credits add and debits subtract, starting
    from the opening balance (0 when unknown).  Transactions are pre-aggregated per account.
    """
    signed = (tx.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.sum(F.when(F.lower("transaction_type") == "credit", F.col("amount"))).alias("_credits"),
        F.sum(F.when(F.lower("transaction_type") == "debit", F.col("amount"))).alias("_debits"),
        F.count(F.lit(1)).alias("_rows")))
    joined = accounts.select("account_id", "balance").join(signed, "account_id", "left")
    credits = F.coalesce(F.col("_credits"), F.lit(0)).cast(TOTAL_TYPE)
    debits = F.coalesce(F.col("_debits"), F.lit(0)).cast(TOTAL_TYPE)
    opening = F.coalesce(F.col("balance"), F.lit(0)).cast("decimal(18,2)")
    return joined.select(
        "account_id", F.col("balance").alias("opening_balance"), credits.alias("credits"),
        debits.alias("debits"), F.coalesce("_rows", F.lit(0)).cast("bigint").alias("transactions"),
        (opening + credits - debits).cast(TOTAL_TYPE).alias("net_balance"))


def monthly_net_flow(tx: DataFrame) -> DataFrame:
    """Per month: credit and debit totals and counts, and the net flow (credits minus debits)."""
    t = F.lower(F.col("transaction_type"))
    dated = tx.where(F.col("date").isNotNull())
    grouped = dated.groupBy(month_key("date").alias("month")).agg(
        F.sum(F.when(t == "credit", F.col("amount"))).alias("_c"),
        F.sum(F.when(t == "debit", F.col("amount"))).alias("_d"),
        F.count(F.when((t == "credit") & F.col("amount").isNotNull(), 1)).alias("credit_count"),
        F.count(F.when((t == "debit") & F.col("amount").isNotNull(), 1)).alias("debit_count"))
    credits = F.coalesce(F.col("_c"), F.lit(0)).cast(TOTAL_TYPE)
    debits = F.coalesce(F.col("_d"), F.lit(0)).cast(TOTAL_TYPE)
    return grouped.select("month", credits.alias("credits"), debits.alias("debits"),
                          "credit_count", "debit_count", (credits - debits).cast(TOTAL_TYPE).alias("net_flow"))
