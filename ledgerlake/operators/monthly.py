"""Reports that follow accounts, cohorts and totals from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.cleaning import month_key
from ledgerlake.operators.staging import VALID, latest_per_key

_MONEY = "decimal(28,2)"


def monthly_restatements(lines: DataFrame) -> DataFrame:
    """How each month's total and count changed as deliveries came in.

    ``lines`` are typed transaction lines with ``valid``.  A total has two times: the month that its transactions are
    dated in (``month``) and the month by whose end it was known (``known_month``).  One row for each pair in which
    the total or count changed.  Per transaction, only the line that is the latest at the end of a month counts; it
    adds to its own month and takes back what the line before it had added, also where a correction moved the date.
    """
    key, *others = schemas.TRANSACTIONS.names
    known = lines.withColumn("_key", F.struct(key, month_key("extracted_at").alias("known_month")))
    versions = latest_per_key(known.select("_key", *others, VALID), "_key", "extracted_at", valid=VALID)
    versions = versions.select(F.col(f"_key.{key}").alias(key), "_key.known_month", F.struct("date", "amount").alias("new"))
    before = F.lag("new").over(Window.partitionBy(key).orderBy("known_month"))
    changes = versions.withColumn("old", before).where(~F.col("new").eqNullSafe(F.col("old")))
    signed = [F.struct(F.lit(sign).alias("sign"), F.col(v)["date"].alias("date"), F.col(v)["amount"].alias("amount")) for sign, v in ((-1, "old"), (1, "new"))]
    signed = changes.select("known_month", F.inline(F.array(*signed))).where("date IS NOT NULL AND amount IS NOT NULL")
    sums = (signed.groupBy(month_key("date").alias("month"), "known_month")
            .agg(F.sum(F.col("sign") * F.col("amount")).cast(_MONEY).alias("change_amount"), F.sum("sign").alias("change_count"))
            .where("change_amount <> 0 OR change_count <> 0"))
    so_far = Window.partitionBy("month").orderBy("known_month")
    return sums.select("month", "known_month", F.sum("change_amount").over(so_far).cast(_MONEY).alias("total_amount"),
                       F.sum("change_count").over(so_far).alias("transaction_count"), "change_amount", "change_count")


def customer_retention(tx: DataFrame, accounts: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """For customers who joined in the same month, the share active in each month up to the last full one before ``as_of``.

    A customer is active in a month if an account of theirs has a transaction dated in it.  Each cohort has a row for
    every month, also those without activity.
    """
    cohorts = customers.where(F.col("join_date").isNotNull()).select("customer_id", F.trunc("join_date", "month").alias("joined"))
    used = tx.where("account_id IS NOT NULL AND date IS NOT NULL").select("account_id", F.trunc("date", "month").alias("month")).distinct()
    active = (used.join(accounts.select("account_id", "customer_id"), "account_id").select("customer_id", "month").distinct()
              .join(cohorts, "customer_id").groupBy("joined", "month").agg(F.count(F.lit(1)).alias("active_customers")))
    last = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    months = F.explode(F.sequence("joined", last, F.expr("INTERVAL 1 MONTH")))
    grid = cohorts.where(F.col("joined") <= last).groupBy("joined").agg(F.count(F.lit(1)).alias("customers")).select("joined", "customers", months.alias("month"))
    count = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return grid.join(active, ["joined", "month"], "left").select(
        month_key("joined").alias("join_month"), F.months_between("month", "joined").cast("int").alias("months_since_join"), "customers",
        count.alias("active_customers"), (count / F.col("customers")).alias("retention"))


def _sum_of(kind: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, F.col("amount"))), F.lit(0)).cast(_MONEY)


def account_statements(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly statement of every staged account: opening balance, credits, debits and closing balance.

    Months without a transaction have no row; the balance is carried over them.  Transactions are added up per account
    and month first, so the rows to carry a balance through are as many as there are months, however busy an account is.
    """
    months = (tx.where("account_id IS NOT NULL AND date IS NOT NULL").groupBy("account_id", month_key("date").alias("month"))
              .agg(_sum_of("credit").alias("credits"), _sum_of("debit").alias("debits"), F.count(F.lit(1)).alias("transactions")))
    moved = F.sum(F.col("credits") - F.col("debits")).over(Window.partitionBy("account_id").orderBy("month"))
    closing = F.col("balance") + moved
    return months.join(accounts.select("account_id", "balance"), "account_id").select(
        "account_id", "month", (closing - F.col("credits") + F.col("debits")).cast(_MONEY).alias("opening_balance"), "credits", "debits",
        closing.cast(_MONEY).alias("closing_balance"), "transactions")
