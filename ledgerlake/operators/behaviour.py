"""How accounts and customers behave over time: silences, overdrafts, split amounts and customer segments.

Every report first adds transactions up per account and day.  What has to be followed in order is then at most a row a
day for each account or customer, however busy it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.running import running_sum

_MONEY = "decimal(28,2)"


def silence_survival(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """For each length in days at which a silence ended: how many lasted as long, how many ended then, and the share that outlasts it.

    A silence runs from one active day of an account to the next.  The one after its last active day is unfinished:
    it counts among those at risk up to the day before ``as_of`` (the Kaplan-Meier estimate).
    """
    days = tx.where("account_id IS NOT NULL").where(F.col("date") < F.lit(as_of)).select("account_id", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("account_id").orderBy("date"))
    silences = days.select("date", following.alias("back")).select(
        F.datediff(F.coalesce("back", F.date_sub(F.lit(as_of), 1)), "date").alias("silence_days"), F.col("back").isNotNull().cast("long").alias("ended"))
    lengths = silences.groupBy("silence_days").agg(F.count(F.lit(1)).alias("silences"), F.sum("ended").alias("returned"))
    # One row a length: as few as there are days.
    longer = Window.orderBy(F.desc("silence_days"))
    shorter = Window.orderBy("silence_days")
    rows = lengths.withColumn("at_risk", F.sum("silences").over(longer)).where("returned > 0")
    return rows.select("silence_days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("still_silent"))


def _signed_amount() -> Column:
    """Credits as they are, debits negated; other types and missing amounts move no balance."""
    return F.when(F.col("transaction_type") == "credit", F.col("amount")).when(F.col("transaction_type") == "debit", -F.col("amount"))


def overdraft_periods(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every unbroken stretch of days on which an account closed below 0, with its start, its end and the lowest balance.

    The staged balance is what an account held before its first transaction; a stretch that begins with it has no start.
    """
    opened = accounts.where("balance IS NOT NULL AND account_id IS NOT NULL").select("account_id", F.lit(None).cast("date").alias("date"), F.col("balance").alias("moved"))
    moves = (tx.where("date IS NOT NULL").groupBy("account_id", "date").agg(F.coalesce(F.sum(_signed_amount()), F.lit(0)).alias("moved"))
             .join(opened.select("account_id"), "account_id", "left_semi"))
    in_time = Window.partitionBy("account_id").orderBy(F.col("date").asc_nulls_first())
    closing = opened.unionByName(moves).withColumn("closing", F.sum("moved").over(in_time)).withColumn("below", F.col("closing") < 0)
    begins = F.col("below") & ~F.coalesce(F.lag("below").over(in_time), F.lit(False))
    rows = closing.select("account_id", "date", "closing", "below", begins.cast("int").alias("begins"),
                          F.when(~F.lead("below").over(in_time), F.lead("date").over(in_time)).alias("over"))
    rows = rows.withColumn("period", F.sum("begins").over(in_time).cast("int")).where("below")
    return rows.groupBy("account_id", "period").agg(
        F.max(F.when(F.col("begins") == 1, F.col("date"))).alias("start_date"), F.max("over").alias("end_date"), F.min("closing").cast(_MONEY).alias("lowest_balance"))


def split_high_risk(tx: DataFrame, accounts: DataFrame, customers: DataFrame, threshold=10000, days: int = 7) -> DataFrame:
    """Customers and dates whose last ``days`` days add up to more than ``threshold`` in transactions that each stay at or below it."""
    small = tx.where("date IS NOT NULL").where(F.col("amount") <= F.lit(threshold))
    sums = small.groupBy("account_id", "date").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"))
    owned = sums.join(accounts.select("account_id", "customer_id"), "account_id").join(customers.select("customer_id"), "customer_id", "left_semi")
    daily = owned.groupBy("customer_id", "date").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    lately = Window.partitionBy("customer_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return (daily.select("customer_id", "date", F.sum("n").over(lately).alias("transactions"), F.sum("total").over(lately).cast(_MONEY).alias("total_amount"))
            .where(F.col("total_amount") > F.lit(threshold)))


def _score(rows: DataFrame, column: str, worse_first: Column, out: str) -> DataFrame:
    """Add ``out``: 1 to 5 by the share of rows that are strictly worse in ``column``.

    Counts per value are summed over ranges of values, so no task sorts all rows.
    """
    values = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_own")).select(F.lit(0).alias("_all"), column, "_own", worse_first.alias("_order"))
    ranked = running_sum(values, "_all", ["_order"], "_own", "_upto", result_type="long")
    total = rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    score = (1 + F.floor(5 * (F.col("_upto") - F.col("_own")) / total)).cast("int")
    return rows.join(ranked.select(column, score.alias(out)), column)


def customer_segments(tx: DataFrame, accounts: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Each active customer scored from 1 to 5 on how recently, how often and for how much they transact.

    A score of 5 means that at least four in five customers are worse; equal values get equal scores.  The inputs are
    read for each score, so pass stored tables.
    """
    per_account = tx.where("account_id IS NOT NULL AND date IS NOT NULL").groupBy("account_id").agg(
        F.max("date").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    owned = per_account.join(accounts.select("account_id", "customer_id"), "account_id").join(customers.select("customer_id"), "customer_id", "left_semi")
    rows = owned.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("last")).alias("last_transaction_days_ago"), F.sum("n").alias("transactions"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(_MONEY).alias("total_amount"))
    names = rows.columns
    rows = _score(rows, "last_transaction_days_ago", -F.col("last_transaction_days_ago"), "recency_score")
    rows = _score(rows, "transactions", F.col("transactions"), "frequency_score")
    rows = _score(rows, "total_amount", F.col("total_amount"), "amount_score")
    return rows.select(*names, "recency_score", "frequency_score", "amount_score")
