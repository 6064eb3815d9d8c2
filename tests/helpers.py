"""Builders of small landing extracts for tests (all values are text, as delivered)."""

from __future__ import annotations

import datetime as dt

TX_COLUMNS = "transaction_id string, account_id string, date string, amount string, " \
             "transaction_type string, source_file string, extracted_at timestamp"
ACC_COLUMNS = "account_id string, customer_id string, account_type string, balance string, created_date string"
CUS_COLUMNS = "customer_id string, name string, email string, join_date string"

T0 = dt.datetime(2024, 1, 10, 3, 0, 0)


def tx_rows(rows, extracted_at=T0, source_file="txn_a.csv"):
    """Rows of (transaction_id, account_id, date, amount, transaction_type[, source_file, extracted_at])."""
    out = []
    for r in rows:
        r = tuple(r)
        if len(r) == 5:
            r = r + (source_file, extracted_at)
        out.append(r)
    return out


def frames(spark, tx=(), accounts=(), customers=()):
    return (spark.createDataFrame(tx_rows(tx), TX_COLUMNS),
            spark.createDataFrame(list(accounts), ACC_COLUMNS),
            spark.createDataFrame(list(customers), CUS_COLUMNS))


def small_bank(spark):
    """Three made-up customers: one with two accounts in use, one with a busy and a forgotten account, one without any.

    Account 73 has amounts at and above the high-risk threshold, account 74 no balance.
    """
    accounts = [("71", "8001", "savings", "40.10", "14/02/2019"), ("72", "8001", "checking", "0", "20/11/2018"),
                ("73", "8002", "checking", "-15.25", "03/05/2021"), ("74", "8002", "savings", "NA", "04/05/2021")]
    customers = [("8001", "Orla Quint", "orla@example.org", "2018-11-20"), ("8002", "Tem Vasko", None, "2021-05-03"),
                 ("8003", "Ubi Ware", "ubi@example.org", "2022-08-09")]
    tx = [("900", "71", "2023-06-30", "12.40", "credit"), ("901", "72", "2023-07-01", "7.60", "debit"),
          ("902", "73", "2023-07-15", "20000.01", "debit"), ("903", "73", "2023-07-31", "10000", "debit"),
          ("904", "71", "2023-09-09", "3.35", "debit"), ("905", "74", "2022-02-28", "55.00", "credit"),
          ("906", "72", "2023-09-10", "0.05", "credit")]
    return frames(spark, tx, accounts, customers)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
