"""Laws of the month-to-month reports."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import monthly, reports, staging

from .helpers import frames


def test_corrections_move_amounts_between_months(spark):
    at = lambda month, day: dt.datetime(2023, month, day, 2)
    raw = [("1", "5", "2023-01-30", "10", "debit", "a", at(2, 1)), ("1", "5", "2023-01-30", "10", "debit", "b", at(3, 1)),  # sent again
           ("2", "5", "2023-01-31", "4", "debit", "a", at(2, 1)), ("2", "5", "2023-02-01", "4", "debit", "c", at(5, 31)),  # another date
           ("3", "5", "2023-02-02", "7", "debit", "a", at(2, 3)), ("3", "5", "2023-02-02", "9", "debit", "b", at(2, 20)),  # corrected at once
           ("4", "5", "2023-02-02", "1", "debit", "a", at(2, 3)), ("4", "5", "2023-02-02", "NA", "debit", "b", at(3, 1)),
           ("5", "5", "2023-02-02", "x", "debit", "a", at(2, 3))]
    lines = staging.typed_lines(frames(spark, raw)[0], schemas.TRANSACTIONS)
    got = {(r.month, r.known_month): (int(r.total_amount), r.transaction_count, int(r.change_amount), r.change_count) for r in monthly.monthly_restatements(lines).collect()}
    assert got == {("2023-01", "2023-02"): (14, 2, 14, 2), ("2023-01", "2023-05"): (10, 1, -4, -1),
                   ("2023-02", "2023-02"): (10, 2, 10, 2), ("2023-02", "2023-03"): (9, 1, -1, -1), ("2023-02", "2023-05"): (13, 2, 4, 1)}


def test_changes_add_up_to_the_monthly_metrics(spark):
    rng = random.Random(8)
    day = lambda: (dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(200))).isoformat()
    raw = [(str(rng.randrange(150)), "1", rng.choice([day(), "NA"]), rng.choice([str(rng.randrange(-50, 99)), "NA"]), "debit", "f",
            dt.datetime(2023, rng.randrange(1, 13), rng.randrange(1, 28), n % 24, n % 60)) for n in range(600)]
    frame = frames(spark, raw)[0]
    changes = monthly.monthly_restatements(staging.typed_lines(frame, schemas.TRANSACTIONS))
    summed = {r.month: (r.a, r.n) for r in changes.groupBy("month").agg(F.sum("change_amount").alias("a"), F.sum("change_count").alias("n")).collect()}
    now = {r.month: (r.total_amount, r.transaction_count) for r in reports.monthly_metrics(staging.stage_transactions(frame)).collect()}
    assert all(summed.get(m, (0, 0)) == now.get(m, (0, 0)) for m in summed.keys() | now.keys())


def staged(spark, tx, accounts, customers):
    tx, acc, cus = frames(spark, tx, accounts, customers)
    return staging.stage_transactions(tx), staging.stage_accounts(acc), staging.stage_customers(cus)


def test_every_cohort_has_all_its_months(spark):
    accounts = [("1", "11", "savings", "0", "01/01/2023"), ("2", "11", "savings", "0", "01/01/2023"), ("3", "12", "savings", "0", "01/01/2023")]
    customers = [("11", "A", None, "2023-11-30"), ("12", "B", None, "2023-11-01"), ("13", "C", None, "2024-01-31"), ("14", "D", None, "NA"), ("15", "E", None, "2024-03-01")]
    tx = [("1", "1", "2023-11-02", "1", "debit"), ("2", "2", "2023-11-03", "1", "debit"), ("3", "1", "2024-01-02", "1", "debit"),
          ("4", "3", "2024-01-31", "1", "debit"), ("5", "3", "2023-10-31", "1", "debit"), ("6", "3", "2024-02-29", "1", "debit")]
    want = [("2023-11", 0, 2, 1, 0.5), ("2023-11", 1, 2, 0, 0.0), ("2023-11", 2, 2, 2, 1.0), ("2023-11", 3, 2, 1, 0.5), ("2024-01", 0, 1, 0, 0.0), ("2024-01", 1, 1, 0, 0.0)]
    for as_of in (dt.date(2024, 3, 1), dt.date(2024, 3, 31)):
        repeated = tx + [(str(100 + i), *t[1:]) for i, t in enumerate(tx)]
        for rows in (tx, repeated):
            assert sorted(tuple(r) for r in monthly.customer_retention(*staged(spark, rows, accounts, customers), as_of).collect()) == want


def test_closing_balances_open_the_next_month(spark):
    rng = random.Random(5)
    accounts = [(str(a), "1", "savings", "NA" if a == 3 else f"{a}.50", "01/01/2020") for a in range(4)]
    tx = [(str(i), str(min(5, rng.randrange(12)) if i % 2 else 0), f"20{rng.randrange(20, 24)}-{rng.randrange(1, 13):02}-15", rng.choice(["NA", "-2.25", "9", "3.10"]),
           rng.choice(["credit", "debit", "fee", "NA", "Credit"])) for i in range(800)]
    staged_tx, acc, _ = staged(spark, tx, accounts, [])
    rows = sorted(monthly.account_statements(staged_tx, acc).collect())
    assert {r.account_id for r in rows} == {0, 1, 2, 3}
    balance = {}
    for r in rows:
        own = [t for t in tx if int(t[1]) == r.account_id and t[2][:7] == r.month]
        total = lambda kind: sum(Decimal(t[3]) for t in own if t[4] == kind and t[3] != "NA")
        assert (r.credits, r.debits, r.transactions) == (total("credit"), total("debit"), len(own))
        if r.account_id == 3:
            assert r.opening_balance is None and r.closing_balance is None
            continue
        assert r.opening_balance == balance.get(r.account_id, Decimal(f"{r.account_id}.50"))
        balance[r.account_id] = r.closing_balance
        assert r.closing_balance == r.opening_balance + r.credits - r.debits
