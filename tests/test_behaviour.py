"""Silences, overdrafts, split amounts and segments on small tables whose results are worked out by hand."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerlake.operators import behaviour, staging

from .helpers import frames

AS_OF = dt.date(2024, 7, 1)


def staged(spark, tx, accounts=(), customers=()):
    tx, acc, cus = frames(spark, tx, accounts, customers)
    return staging.stage_transactions(tx), staging.stage_accounts(acc), staging.stage_customers(cus)


def test_unfinished_silences_are_at_risk_until_the_data_ends(spark):
    tx = [("1", "1", "2024-06-01", "1", "debit"), ("2", "1", "2024-06-04", "1", "debit"), ("3", "1", "2024-06-20", "1", "debit"),
          ("4", "2", "2024-06-27", "1", "debit"), ("5", "2", "2024-06-30", "1", "debit"), ("6", "3", "2024-07-01", "1", "debit")]
    repeated = tx + [(str(100 + i), *t[1:]) for i, t in enumerate(tx)]
    for rows in (tx, repeated):
        got = sorted(tuple(r) for r in behaviour.silence_survival(staged(spark, rows)[0], AS_OF).collect())
        # Lengths: 3, 16 and 10 (unfinished) of account 1, 3 and 0 (unfinished) of account 2.
        assert [r[:3] for r in got] == [(3, 4, 2), (16, 1, 1)]
        assert [r[3] for r in got] == pytest.approx([0.5, 0.0])


def test_overdrafts_begin_before_the_data_and_last_beyond_it(spark):
    accounts = [("1", "1", "savings", "-5", "01/01/2020"), ("2", "1", "savings", "10", "01/01/2020"), ("3", "1", "savings", "-1", "01/01/2020"),
                ("4", "1", "savings", "NA", "01/01/2020")]
    tx = [("1", "1", "2024-01-03", "5", "credit"), ("2", "1", "2024-01-02", "3", "debit"), ("3", "2", "2024-02-01", "30", "debit"),
          ("4", "2", "2024-02-01", "25", "credit"), ("5", "2", "2024-02-02", "6", "debit"), ("6", "2", "2024-02-05", "100", "fee"),
          ("7", "2", "2024-02-09", "1", "credit"), ("8", "2", "2024-03-01", "0.01", "debit"), ("9", "4", "2024-03-01", "9", "debit"), ("10", "1", "2024-01-09", "3", "credit")]
    got = sorted((tuple(r) for r in behaviour.overdraft_periods(*staged(spark, tx, accounts)[:2]).collect()), key=lambda r: r[:2])
    day = lambda month, n: dt.date(2024, month, n)
    assert got == [(1, 1, None, day(1, 9), Decimal("-8.00")), (2, 1, day(2, 2), day(2, 9), Decimal("-1.00")),
                   (2, 2, day(3, 1), None, Decimal("-0.01")), (3, 1, None, None, Decimal("-1.00"))]


def test_split_amounts_within_a_week(spark):
    accounts = [("1", "1", "savings", "0", "01/01/2020"), ("2", "1", "savings", "0", "01/01/2020"), ("3", "9", "savings", "0", "01/01/2020")]
    customers = [("1", "A", None, "2020-01-01")]
    tx = [("1", "1", "2024-01-01", "6000", "debit"), ("2", "2", "2024-01-07", "4000", "credit"), ("3", "1", "2024-01-07", "0.01", "debit"),
          ("4", "2", "2024-01-08", "5999.99", "debit"), ("5", "3", "2024-01-01", "9000", "debit"), ("6", "3", "2024-01-01", "9000", "debit")]
    high = [("7", "1", "2024-01-08", "10000.01", "debit")]
    for rows in (tx, tx + high):
        got = [tuple(r) for r in behaviour.split_high_risk(*staged(spark, rows, accounts, customers)).collect()]
        assert got == [(1, dt.date(2024, 1, 7), 3, Decimal("10000.01"))]


def test_scores_follow_the_share_of_worse_customers(spark):
    rng = random.Random(6)
    n = 60
    accounts = [(str(a), str(a % n), "savings", "0", "01/01/2020") for a in range(90)]
    customers = [(str(c), "A", None, "2020-01-01") for c in range(n)]
    tx = [(str(i), str(min(89, int(rng.expovariate(0.03)))), (AS_OF - dt.timedelta(rng.choice([1, 2, 30, 90]))).isoformat(), rng.choice(["5", "7.50", "-1", "NA"]), "debit")
          for i in range(700)]
    rows = behaviour.customer_segments(*staged(spark, tx, accounts, customers), AS_OF).collect()
    assert len(rows) == len({r.customer_id for r in rows}) > 20
    for value, score, sign in (("last_transaction_days_ago", "recency_score", -1), ("transactions", "frequency_score", 1), ("total_amount", "amount_score", 1)):
        for r in rows:
            worse = sum(sign * o[value] < sign * r[value] for o in rows)
            assert r[score] == 1 + 5 * worse // len(rows)
