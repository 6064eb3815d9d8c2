import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import reports, staging
from ledgerlake.operators.running import running_sum

from .helpers import as_dict, frames, small_bank, tx_rows, TX_COLUMNS, T0


def staged(spark, *raw):
    tx, acc, cus = raw
    return staging.stage_transactions(tx), staging.stage_accounts(acc), staging.stage_customers(cus)


def test_totals_by_customer_and_type(spark):
    rows = reports.totals_by_customer_and_type(*staged(spark, *small_bank(spark))).collect()
    assert {(r.customer_id, r.account_type, r.transaction_type): r.amount for r in rows} == {
        (8001, "savings", "credit"): Decimal("12.40"), (8001, "savings", "debit"): Decimal("3.35"),
        (8001, "checking", "credit"): Decimal("0.05"), (8001, "checking", "debit"): Decimal("7.60"),
        (8002, "checking", "debit"): Decimal("30000.01"), (8002, "savings", "credit"): Decimal("55.00")}


def test_high_risk_is_strict_and_per_row(spark):
    tx, _, _ = staged(spark, *small_bank(spark))
    assert as_dict(reports.high_risk_totals(tx), "account_id", "amount") == {73: Decimal("20000.01")}
    assert [r.transaction_id for r in reports.high_risk_rows(tx).collect()] == [902]
    assert as_dict(reports.high_risk_totals(tx, 12), "account_id", "amount") == {
        71: Decimal("12.40"), 73: Decimal("30000.01"), 74: Decimal("55.00")}


def test_running_and_final_balances(spark):
    tx, _, _ = staged(spark, *small_bank(spark))
    pairs = sorted((r.account_id, str(r.cumulative_balance)) for r in reports.running_balances(tx).collect())
    assert pairs == [(71, "12.40"), (71, "15.75"), (72, "7.60"), (72, "7.65"), (73, "20000.01"), (73, "30000.01"), (74, "55.00")]
    assert as_dict(reports.final_balances(tx), "account_id", "cumulative_balance")[71] == Decimal("15.75")


def test_running_balance_nulls_zeros_and_negatives(spark):
    raw = [("1", "1", "2024-01-01", "100", "debit"), ("2", "1", "2024-01-02", "0", "debit"),
           ("3", "1", "2024-01-03", "50", "debit"), ("4", "1", "2024-01-04", "NA", "debit"),
           ("5", "1", "2024-01-05", "-50", "credit")]
    tx = staging.stage_transactions(frames(spark, raw)[0])
    pairs = sorted(((r.cumulative_balance is None, r.cumulative_balance)
                    for r in reports.running_balances(tx).collect()), key=str)
    values = [v for _, v in pairs]
    assert None in values and sorted(v for v in values if v is not None) == [100, 150]
    assert len(values) == 3, "repeated values appear once"
    assert as_dict(reports.final_balances(tx), "account_id", "cumulative_balance") == {1: Decimal("100.00")}


def test_running_balance_follows_order_not_id(spark):
    raw = [("1", "1", "2024-03-01", "10", "debit"), ("2", "1", "2024-01-01", "20", "debit"),
           ("3", "1", "2024-02-01", "30", "debit")]
    tx = staging.stage_transactions(frames(spark, raw)[0])
    got = as_dict(reports.running_balances_by_date(tx), "transaction_id", "running_balance")
    assert got == {2: Decimal("20.00"), 3: Decimal("50.00"), 1: Decimal("60.00")}


def test_running_sum_matches_brute_force_with_a_hot_group(spark):
    # One group holds most rows; with many segments it is split across tasks.
    rows = [(i, 0 if i % 4 else i % 7, None if i % 11 == 0 else Decimal(i % 13) - 6) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id long, grp long, v decimal(18,2)")
    got = {r.id: r.run for r in running_sum(df, "grp", ["id"], "v", "run", segments=16).collect()}
    totals = {}
    for i, g, v in rows:
        if v is None:
            assert got[i] is None
        else:
            totals[g] = totals.get(g, 0) + v
            assert got[i] == totals[g], i


def test_running_sum_does_not_shuffle_rows_again_for_earlier_segments(spark, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if every table were large
    try:
        df = spark.range(40).selectExpr("id", "if(id = 39, null, id % 3) AS grp", "CAST(1 AS decimal(18,2)) AS v")
        summed = running_sum(df, "grp", ["id"], "v", "run", segments=8)
        summed.explain()
        assert {r.id: r.run for r in summed.collect()} == {i: i // 3 + 1 for i in range(39)}
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_monthly_metrics_rounding_and_counts(spark):
    raw = [("1", "1", "2024-01-01", "1.02", "debit"), ("2", "1", "2024-01-02", "1.03", "debit"),
           ("3", "1", "2024-02-01", "1.01", "debit"), ("4", "1", "2024-02-02", "1.02", "debit"),
           ("5", "1", "2024-03-01", "NA", "debit"), ("6", "1", "NA", "5.00", "debit"),
           ("7", "1", "2024-04-01", "-1.005", "debit"), ("8", "1", "2024-04-01", "-0.01", "debit"),
           ("9", "1", "2024-04-02", "-0.02", "debit")]
    tx = staging.stage_transactions(frames(spark, raw)[0])
    got = {r.month: (r.total_amount, r.average_amount, r.transaction_count)
           for r in reports.monthly_metrics(tx).collect()}
    assert got["2024-01"] == (Decimal("2.05"), Decimal("1.02"), 2)
    assert got["2024-02"] == (Decimal("2.03"), Decimal("1.02"), 2)
    assert got["2024-03"] == (Decimal("0.00"), None, 0)
    assert got["2024-04"] == (Decimal("-0.03"), Decimal("-0.02"), 2), "-0.015 rounds half to even"
    assert set(got) == {"2024-01", "2024-02", "2024-03", "2024-04"}


def test_average_per_customer_both_matchings(spark):
    tx, acc, cus = staged(spark, *small_bank(spark))
    assert reports.avg_per_customer(tx, cus).count() == 0
    assert as_dict(reports.avg_per_customer_by_owner(tx, acc, cus), "customer_id", "average_transaction_amount") \
        == {8001: Decimal("5.85"), 8002: Decimal("10018.34")}
    # Account 1 belongs to customer 2; customer 1 exists too.
    raw = frames(spark, [("9", "1", "2024-01-01", "10", "debit")], [("1", "2", "checking", "0", "01/01/2020")],
                 [("1", "A", "a@example.com", "2020-01-01"), ("2", "B", "b@example.com", "2020-01-01")])
    tx, acc, cus = staged(spark, *raw)
    assert as_dict(reports.avg_per_customer(tx, cus), "customer_id", "average_transaction_amount") == {1: 10}
    assert as_dict(reports.avg_per_customer_by_owner(tx, acc, cus), "customer_id",
                   "average_transaction_amount") == {2: 10}


def test_customer_summary_keeps_customers_without_activity(spark):
    rows = {r.customer_id: r for r in reports.customer_summary(*staged(spark, *small_bank(spark))).collect()}
    assert rows[8003].accounts == 0 and rows[8003].transactions == 0 and rows[8003].average_amount is None
    assert rows[8001].last_transaction_date == dt.date(2023, 9, 10) and rows[8001].total_amount == Decimal("23.40")


def test_null_keys_drop_out_and_null_sums_are_zero(spark):
    raw = [("1", "NA", "2024-01-01", "10", "debit"), ("2", "5", "2024-01-01", "NA", "debit")]
    tx = spark.createDataFrame(tx_rows(raw, T0), TX_COLUMNS)
    tx = staging.stage_transactions(tx)
    assert as_dict(reports.final_balances(tx), "account_id", "cumulative_balance") == {5: Decimal("0.00")}
    spans = reports.account_activity_span(tx).collect()
    assert [(r.account_id, r.transactions, r.total_amount) for r in spans] == [(5, 1, Decimal("0.00"))]
    assert reports.high_risk_rows(tx, 5).count() == 1
    assert reports.monthly_active_accounts(tx).select(F.sum("transactions")).first()[0] == 1


def test_net_balance_and_net_flow(spark):
    tx, acc, _ = staged(spark, *small_bank(spark))
    net = {r.account_id: r for r in reports.net_balance_by_account(tx, acc).collect()}
    assert net[71].net_balance == Decimal("49.15"), "40.10 opening + 12.40 credit - 3.35 debit"
    assert (net[73].credits, net[73].debits, net[73].transactions) == (Decimal("0.00"), Decimal("30000.01"), 2)
    flow = {r.month: r for r in reports.monthly_net_flow(tx).collect()}
    assert flow["2023-07"].net_flow == Decimal("-30007.61") and flow["2023-09"].net_flow == Decimal("-3.30")
    assert (flow["2023-09"].credit_count, flow["2023-09"].debit_count) == (1, 1)
