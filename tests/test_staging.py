import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import staging
from ledgerlake.sources.extracts import ColumnNameCollision, header_report, trim_headers

from .helpers import ACC_COLUMNS, CUS_COLUMNS, T0, TX_COLUMNS, tx_rows


def test_padded_values_and_missing_tokens_parse(spark):
    raw = spark.createDataFrame(tx_rows([
        ("  7 ", "\t12 ", " 2022-12-04\t", " 12.50 ", " debit "),
        ("8", "", "NA", "NA", ""),
    ]), TX_COLUMNS)
    rows = {r.transaction_id: r for r in staging.typed_lines(raw, schemas.TRANSACTIONS).collect()}
    assert rows[7].account_id == 12 and rows[7].date == dt.date(2022, 12, 4)
    assert rows[7].amount == Decimal("12.50") and rows[7].transaction_type == "debit"
    assert rows[8].account_id is None and rows[8].date is None and rows[8].amount is None
    assert rows[8].transaction_type is None and rows[7].valid and rows[8].valid


@pytest.mark.parametrize("date,amount,bad_column", [
    ("2021-02-30", "1.00", "date"), ("2019-1-32", "1.00", "date"), ("04/12/2022", "1.00", "date"),
    ("2021-01-01", "1.234,50", "amount"), ("2021-01-01", "1e3", "amount"), ("2021-01-01", "EUR 4.00", "amount"),
    ("2021-01-01", "1.005", "amount"), ("2021-01-01", "12O.00", "amount"),
])
def test_malformed_values_are_quarantined(spark, date, amount, bad_column):
    raw = spark.createDataFrame(tx_rows([("5", "1", date, amount, "debit")]), TX_COLUMNS)
    assert staging.stage_transactions(raw).count() == 0
    bad = staging.quarantine_rows(raw, schemas.TRANSACTIONS).collect()
    assert [(b.table_name, b.record_id, b.column_name) for b in bad] == [("transactions", "5", bad_column)]
    assert bad[0].raw_value in (date, amount)


def test_line_with_two_bad_values_gives_two_quarantine_rows(spark):
    raw = spark.createDataFrame(tx_rows([(" 9 ", "x", "2021-13-01", "1", "debit")] * 2), TX_COLUMNS)
    bad = staging.quarantine_rows(raw, schemas.TRANSACTIONS).collect()
    assert sorted(b.column_name for b in bad) == ["account_id", "account_id", "date", "date"]
    assert {b.record_id for b in bad} == {"9"}


def test_latest_delivery_wins_and_repeats_collapse(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=3)
    raw = spark.createDataFrame([
        ("1", "10", "2024-01-01", "5.00", "debit", "a.csv", t1),
        ("1", "10", "2024-01-01", "5.00", "debit", "a.csv", t1),
        ("1", "10", "2024-01-01", "7.00", "debit", "b.csv", t2),
        ("2", "10", "2024-01-02", "3.00", "credit", "a.csv", t1),
        ("2", "10", "2024-01-02", "bad", "credit", "b.csv", t2),
    ], TX_COLUMNS)
    rows = {r.transaction_id: r for r in staging.stage_transactions(raw).collect()}
    assert rows[1].amount == Decimal("7.00") and rows[1].source_file == "b.csv"
    assert rows[2].amount == Decimal("3.00"), "a quarantined later line does not replace a valid one"


def test_staging_does_not_depend_on_partitioning(spark):
    lines = [(str(i % 37), str(i % 5), "2024-01-%02d" % (1 + i % 28), "%d.%02d" % (i, i % 100), "debit",
              "f%d.csv" % (i % 3), T0 + dt.timedelta(hours=i % 3)) for i in range(400)]
    raw = spark.createDataFrame(lines, TX_COLUMNS)
    one = sorted(staging.stage_transactions(raw.coalesce(1)).collect())
    many = sorted(staging.stage_transactions(raw.repartition(7)).collect())
    assert one == many


def test_accounts_day_first_dates_and_customers(spark):
    acc = spark.createDataFrame([(" 20 ", " 10 ", " savings\t", " -12.5 ", " 04/12/2022 "),
                                 ("21", "NA", "checking", "", "31/02/2022")], ACC_COLUMNS)
    staged = staging.stage_accounts(acc).collect()
    assert len(staged) == 1 and staged[0].created_date == dt.date(2022, 12, 4)
    assert staged[0].balance == Decimal("-12.50") and staged[0].account_type == "savings"
    cus = spark.createDataFrame([("1", " Ann  Example ", "", "2020-06-31"), ("2", "Bo", None, "2021-01-01")],
                                CUS_COLUMNS)
    staged = {r.customer_id: r for r in staging.stage_customers(cus).collect()}
    assert list(staged) == [2]
    assert staging.quarantine_rows(cus, schemas.CUSTOMERS).select("column_name").first()[0] == "join_date"


def test_header_trimming_and_collisions(spark):
    df = spark.createDataFrame([("1", "2")], "` id ` string, `v ` string")
    assert trim_headers(df).columns == ["id", "v"]
    report = header_report(spark, {"t": df}).orderBy("position").collect()
    assert [(r.raw_name, r.clean_name) for r in report] == [(" id ", "id"), ("v ", "v")]
    clash = spark.createDataFrame([("1", "2")], "`id` string, ` id` string")
    with pytest.raises(ColumnNameCollision):
        trim_headers(clash)


def test_clean_values_keeps_every_line(spark):
    raw = spark.createDataFrame(tx_rows([("1", "2", "2024-01-01", "1.00", "debit")] * 3
                                        + [("1", "2", "nope", "1.00", "debit")]), TX_COLUMNS)
    lines = staging.typed_lines(raw, schemas.TRANSACTIONS)
    assert lines.count() == 4
    assert lines.where(~F.col("valid")).count() == 1
