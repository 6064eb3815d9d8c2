import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import quality, staging

from .helpers import ACC_COLUMNS, T0, TX_COLUMNS, tx_rows


def test_narrow_types_choose_smallest_signed_type(spark):
    df = spark.createDataFrame([(127, 128, 32768, None, -129)], "a long, b long, c long, d long, e long")
    report = {r.column_name: r.narrow_type for r in quality.narrow_type_report({"t": df}).collect()}
    assert report == {"a": "tinyint", "b": "smallint", "c": "int", "d": "tinyint", "e": "smallint"}
    narrowed = quality.apply_narrow_types(df, report)
    assert narrowed.collect() == df.collect()
    assert dict(narrowed.dtypes)["a"] == "tinyint"


def test_narrow_types_keep_doubles_that_float_would_change(spark):
    inf, nan = float("inf"), float("nan")
    df = spark.createDataFrame([(0.1, 16384.0006, 16384.0004, 1e300, None), (inf, None, 1.0, 1.0, None), (nan, 1.0, 1.0, 1.0, None)],
                               "a double, over double, d double, huge double, e double")
    report = {r.column_name: r.narrow_type for r in quality.narrow_type_report({"t": df}).collect()}
    assert report == {"a": "float", "over": "double", "d": "float", "huge": "double", "e": "float"}
    assert dict(quality.apply_narrow_types(df, report).dtypes) == report


def test_infer_column_types(spark):
    df = spark.createDataFrame([(" 1 ", "1.5", "x", "NA", "99999999999999999999"),
                                ("-2", " 2", "3", "", "1")],
                               "a string, b string, c string, d string, e string")
    got = {r.column_name: (r.inferred_type, r.bad_values) for r in quality.infer_column_types({"t": df}).collect()}
    assert got == {"a": ("long", 0), "b": ("double", 0), "c": ("string", 1), "d": ("string", 0),
                   "e": ("double", 0)}


def test_category_spellings(spark):
    acc = spark.createDataFrame([("1", "1", " savings", "0", "01/01/2020"), ("2", "1", "savings\t", "0", "01/01/2020"),
                                 ("3", "1", "savings\t", "0", "01/01/2020"), ("4", "1", "Savings", "0", "01/01/2020"),
                                 ("5", "1", None, "0", "01/01/2020")], ACC_COLUMNS)
    got = {r.clean_value: (r.spellings, r.lines) for r in
           quality.category_spellings({"account_extract": (acc, "account_type")}).collect()}
    assert got == {"savings": (2, 3), "Savings": (1, 1)}


def test_duplicates_and_corrections(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=2)
    raw = spark.createDataFrame([
        ("1", "9", "2024-01-01", "5.00", "debit", "a", t1), ("1", "9", "2024-01-01", "5.00", "debit", "b", t2),
        ("2", "9", "2024-01-01", "5.00", "debit", "a", t1), ("2", "9", "2024-01-01", "6.00", "debit", "b", t2),
        ("3", "9", "2024-01-01", "NA", "debit", "a", t1), ("3", "9", "2024-01-01", "6.00", "debit", "b", t2),
        ("4", "9", "2024-01-01", "7.00", "debit", "a", t1),
    ], TX_COLUMNS)
    rows = {r.transaction_id: r for r in
            quality.duplicate_transaction_report(staging.typed_lines(raw, schemas.TRANSACTIONS)).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1].versions, rows[1].amount_changed) == (1, False)
    assert (rows[2].versions, rows[2].amount_changed) == (2, True)
    assert (rows[3].versions, rows[3].amount_changed) == (2, True)
    assert rows[1].first_extracted_at == t1 and rows[1].last_extracted_at == t2


def test_late_transactions_use_first_arrival(spark):
    raw = spark.createDataFrame([
        ("1", "9", "2024-01-01", "5.00", "debit", "a", dt.datetime(2024, 2, 1, 5)),
        ("1", "9", "2024-01-01", "5.00", "debit", "b", dt.datetime(2024, 1, 2, 5)),
        ("2", "9", "2024-01-01", "5.00", "debit", "a", dt.datetime(2024, 2, 1, 5)),
        ("3", "9", "2024-01-01", "5.00", "debit", "a", dt.datetime(2024, 1, 31, 23)),
    ], TX_COLUMNS)
    late = {r.transaction_id: r.days_late for r in
            quality.late_transactions(staging.typed_lines(raw, schemas.TRANSACTIONS)).collect()}
    assert late == {2: 31}


def test_column_profile_counts(spark):
    raw = spark.createDataFrame(tx_rows([(" 1", "NA", "", None, "debit"), ("2", "7", "2024-13-01", "x", "debit ")]),
                                TX_COLUMNS)
    prof = {r.column_name: r for r in quality.column_quality_profile({"transactions": raw}).collect()}
    assert prof["transaction_id"].padded == 1 and prof["transaction_id"].distinct_trimmed == 2
    assert prof["account_id"].na_tokens == 1 and prof["date"].blanks == 1 and prof["date"].malformed == 1
    assert prof["amount"].nulls == 1 and prof["amount"].malformed == 1
    assert prof["transaction_type"].malformed == 0 and prof["extracted_at"].lines == 2


def test_shape_check_and_findings(spark):
    raw_tx = spark.createDataFrame(tx_rows([("1", "5", "2019-01-01", "1", "debit"), ("1", "5", "2019-01-01", "1", "debit"),
                                            ("2", "6", "2019-01-01", "1", "debit")]), TX_COLUMNS)
    acc = spark.createDataFrame([("5", "77", "checking", "1", "01/06/2019")], ACC_COLUMNS)
    tx, accounts = staging.stage_transactions(raw_tx), staging.stage_accounts(acc)
    shape = quality.shape_check({"transactions": raw_tx}, {"transactions": tx}).first()
    assert (shape.extract_rows, shape.staged_rows, shape.same_shape) == (3, 2, False)
    assert [r.transaction_id for r in quality.orphan_transactions(tx, accounts).collect()] == [2]
    early = quality.transactions_before_account_open(tx, accounts).collect()
    assert [(r.transaction_id, r.days_early) for r in early] == [(1, 151)]
    cus = staging.stage_customers(spark.createDataFrame([("78", "A", None, None)],
                                                        "customer_id string, name string, email string, join_date string"))
    assert quality.orphan_accounts(accounts, cus).first().customer_id == 77


def test_ingest_report_marks_missing(spark):
    df = spark.createDataFrame([("1",)], "a string")
    rep = {r.table_name: (r.status, r.lines, r.columns) for r in
           quality.ingest_report(spark, {"x": df, "y": None}).collect()}
    assert rep == {"x": ("loaded", 1, 1), "y": ("missing", None, None)}


@pytest.mark.parametrize("fmt", ["csv"])
def test_csv_extract_keeps_padding_inside_quotes(spark, tmp_path, fmt):
    from ledgerlake.sources.extracts import read_extract
    path = tmp_path / "transaction_extract.csv"
    path.write_text('" transaction_id ","amount"\n"  7 "," 12.50 "\n"8",""\n')
    df = read_extract(spark, str(path), fmt)
    assert df.columns == ["transaction_id", "amount"]
    rows = df.orderBy(F.col("transaction_id").desc()).collect()
    assert rows[1].transaction_id == "  7 " and rows[1].amount == " 12.50 "
