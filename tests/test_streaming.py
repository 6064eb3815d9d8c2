import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlake.operators import reports, staging
from ledgerlake.streaming import deliveries as D

T = [dt.datetime(2024, 1, d, 6, 0) for d in range(1, 8)]


def delivery(spark, rows, at):
    """Made-up extract lines of one delivery (extracted_at ``at``)."""
    data = [r + ("file_%s.csv" % at.strftime("%d"), at) for r in rows]
    return spark.createDataFrame(data, D.RAW_TRANSACTION_SCHEMA)


DELIVERIES = [
    [("1", "10", "2024-01-01", "100.00", "debit"), ("2", "10", "2024-01-01", "20000.00", "credit"),
     ("3", "11", "2023-11-15", "5.00", "debit")],
    [("1", "10", "2024-01-01", "100.00", "debit"), ("4", "11", "2024-01-02", "bad", "debit"),
     ("5", "NA", "2024-01-02", "7.50", "debit"), ("7", "NA", "2024-01-02", "12000.00", "debit")],
    [("2", "10", "2024-01-01", "200.00", "credit"), ("3", "11", "2023-11-15", "15000.00", "debit"),
     ("6", "12", "2024-01-03", "NA", "debit"), ("7", "9007199254740993", "2024-01-02", "13000.00", "debit")],
]


def write_delivery(spark, landing, i):
    delivery(spark, DELIVERIES[i], T[i]).write.mode("append").parquet(landing)


def all_lines(spark):
    out = delivery(spark, DELIVERIES[0], T[0])
    for i in range(1, len(DELIVERIES)):
        out = out.unionByName(delivery(spark, DELIVERIES[i], T[i]))
    return out.withColumn("extracted_at", F.col("extracted_at").cast("timestamp"))


def run_in_groups(spark, tmp_path, start):
    landing, table, cp = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "cp")
    for i in range(len(DELIVERIES)):
        write_delivery(spark, landing, i)
        for q in start(landing, table, cp):
            q.awaitTermination()
    # A further run with nothing new changes nothing.
    for q in start(landing, table, cp):
        q.awaitTermination()
    return table


def test_streaming_staging_equals_batch(spark, tmp_path):
    def start(landing, table, cp):
        return [D.start_staging(D.delivery_stream(spark, landing), table, cp)]
    table = run_in_groups(spark, tmp_path, start)
    expected = sorted(staging.stage_transactions(all_lines(spark)).collect())
    assert sorted(D.staged_table(spark, table).collect()) == expected
    assert [r.column_name for r in D.quarantined(spark, table).collect()] == ["amount"]


def test_staging_reads_each_delivered_line_once(spark, tmp_path):
    # Made-up lines: a bad one that came twice, and one without an id.
    lines = [("1", "10", "2024-01-01", "5.00", "debit"), *[("1", "10", "2024-01-01", " bad", "debit")] * 2,
             ("NA", "10", "2024-01-01", "5.00", "debit")]
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    delivery(spark, lines, T[0]).write.parquet(landing)
    query = D.start_staging(D.delivery_stream(spark, landing), table, str(tmp_path / "cp"))
    query.awaitTermination()
    assert [(r.transaction_id, r.amount) for r in D.staged_table(spark, table).collect()] == [(1, Decimal("5.00"))]
    assert sorted(tuple(r) for r in D.quarantined(spark, table).collect()) == [
        ("transactions", "1", "amount", " bad"), ("transactions", "1", "amount", " bad"),
        ("transactions", "NA", "transaction_id", "NA")]
    assert sum(p.numInputRows for p in query.recentProgress) == len(lines)


def test_streaming_metrics_follow_corrections(spark, tmp_path):
    def start(landing, table, cp):
        valid = D.valid_stream(D.delivery_stream(spark, landing))
        return [D.start_running_totals(valid, table, cp, D.MONTHLY | D.BALANCES)]
    table = run_in_groups(spark, tmp_path, start)
    got = sorted(D.monthly_metrics_view(D.read_running_totals(spark, table, "monthly")).collect())
    expected = sorted(reports.monthly_metrics(staging.stage_transactions(all_lines(spark))).collect())
    assert got == expected
    jan = {r.month: r for r in got}["2024-01"]
    assert jan.total_amount == Decimal("13307.50"), "the correction of id 2 replaced 20000.00"
    balances = D.balances_view(D.read_running_totals(spark, table, "balances").where("account_id IS NOT NULL"))
    assert sorted(balances.collect()) == sorted(reports.final_balances(staging.stage_transactions(all_lines(spark))).collect())
    assert 9007199254740993 in [r.account_id for r in balances.collect()], "large ids stay exact"


def test_watermark_sets_aside_late_lines(spark, tmp_path):
    def start(landing, table, cp):
        valid, late = D.on_time_split(D.valid_stream(D.delivery_stream(spark, landing)))
        return [D.start_late_lines(late, table, cp + "/late"),
                D.start_running_totals(valid, table, cp + "/m", D.MONTHLY)]
    table = run_in_groups(spark, tmp_path, start)
    months = {r.month: r for r in D.monthly_metrics_view(D.read_running_totals(spark, table, "monthly")).collect()}
    # November 2023 closed on 2024-01-01 00:00; every line of transaction 3 arrived after that.
    assert "2023-11" not in months
    late = spark.read.parquet(table + "/late").select("transaction_id").distinct().collect()
    assert [r[0] for r in late] == [3]


def test_alerts_fire_once_at_first_sighting(spark, tmp_path):
    def start(landing, table, cp):
        return [D.start_alerts(D.valid_stream(D.delivery_stream(spark, landing)), table, cp)]
    table = run_in_groups(spark, tmp_path, start)
    alerts = {r.transaction_id: (r.amount, r.extracted_at) for r in D.read_alerts(spark, table).collect()}
    assert alerts == {2: (Decimal("20000.00"), T[0]), 3: (Decimal("15000.00"), T[2]),
                      7: (Decimal("12000.00"), T[1])}


def test_small_delivery_reads_only_the_parts_it_touches(spark, tmp_path):
    versions = tmp_path / "versions"
    history = delivery(spark, [(str(i), "1", "2024-01-01", "5", "debit") for i in range(400)], T[0])
    typed = staging.stage_transactions(history.withColumn("extracted_at", F.col("extracted_at").cast("timestamp")))
    D.store_versions(typed, str(versions), 0)
    correction = typed.where("transaction_id = 7").withColumn("amount", F.lit(Decimal("9.00"))).withColumn("extracted_at", F.lit(T[1]))
    touched = spark.range(7, 8).select(F.pmod(F.xxhash64("id"), F.lit(D.ID_PARTS))).first()[0]
    for part in (versions / "batch=0").glob("part=*/*.parquet"):
        if part.parent.name != f"part={touched}":
            part.write_bytes(b"deliberately no Parquet: reading it fails")
            part.with_name(f".{part.name}.crc").unlink()
    changes = D.version_changes(D.store_versions(correction, str(versions), 1), 1).collect()
    assert sorted((r.sign, r.transaction_id, r.amount) for r in changes) == [(-1, 7, Decimal("5.00")), (1, 7, Decimal("9.00"))]


def test_only_repeated_transactions_are_compared_with_earlier_lines(spark, tmp_path):
    def lines(ids, amount, at):
        made_up = delivery(spark, [(str(i), "1", "2024-01-01", amount, "debit") for i in ids], at)
        return staging.stage_transactions(made_up.withColumn("extracted_at", F.col("extracted_at").cast("timestamp")))
    D.store_versions(lines(range(40), "5", T[0]), str(tmp_path / "versions"), 0)
    stored = D.store_versions(lines(range(38, 80), "9", T[1]), str(tmp_path / "versions"), 1)
    repeated = D.repeated_ids(stored, 1)
    assert sorted(r[0] for r in repeated.collect()) == [38, 39]
    expected = [(-1, i, Decimal(5)) for i in (38, 39)] + [(1, i, Decimal(9)) for i in range(38, 80)]
    for given in (None, repeated):
        changes = D.version_changes(stored, 1, given).collect()
        assert sorted((r.sign, r.transaction_id, r.amount) for r in changes) == expected


def test_versions_are_stored_from_checked_lines_without_the_bad_ones(spark, tmp_path):
    made_up = delivery(spark, [("1", "1", "2024-01-01", "5", "debit"), ("1", "1", "2024-01-01", "bad", "debit"),
                               ("2", "1", "no date", "5", "debit"), ("NA", "1", "2024-01-01", "5", "debit")], T[0])
    checked = D.checked_stream(made_up.withColumn("extracted_at", F.col("extracted_at").cast("timestamp")))
    stored = D.store_versions(checked, str(tmp_path / "versions"), 0)
    assert [(r.transaction_id, r.amount) for r in stored.collect()] == [(1, Decimal("5.00"))]
