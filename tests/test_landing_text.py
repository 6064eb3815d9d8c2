"""Landing text that is easily lost: quoted line breaks, broken lines, padded headers."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.cleaning import parse_column
from ledgerlake.operators import staging
from ledgerlake.plans import catalog
from ledgerlake.sources.extracts import MALFORMED, extract_path, read_extract, spread_splits


def test_quoted_line_breaks_survive_and_broken_lines_are_quarantined(spark, tmp_path):
    # Customers made up for this test.
    path = tmp_path / "customer_extract.csv"
    path.write_text('"customer_id","name","email","join_date"\n'
                    '"11","Ada\nExample","ada@example.com","2020-01-02"\n'
                    '"12","Too Short"\n'
                    '"13","Too","long@example.com","2020-01-03","more"\n'
                    '"14","Bob","bob@example.com","2020-01-04"\n')
    raw = read_extract(spark, str(path), malformed=True)
    staged = {r.customer_id: (r.name, r.email, str(r.join_date)) for r in staging.stage_customers(raw).collect()}
    assert staged == {11: ("Ada\nExample", "ada@example.com", "2020-01-02"), 14: ("Bob", "bob@example.com", "2020-01-04")}
    bad = staging.quarantine_rows(raw, schemas.CUSTOMERS).where(F.col("column_name") == MALFORMED).collect()
    assert sorted(r.record_id for r in bad) == ["12", "13"]
    assert all("Too" in r.raw_value for r in bad)


@pytest.mark.parametrize("kind, text", [(schemas.LONG, "12"), (schemas.MONEY, "12.50"), (schemas.DATE_ISO, "2020-01-02"), (schemas.DATE_DMY, "02/01/2020")])
def test_value_ending_in_a_line_break_is_bad(spark, kind, text):
    typed, bad = parse_column("v", kind)
    rows = spark.createDataFrame([(1, text), (2, text + "\n")], "i int, v string").select("i", typed.alias("t"), bad.alias("bad")).orderBy("i").collect()
    assert rows[0].t is not None and not rows[0].bad
    assert rows[1].t is None and rows[1].bad


def test_header_query_returns_names_as_delivered(spark, tmp_path):
    for layout in schemas.LAYOUTS.values():
        names = [f" {name}  " for name, _ in layout.columns]
        spark.createDataFrame([tuple("x" for _ in names)], names).write.parquet(extract_path(str(tmp_path), layout))
    rows = catalog.clean_headers(spark, str(tmp_path)).collect()
    assert rows and all(r.raw_name == f" {r.clean_name}  " for r in rows)


def test_spellings_read_one_column_of_each_extract(spark, data_root):
    plan = catalog.category_spellings(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all(r in ("account_type:string", "transaction_type:string") for r in read)


@pytest.mark.parametrize("splits", [1, 16])
def test_large_extract_is_dealt_into_more_parts_than_cores(spark, splits):
    """The size of a part must not grow with the extract."""
    cores = spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(4 * cores), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        lines = spark.range(0, 20_000, 1, splits).select(F.col("id").cast("string").alias("line"))
        parts = spread_splits(lines).select(F.spark_partition_id().alias("part")).distinct().count()
        assert parts == 4 * cores
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
