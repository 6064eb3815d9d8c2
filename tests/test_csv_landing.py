"""Staging quoted CSV extracts gives the same tables as staging the same text from Parquet."""

import os

import pytest

from ledgerlake import schemas
from ledgerlake.plans import jobs
from ledgerlake.sources.extracts import extract_path


@pytest.fixture(scope="module")
def csv_landing(spark, data_root, tmp_path_factory):
    source = os.path.join(data_root, "odd")
    landing = tmp_path_factory.mktemp("csv-landing")
    for layout in schemas.LAYOUTS.values():
        df = spark.read.parquet(extract_path(source, layout))
        (df.write.option("header", "true").option("quoteAll", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .csv(extract_path(str(landing), layout, ".csv")))
    return source, str(landing)


def test_csv_and_parquet_landing_stage_identically(spark, csv_landing, tmp_path):
    source, landing = csv_landing
    from_csv = jobs.landing_to_staging(spark, landing, str(tmp_path / "csv"), fmt="csv")
    from_parquet = jobs.landing_to_staging(spark, source, str(tmp_path / "parquet"))
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())
    for name in schemas.LAYOUTS:
        a = spark.read.parquet(str(tmp_path / "csv" / name))
        b = spark.read.parquet(str(tmp_path / "parquet" / name))
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
