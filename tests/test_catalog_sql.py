"""Each catalog query agrees with its independent SQL statement (DuckDB) on real landing folders."""

import os

import duckdb
import pytest

from ledgerlake.plans import catalog
from ledgerlake.plans.catalog_sql import CATALOG_SQL
from .compare import duckdb_rows, first_difference, spark_rows

TABLES = ("customer_extract", "account_extract", "transaction_extract", "lineitem", "orders", "part", "customer")


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=_folders(), ids=lambda p: os.path.basename(p))
def landing(request):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{request.param}/{t}.parquet')")
    yield request.param, con
    con.close()


@pytest.mark.parametrize("name", sorted(CATALOG_SQL))
def test_query_matches_sql(spark, landing, name):
    folder, con = landing
    df = getattr(catalog, name)(spark, folder)
    names, expected = duckdb_rows(con, CATALOG_SQL[name])
    assert df.columns == names
    diff = first_difference(spark_rows(df), expected)
    assert diff is None, diff
