"""CSV files of any names and columns become typed tables."""

import pytest

from ledgerlake.sources.extracts import ColumnNameCollision
from ledgerlake.sources.typed_csv import column_report, load_typed_csv

STOCK = '''"item no", price.net ,"note","empty",code
"7","1.50","said ""hello"", then left","",007
" 07 ",2,"two
lines",NA,x
,-3e2,"	padded	"," ",NA
9223372036854775807,.5,"comma, inside",,A
'''


@pytest.fixture
def files(tmp_path):
    (tmp_path / "stock.csv").write_text(STOCK)
    (tmp_path / "big.csv").write_text("n\n1\n9223372036854775808\n")
    (tmp_path / "header.csv").write_text("a,b\n")
    return {"stock": str(tmp_path / "stock.csv"), "gone": str(tmp_path / "gone.csv"), "big": str(tmp_path / "big.csv"),
            "header only": str(tmp_path / "header.csv")}


def test_tables_are_typed_and_missing_files_are_named(spark, files):
    loaded = load_typed_csv(spark, files)
    assert loaded.missing == ["gone"] and list(loaded.tables) == ["stock", "big", "header only"]
    assert loaded.tables["stock"].dtypes == [("item no", "bigint"), ("price.net", "double"), ("note", "string"), ("empty", "string"), ("code", "string")]
    assert [tuple(r) for r in loaded.tables["stock"].collect()] == [
        (7, 1.5, 'said "hello", then left', None, "007"), (7, 2.0, "two\nlines", None, "x"), (None, -300.0, "padded", None, None),
        (9223372036854775807, 0.5, "comma, inside", None, "A")]
    assert loaded.tables["big"].dtypes == [("n", "double")]
    assert loaded.tables["header only"].dtypes == [("a", "string"), ("b", "string")]


def test_report_counts_converted_values(spark, files):
    rows = {(r.table_name, r.column_name): tuple(r)[1:2] + tuple(r)[3:] for r in column_report(spark, load_typed_csv(spark, files)).collect()}
    assert rows["stock", "item no"] == ("loaded", "bigint", 4, 3, 2)
    assert rows["stock", "empty"] == ("loaded", "string", 4, 0, 0)
    assert rows["gone", None] == ("missing", None, None, None, None)
    assert rows["header only", "b"] == ("loaded", "string", 0, 0, 0)
    assert len(rows) == 9


def test_folder_of_files_and_large_files_without_line_breaks(spark, tmp_path):
    spark.range(5000).selectExpr("id", "concat('t ', id) AS t").repartition(3).write.option("header", True).csv(str(tmp_path / "many"))
    for one_line in (True, False):
        table = load_typed_csv(spark, {"many": str(tmp_path / "many")}, one_line_records=one_line).tables["many"]
        assert table.dtypes == [("id", "bigint"), ("t", "string")]
        assert table.selectExpr("count(*)", "sum(id)").first() == (5000, 12497500)


def test_names_that_collide_once_trimmed(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("a, a\n1,2\n")
    with pytest.raises(ColumnNameCollision):
        load_typed_csv(spark, {"twice": str(tmp_path / "twice.csv")})


def test_nothing_to_load(spark, tmp_path):
    loaded = load_typed_csv(spark, {"gone": str(tmp_path / "gone.csv")})
    assert loaded.tables == {} and column_report(spark, loaded).count() == 1
