"""Loading any CSV files as typed tables.

Values may be quoted and then hold commas, quotes and line breaks.  Headers and values lose outer spaces and
tabs, and empty text and ``NA`` become null.  What a column holds decides its type: ``bigint`` if all values are
whole numbers of 64 bits, ``double`` if all are numbers, else ``string``; a column without values is a string.

One pass over the text finds the types of all columns.  The tables returned are plain DataFrames over the files:
store them (:func:`ledgerlake.sources.sinks.write_named_tables`) if they are read more than a few times.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.cleaning import blank_to_null
from ledgerlake.operators.quality import infer_column_types
from ledgerlake.sources.extracts import MALFORMED, open_extract, trim_headers

_TYPES = {"long": "bigint", "double": "double", "string": "string"}


@dataclass
class LoadedTables:
    """Typed tables under the names they were asked for, and the names whose files don't exist."""

    tables: dict[str, DataFrame]
    missing: list[str]


def _raw_text(spark: SparkSession, name: str, path: str | list[str], one_line_records: bool) -> DataFrame | None:
    try:
        raw = open_extract(spark, path, "csv", multi_line=not one_line_records)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return trim_headers(raw.drop(MALFORMED), name)


def load_typed_csv(spark: SparkSession, paths: Mapping[str, str | list[str]], one_line_records: bool = False) -> LoadedTables:
    """Load each name's file, folder or list of files with a header line; a missing one doesn't stop the others.

    A file whose values may hold line breaks has to be read by one task.  ``one_line_records`` says that none
    does, so that large files are split.  A line with too few values gets nulls.
    """
    found = {name: _raw_text(spark, name, path, one_line_records) for name, path in paths.items()}
    # Headers may hold dots or backticks, so columns are known by their position until they are typed.
    raws = {name: raw.toDF(*[f"c{i}" for i in range(len(raw.columns))]) for name, raw in found.items() if raw is not None}
    types = {(r.table_name, r.column_name): _TYPES[r.inferred_type] for r in infer_column_types(raws).collect()} if raws else {}
    tables = {name: raw.select(*[_typed(c, types[name, c]) for c in raw.columns]).toDF(*found[name].columns) for name, raw in raws.items()}
    return LoadedTables(tables, [name for name, raw in found.items() if raw is None])


def _typed(column: str, to: str) -> Column:
    value = blank_to_null(column)
    return value if to == "string" else value.cast(to)


def column_report(spark: SparkSession, loaded: LoadedTables) -> DataFrame:
    """Type, lines, non-null and distinct values of each loaded column, and one row for each missing table."""
    schema = ("table_name string, status string, column_name string, column_type string, lines bigint, "
              "filled_values bigint, distinct_values bigint")
    out = spark.createDataFrame([(name, "missing", None, None, None, None, None) for name in loaded.missing], schema)
    for name, table in loaded.tables.items():
        known = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
        counts = known.agg(F.count(F.lit(1)).alias("lines"), *[F.count(c).alias(f"filled_{c}") for c in known.columns],
                           *[F.count_distinct(c).alias(f"distinct_{c}") for c in known.columns])
        rows = [F.struct(F.lit(label).alias("column_name"), F.lit(kind).alias("column_type"), F.col("lines"),
                         F.col(f"filled_{c}").alias("filled_values"), F.col(f"distinct_{c}").alias("distinct_values"))
                for label, (c, kind) in zip(table.columns, known.dtypes)]
        out = out.unionByName(counts.select(F.lit(name).alias("table_name"), F.lit("loaded").alias("status"), F.inline(F.array(*rows))))
    return out
