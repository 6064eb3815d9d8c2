"""Reading landing extracts.

A landing extract is delivered either as quoted CSV or as Parquet holding the same text.  It is
always read with every value as text, exactly as delivered: padding inside quotes is kept and
nothing is inferred, so the strict parsers in :mod:`ledgerlake.functions.cleaning` see the raw
values.  Column names are trimmed on read (:func:`trim_headers`).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # A quoted value may hold line breaks.
    "multiLine": "true",
    # Keep the text exactly as delivered; trimming is the parsers' job.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
}

#: Holds the whole text of a CSV line with too few or too many values; null on all other lines.
MALFORMED = "_malformed_line"


class ColumnNameCollision(ValueError):
    """Two column names of one table are equal once trimmed."""


def clean_name(name: str) -> str:
    return name.strip()


def trim_headers(df: DataFrame, table_name: str = "table") -> DataFrame:
    """Rename every column to its trimmed name; raise if two trimmed names collide."""
    cleaned = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, cleaned):
        if new in seen:
            raise ColumnNameCollision(
                f"{table_name}: columns {seen[new]!r} and {raw!r} both trim to {new!r}")
        seen[new] = raw
    if cleaned == df.columns:
        return df
    return df.toDF(*cleaned)


def header_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, raw name and trimmed name.

    Raises :class:`ColumnNameCollision` before returning anything if a table's trimmed names
    collide.  Only schemas are read; no data is scanned.
    """
    rows = []
    for name, df in tables.items():
        trim_headers(df, name)
        for pos, raw in enumerate(df.columns, start=1):
            rows.append((name, pos, raw, clean_name(raw)))
    schema = "table_name string, position int, raw_name string, clean_name string"
    return spark.createDataFrame(rows, schema)


def _guess_format(path: str) -> str:
    p = path.rstrip("/").lower()
    if p.endswith(".csv") or p.endswith(".csv.gz"):
        return "csv"
    return "parquet"


def spread_splits(df: DataFrame) -> DataFrame:
    """Redistribute a scan into parts of a size that does not grow with the extract.

    Parsing landing text is the costly part of staging; an extract delivered as one large
    unsplittable file (one Parquet row group, one compressed CSV) would otherwise be parsed by a
    single task.  Landing text also compresses so well that one split of usual size holds millions
    of lines, too many for a task that sorts or groups them.  Spark chooses the number of parts.
    """
    # Hash of the whole line: balanced and deterministic on retries, without the local sort
    # that Spark adds before a round-robin redistribution.
    return df.repartition(F.xxhash64(*df.columns))


def open_extract(spark: SparkSession, path: str | list[str], fmt: str | None = None, multi_line: bool = True) -> DataFrame:
    """One landing extract with its column names as delivered; CSV gets a ``MALFORMED`` column.

    Without ``multi_line``, no CSV value may hold a line break, and large files are split.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if (fmt or _guess_format(paths[0])) != "csv":
        return spark.read.parquet(*paths)
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    schema = T.StructType([*reader.csv(paths).schema.fields, T.StructField(MALFORMED, T.StringType())])
    return reader.schema(schema).option("columnNameOfCorruptRecord", MALFORMED).csv(paths)


def read_extract(spark: SparkSession, path: str | list[str], fmt: str | None = None,
                 spread: bool = True, malformed: bool = False) -> DataFrame:
    """Read one landing extract (one path or many files) as all-text columns with trimmed names.

    ``fmt`` is ``csv`` or ``parquet``; by default it follows the file suffix.  Non-text Parquet
    columns (delivery metadata such as ``extracted_at``) keep their type.  The scan is spread first
    (:func:`spread_splits`) unless ``spread`` is false, which suits readers of few columns.  With
    ``malformed``, CSV lines keep their ``MALFORMED`` column, by which staging quarantines broken lines.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = trim_headers(open_extract(spark, paths, fmt), os.path.basename(paths[0].rstrip("/")))
    if not malformed:
        df = df.drop(MALFORMED)
    # Parquet extracts may carry timestamps without zone; expose them as session timestamps.
    casts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            casts.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            casts.append(F.col(field.name))
    df = df.select(*casts)
    return spread_splits(df) if spread else df


def read_extract_if_present(spark: SparkSession, path: str,
                            fmt: str | None = None, spread: bool = True) -> DataFrame | None:
    """Like :func:`read_extract`, returning ``None`` when the path does not exist."""
    try:
        return read_extract(spark, path, fmt, spread)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def extract_path(landing_dir: str, layout_or_name, suffix: str = ".parquet") -> str:
    """Conventional location of an extract in a landing folder: ``<dir>/<extract><suffix>``."""
    name = layout_or_name.extract if isinstance(layout_or_name, schemas.ExtractLayout) else layout_or_name
    return f"{landing_dir.rstrip('/')}/{name}{suffix}"


def load_landing(spark: SparkSession, landing_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The three landing extracts of a folder, keyed by staged table name."""
    suffix = ".csv" if fmt == "csv" else ".parquet"
    return {
        name: read_extract(spark, extract_path(landing_dir, layout, suffix), fmt, malformed=True)
        for name, layout in schemas.LAYOUTS.items()
    }
