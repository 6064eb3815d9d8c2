"""Parquet sinks for staged and transformed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, compression: str = "snappy",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing an earlier copy; returns the path."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_report(df: DataFrame, path: str, labels: dict[str, str] | None = None,
                 compression: str = "snappy") -> str:
    """Write a report, renaming columns to their display labels (which may contain spaces)."""
    if labels:
        df = df.select(*[df[c].alias(labels.get(c, c)) for c in df.columns])
    return write_table(df, path, compression)


def read_report(spark: SparkSession, path: str, labels: dict[str, str] | None = None) -> DataFrame:
    """Read a report written by :func:`write_report`, mapping display labels back to names."""
    df = spark.read.parquet(path)
    if labels:
        back = {v: k for k, v in labels.items()}
        df = df.select(*[df[f"`{c}`"].alias(back.get(c, c)) for c in df.columns])
    return df


def write_named_tables(tables: dict[str, DataFrame], out_dir: str,
                       suffix: str = "_cleaned.parquet") -> dict[str, str]:
    """Write each table as ``<out_dir>/<name><suffix>``, replacing earlier copies.

    Tables are keyed by name, so a table that could not be loaded never shifts the names of the
    others.  Returns name to path.
    """
    paths = {}
    for name, df in tables.items():
        paths[name] = write_table(df, f"{out_dir.rstrip('/')}/{name}{suffix}")
    return paths
