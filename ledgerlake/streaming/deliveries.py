"""Streaming jobs that keep staged transactions and their reports current from deliveries.

A *delivery* is a set of transaction extract lines sharing one ``extracted_at``; deliveries land
as Parquet (or CSV) files in a landing folder, which is read with Spark's file stream source.
Progress lives in the query's checkpoint folder, so a stopped job resumes where it left off.

Sinks are written with ``foreachBatch`` into folders named by batch id and replaced whole when a
batch is retried, so a retried or resumed batch never counts twice:

- ``changes/batch=<id>``: the valid lines of the batch, reduced to the latest line per id, and its bad lines, marked;
  the staged table is the latest valid line per id over all changes (:func:`staged_table`).
- ``quarantine/batch=<id>``: the bad values of the batch.
- ``alerts/batch=<id>``: first high-risk sighting per transaction.
- ``versions/batch=<id>/part=<hash>``: the latest valid line per id of the batch, kept for the running reports.
- ``repeated/batch=<id>``: the ids of the batch that earlier batches brought too.
- ``<report>/batch=<id>``: what the batch adds to and takes from each key of a running report.

A correction must take the *previous* version of its transaction out of monthly totals and
balances.  :func:`version_changes` compares a batch with the stored versions of the same ids and gives
``-1`` for the version it replaces and ``+1`` for the new one; the sums of the signed rows are
exact totals.  No batch rewrites what an earlier one wrote.  Versions are stored by a hash of the id, and a
batch reads only the parts that its own ids fall into.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas
from ledgerlake.functions.numbers import half_even_mean
from ledgerlake.operators.staging import clean_lines, latest_per_key, quarantine_rows, typed_lines, VALID

#: Text layout of a transaction extract file.
RAW_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in schemas.TRANSACTIONS.names[:-1]]
    + [T.StructField("extracted_at", T.TimestampNTZType())])


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def delivery_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw transaction lines of the files arriving in ``landing_dir``, as a streaming DataFrame."""
    reader = spark.readStream.schema(RAW_TRANSACTION_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("quote", '"').option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(landing_dir)
    return lines.withColumn("extracted_at", F.col("extracted_at").cast("timestamp"))


def _run(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- staged transactions ------------------------------------------------------------------------

def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def reduced_lines(batch: DataFrame) -> DataFrame:
    """The latest valid line per id of a raw batch and, apart from them, its bad lines as they were delivered.

    ``rejected`` holds a bad line and ``times`` how often it came; both are null for valid lines.  Both kinds of
    lines leave in one pass, so that each line is read and parsed once.
    """
    layout = schemas.TRANSACTIONS
    given = batch.withColumn("rejected", F.struct(*batch.columns))
    lines = typed_lines(given, replace(layout, columns=(*layout.columns, ("rejected", schemas.PASS))))
    fields = ["extracted_at", *[c for c in layout.names if c not in (layout.key, "extracted_at")]]
    rows = (lines.withColumn("rejected", F.when(~F.col(VALID), F.col("rejected"))).groupBy(layout.key, "rejected")
            .agg(F.max(F.struct(*fields)).alias("_line"),
                 F.when(F.col("rejected").isNotNull(), F.count("*")).alias("times")))
    return rows.select(layout.key, "_line.*", "rejected", "times").select(*layout.names, "rejected", "times")


def start_staging(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                  trigger_once: bool = True) -> StreamingQuery:
    """Stage each micro-batch: append the latest valid line per id and quarantine bad values."""
    layout = schemas.TRANSACTIONS

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = _join(table_dir, "changes", f"batch={batch_id}")
        reduced = reduced_lines(batch)
        _write_batch(reduced, changes)
        rejected = (batch.sparkSession.read.schema(reduced.schema).parquet(changes).where(F.col("times").isNotNull())
                    .select(F.inline(F.expr("array_repeat(rejected, int(times))"))))
        _write_batch(quarantine_rows(rejected, layout), _join(table_dir, "quarantine", f"batch={batch_id}"))

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger_once)


def staged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current staged transactions: the latest line per id over all applied batches."""
    layout = schemas.TRANSACTIONS
    # The schema is given, since batches stored without bad lines may lack ``times``.
    stored = T.StructType([*(_CHANGES_SCHEMA[name] for name in layout.names), T.StructField("times", T.LongType())])
    valid = spark.read.schema(stored).parquet(_join(table_dir, "changes")).where(F.col("times").isNull())
    return latest_per_key(valid.select(*layout.names), layout.key, "extracted_at")


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(_join(table_dir, "quarantine")).drop("batch")


# --- running reports ----------------------------------------------------------------------------

#: Running reports: name to the SQL expression of their key.
MONTHLY = {"monthly": "date_format(date, 'yyyy-MM') AS month"}
BALANCES = {"balances": "account_id"}

_CHANGES_SCHEMA = T.StructType([
    *[T.StructField(n, t) for n, t in [
        ("transaction_id", T.LongType()), ("account_id", T.LongType()), ("date", T.DateType()),
        ("amount", T.DecimalType(18, 2)), ("transaction_type", T.StringType()),
        ("source_file", T.StringType()), ("extracted_at", T.TimestampType())]],
    T.StructField("batch", T.LongType()), T.StructField("part", T.IntegerType())])

#: Parts that stored versions are dealt into.  A table folder must keep the number it began with.
ID_PARTS = 64


def store_versions(batch: DataFrame, versions_dir: str, batch_id: int) -> DataFrame:
    """Store the latest line per id of a batch; return all versions stored in the parts that it touches.

    A batch with a ``valid`` column may hold bad lines; they are left out.
    """
    spark, key = batch.sparkSession, schemas.TRANSACTIONS.key
    # Lines are dealt out by part before they are reduced: all lines of an id share a part, so one shuffle does for both.
    part = F.pmod(F.xxhash64(key), F.lit(ID_PARTS)).cast("int")
    dealt = batch.where(F.col(key).isNotNull()).withColumn("part", part).repartition("part")
    latest = latest_per_key(dealt, ("part", key), "extracted_at", valid=VALID if VALID in batch.columns else None)
    path = _join(versions_dir, f"batch={batch_id}")
    latest.write.mode("overwrite").partitionBy("part").parquet(path)
    stored = spark.read.schema(_CHANGES_SCHEMA).parquet(versions_dir)
    touched = [r.part for r in stored.where(F.col("batch") == batch_id).select("part").distinct().collect()]
    return stored.where(F.col("part").isin(touched)).drop("part")


def repeated_ids(changes: DataFrame, batch_id: int) -> DataFrame:
    """Ids of batch ``batch_id`` that earlier batches brought too."""
    key = schemas.TRANSACTIONS.key
    earlier = changes.where(F.col("batch") < batch_id).select(key)
    return changes.where(F.col("batch") == batch_id).select(key).join(earlier, key, "left_semi")


def version_changes(changes: DataFrame, batch_id: int, repeated: DataFrame | None = None) -> DataFrame:
    """Signed versions of the transactions whose current version batch ``batch_id`` replaces.

    ``changes`` holds the staged columns and ``batch``, one line per id and batch.  The current
    version is the latest line, with ties broken as in staging.  Each id that changes gives ``-1``
    with its version from earlier batches, if any, and ``+1`` with the new one.

    Only :func:`repeated_ids` are compared with earlier lines.  They are few as a rule: a caller that has
    stored them passes them as ``repeated``, and Spark then need not shuffle all lines to find theirs.
    """
    key, *others = schemas.TRANSACTIONS.names
    fields = ["extracted_at", *[c for c in others if c != "extracted_at"]]
    repeated = repeated_ids(changes, batch_id) if repeated is None else repeated
    first = changes.where(F.col("batch") == batch_id).join(repeated, key, "left_anti")
    touched = changes.where(F.col("batch") <= batch_id).join(repeated, key, "left_semi")
    line = F.struct(*fields)
    versions = touched.groupBy(key).agg(F.max(F.when(F.col("batch") < batch_id, line)).alias("old"),
                                        F.max(line).alias("new"))
    signed = [F.struct(F.lit(sign).alias("sign"), *[F.col(version)[c].alias(c) for c in fields])
              for sign, version in ((-1, "old"), (1, "new"))]
    replaced = versions.where(~F.col("old").eqNullSafe(F.col("new"))).select(key, F.inline(F.array(*signed)))
    return replaced.unionByName(first.select(key, F.lit(1).alias("sign"), *fields))


def start_running_totals(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                         reports: dict[str, str], trigger_once: bool = True) -> StreamingQuery:
    """Keep totals per key of each report in ``reports`` (name to key expression) from typed lines.

    ``lines`` are those of :func:`checked_stream` or :func:`valid_stream`; only valid ones count.

    One job keeps all reports of a table folder: it stores the versions that they share there.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = store_versions(batch, _join(table_dir, "versions"), batch_id)
        repeated = _join(table_dir, "repeated", f"batch={batch_id}")
        _write_batch(repeated_ids(changes, batch_id), repeated)
        signed = version_changes(changes, batch_id, batch.sparkSession.read.parquet(repeated))
        amount = F.when(F.col("sign") < 0, -F.col("amount")).otherwise(F.col("amount"))
        for name, key in reports.items():
            _write_batch(signed.groupBy(F.expr(key)).agg(
                F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("total"),
                F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
                F.sum("sign").alias("rows")), _join(table_dir, name, f"batch={batch_id}"))

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger_once)


def read_running_totals(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Key, total, number of amounts and number of rows of a running report, over all batches."""
    parts = spark.read.parquet(_join(table_dir, name)).drop("batch")
    return parts.groupBy(parts.columns[0]).agg(
        F.sum("total").cast("decimal(28,2)").alias("total"), F.sum("amounts").alias("amounts"),
        F.sum("rows").alias("rows")).where(F.col("rows") > 0)


def monthly_metrics_view(totals: DataFrame) -> DataFrame:
    """Monthly metrics (as :func:`ledgerlake.operators.reports.monthly_metrics`) from totals."""
    return totals.select("month", F.col("total").alias("total_amount"),
                         half_even_mean(F.col("total"), F.col("amounts")).alias("average_amount"),
                         F.col("amounts").cast("bigint").alias("transaction_count"))


def balances_view(totals: DataFrame) -> DataFrame:
    """Per-account totals (as :func:`ledgerlake.operators.reports.final_balances`)."""
    return totals.select("account_id", F.col("total").alias("cumulative_balance"))


def checked_stream(lines: DataFrame) -> DataFrame:
    """All typed lines of a raw delivery stream with their ``valid`` flag.

    Running totals take these: filtering by the flag before a shuffle makes Spark parse each line twice.
    """
    return typed_lines(lines, schemas.TRANSACTIONS)


def valid_stream(lines: DataFrame) -> DataFrame:
    """Typed valid lines of a raw delivery stream."""
    return clean_lines(lines, schemas.TRANSACTIONS).where(F.col(VALID)).select(*schemas.TRANSACTIONS.names)


def month_close(date_col) -> Column:
    """Start of the 31st day after the month's last day: the month's lines must arrive before it."""
    return F.date_add(F.last_day(date_col), 31).cast("timestamp")


def on_time_split(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dated valid lines split into (on time, late) against their month's close."""
    dated = valid.where(F.col("date").isNotNull())
    on_time = F.col("extracted_at") < month_close(F.col("date"))
    return dated.where(on_time), dated.where(~on_time)


def start_late_lines(late: DataFrame, table_dir: str, checkpoint_dir: str,
                     trigger_once: bool = True) -> StreamingQuery:
    """Record lines that arrived after their month closed, per batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, _join(table_dir, "late", f"batch={batch_id}"))

    writer = late.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger_once)


# --- alerts -------------------------------------------------------------------------------------

ALERT_SCHEMA = "transaction_id long, account_id long, amount decimal(18,2), extracted_at timestamp"


def high_risk_alerts(valid: DataFrame, threshold=10000) -> DataFrame:
    """Earliest line per transaction with an amount strictly above ``threshold``.

    Equal times resolve to the smallest account (a missing one last), then the smallest amount.
    """
    first = F.min(F.struct("extracted_at", F.col("account_id").isNull().alias("_unknown"), "account_id", "amount"))
    return (valid.where(F.col("amount") > F.lit(threshold)).groupBy("transaction_id").agg(first.alias("_line"))
            .select("transaction_id", "_line.account_id", "_line.amount", "_line.extracted_at"))


def start_alerts(valid: DataFrame, table_dir: str, checkpoint_dir: str, threshold=10000,
                 trigger_once: bool = True) -> StreamingQuery:
    """Write an alert the first time that a transaction exceeds ``threshold``; none is withdrawn."""
    root = _join(table_dir, "alerts")
    # An empty first part, so that the folder can be read before any alert.
    valid.sparkSession.createDataFrame([], ALERT_SCHEMA).write.mode("ignore").parquet(_join(root, "batch=-1"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = (batch.sparkSession.read.schema(ALERT_SCHEMA + ", batch long").parquet(root)
                   .where(F.col("batch") < batch_id).select("transaction_id"))
        _write_batch(high_risk_alerts(batch, threshold).join(earlier, "transaction_id", "left_anti"),
                     _join(root, f"batch={batch_id}"))

    writer = valid.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger_once)


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(_join(table_dir, "alerts")).drop("batch")
