"""Exact running sums that stay balanced when one group holds a large share of the rows.

A window ``PARTITION BY account ORDER BY ...`` runs each account in a single task, so an account
holding a tenth of all transactions would put a tenth of the data through one task.  Instead the
rows are range-partitioned on ``(group, order...)`` (Spark samples the keys, so a hot group is
split across many contiguous segments), and the sum is assembled in three balanced steps:

1. running sum inside each (segment, group) piece;
2. total of each piece, and per piece the sum of the totals of its group's earlier segments.  Segments
   follow each other, so only the first group of a segment can have begun in an earlier one: there is at
   most one such sum per segment, however many groups or rows there are;
3. these few sums sent to all tasks and added, so that the rows are not shuffled again.

The range-partitioned rows are checkpointed to the session's checkpoint folder first, so segment
numbers stay fixed even if a stage is recomputed after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root

SEGMENT = "_segment"


def running_sum(df: DataFrame, group: str, order: list[str], value: str, out: str,
                segments: int | None = None, result_type: str = "decimal(28,2)") -> DataFrame:
    """Add ``out``: sum of non-null ``value`` over rows of the same ``group`` up to this row.

    Rows are ordered by ``order`` (which must be unique within a group).  A row whose own
    ``value`` is null gets a null ``out``; later rows continue the sum.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.where(F.col(group).isNotNull()).repartitionByRange(n, group, *order)
              .withColumn(SEGMENT, F.spark_partition_id())
              .checkpoint(eager=True))

    piece = Window.partitionBy(SEGMENT, group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(piece))

    totals = ranged.groupBy(group, SEGMENT).agg(F.coalesce(F.sum(value), F.lit(0)).alias("_piece_total"))
    earlier = Window.partitionBy(group).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    carried = (totals.select(group, SEGMENT, F.sum("_piece_total").over(earlier).alias("_offset"))
               .where(F.col("_offset").isNotNull()))

    joined = local.join(F.broadcast(carried), [group, SEGMENT], "left")
    running: Column = F.when(F.col(value).isNotNull(),
                             (F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0))).cast(result_type))
    return joined.withColumn(out, running).drop("_local", "_offset", SEGMENT)
