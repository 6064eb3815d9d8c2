"""Session and scratch-location helpers.

Jobs never invent machine-local folders on a cluster: durable intermediate data goes under the
shared folder the cluster names in ``spark.checkpoint.dir``, or else under Spark's warehouse folder.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every ledgerlake session wants: adaptive execution (coalescing small shuffles and
#: splitting skewed join partitions), UTC dates, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.compression.codec": "snappy",
}

#: Optional setting naming the root folder for job outputs (staging, transformed, models).
OUTPUT_DIR_CONF = "spark.ledgerlake.output.dir"


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; one is chosen and registered if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-checkpoint-"))
    else:
        sc.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerlake-checkpoints")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.ledgerlake.output.dir`` or one under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    # getCheckpointDir is <configured folder>/<application id>; job data goes beside checkpoints.
    return checkpoint_root(spark).rstrip("/") + "/ledgerlake-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`output_root` for one run of ``name``."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
