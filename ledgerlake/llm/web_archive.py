"""A web archive that stores each payload once, addressed by its SHA-256 digest.

Two Parquet tables make an archive: ``payloads`` holds the bytes of each distinct payload under its
digest, ``records`` holds the exact WARC header block of every page.  A record is rebuilt by joining
the two; a page whose payload another page brought first is a ``revisit`` record without a body.

Rows: a null payload is empty.  Payloads under 100 bytes are always stored as responses, since a
revisit's header would be longer than they are.  Of equal payloads the one with the smallest page_id
is the response.  Page ids must be unique; URLs may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import fresh_dir

#: A payload of at least this many bytes is archived once; later copies point to it.
SHARED_BYTES = 100

#: Capture time written to the records, for pages that carry none.
CAPTURED = "2024-01-01T00:00:00Z"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Archive the ``html`` of every page (``page_id``, ``url``, ``html``) under ``path``.

    Payloads are combined by digest within each task before the shuffle, so a payload that a
    third of all pages share is moved once a task.  Only ids and digests take part in the joins.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    bodies = pages.select("page_id", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (bodies.groupBy("digest").agg(F.first("payload").alias("payload"))
     .write.mode("errorifexists").parquet(f"{path}/payloads"))

    heads = pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size"))
    firsts = heads.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("size") >= SHARED_BYTES) & (F.col("page_id") != F.col("first_id"))
    clean_url = F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]", "")
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
             F.concat(F.lit("WARC-Target-URI: "), clean_url),
             F.lit(f"WARC-Date: {CAPTURED}"),
             F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first_id")))),
             F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string"))]
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))
    (heads.join(firsts, "digest").select("digest", header.alias("header"))
     .write.mode("errorifexists").parquet(f"{path}/records"))


def _field(name: str) -> Column:
    return F.regexp_extract("header", f"\\r\\n{name}: ([^\\r]*)\\r\\n", 1)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild every record: its ``header``, its ``payload`` and whether the digest still holds.

    ``record`` is the WARC record as a file would hold it: a revisit has an empty block.
    """
    payloads = (spark.read.parquet(f"{path}/payloads")
                .select("digest", "payload", (F.sha2("payload", 256) == F.col("digest")).alias("verified")))
    record = F.concat(F.encode("header", "UTF-8"), F.when(_field("WARC-Type") == "response", F.col("payload"))
                      .otherwise(F.lit(b"")), F.lit(b"\r\n\r\n"))
    return (spark.read.parquet(f"{path}/records").join(payloads, "digest", "left")
            .select("header", "payload", "verified", record.alias("record")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and report each record from what was read."""
    path = fresh_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page_of = lambda name: F.regexp_extract(_field(name), "^<urn:page:(-?[0-9]+)>$", 1)
    return read_archive(spark, path).select(
        page_of("WARC-Record-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        _field("WARC-Type").alias("record_type"),
        F.when(page_of("WARC-Refers-To") != "", page_of("WARC-Refers-To")).cast("long").alias("refers_to"),
        "verified", F.length("record").cast("long").alias("record_bytes"))
