"""Merkle manifest of a dataset: one digest vouches for every document, and each document has a proof.

Each document is a leaf.  The leaves of a source, in the order of their ids, are hashed in runs of 16 until one
digest is left, its subroot; the subroots, in the order of their sources, are hashed the same way to the root.
Built levels are stored as rows of nodes that are linked to their parents.

To check a document, a recursive query climbs from its leaf to the root.  At each node it appends the siblings'
digests to the proof and hashes them together with what has come up so far.  It starts from the digest that the
document has now, so a changed document arrives at another root.  The leaves of one run have the whole way above
it in common, so they climb as one row that holds a hash for each of them.

Positions within a source come from a range-partitioned table, whose partitions hold about as many rows each,
however many documents one source has.

Rows: a null field counts as ``-``, an empty text as ``0:``.  The null source comes first.  Repeated rows are
leaves of their own.  An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import fresh_dir

WIDTH = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The tree above the subroots.  Trees of sources are named ``=<source>``, that of the null source has an empty name.
TOP = "top"

#: Spark ends a recursive query with an error at a million rows unless this is -1.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb MAX RECURSION LEVEL 100 AS (
    SELECT parent, place, below, claims, '' AS siblings, CAST(NULL AS STRING) AS subroot FROM {starts}
    UNION ALL
    SELECT parent, place, below, transform(claims, c -> struct(c.doc_id AS doc_id, sha2(concat(before, c.folded, after), 256) AS folded)) AS claims,
           concat(siblings, before, after) AS siblings, coalesce(subroot, subroot_here) AS subroot
    FROM (SELECT n.parent, n.place, c.below, c.claims, c.siblings, c.subroot, IF(n.first_above_sources, n.below[c.place], NULL) AS subroot_here,
                 array_join(slice(n.below, 1, c.place), '') AS before, array_join(slice(n.below, c.place + 2, size(n.below)), '') AS after
          FROM climb c JOIN {nodes} n ON c.parent = n.node)
)
SELECT below, claims, siblings, subroot FROM climb WHERE parent IS NULL
"""


def record_digest(fields: dict[str, Column]) -> Column:
    """SHA-256, as hex text, of all fields: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in fields.values()]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_positions(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, each row's place within its group from 0, and ``total``, the group's size; no group may be null."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, group, order[0]).sortWithinPartitions(group, *order)
    # This id counts the rows within a partition; its upper bits are the partition's number.
    rows = _saved(ranged.withColumn("_row", F.monotonically_increasing_id()), "positions").withColumn("_part", F.shiftright("_row", 33))
    pieces = rows.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    pieces = pieces.select(group, "_part", (F.expr(f"sum(_size) OVER (PARTITION BY {group} ORDER BY _part)") - F.col("_size") - F.col("_first")).alias("_shift"),
                           F.expr(f"sum(_size) OVER (PARTITION BY {group})").alias("total"))
    return rows.join(pieces, [group, "_part"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _hash_runs(rows: DataFrame, level: int, *claim: str) -> DataFrame:
    """One node for each run of up to 16 rows (``tree, at, total, digest``) of the level below."""
    runs = (rows.where("total > 1").groupBy("tree", F.floor(F.col("at") / WIDTH).alias("at"), F.ceil(F.col("total") / WIDTH).alias("total"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col("at").alias("place"), "digest", *claim))).alias("rows")))
    nodes = runs.select("tree", F.lit(level).alias("level"), "at", "total", F.col("rows.digest").alias("below"),
                        F.sha2(F.array_join("rows.digest", ""), 256).alias("digest"), *[F.col(f"rows.{c}").alias(c) for c in claim])
    return _saved(nodes, "manifest-nodes")


def _levels(rows: DataFrame, *claim: str) -> list[DataFrame]:
    """All levels above ``rows``; the lowest one keeps the columns ``claim`` of its rows, as lists."""
    levels, largest = [], rows.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        levels.append(_hash_runs(levels[-1] if levels else rows, len(levels) + 1, *([] if levels else claim)))
        largest = -(-largest // WIDTH)
    return levels


def _united(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _linked(nodes: DataFrame, subroots: DataFrame) -> DataFrame:
    """``nodes`` with ``parent`` and ``place``, their place below it; the last node of a source hangs below the top tree."""
    up = lambda tree, level, at: F.struct(tree.alias("tree"), level.alias("level"), F.floor(at / WIDTH).alias("at"))
    inner = nodes.where("total > 1").select("*", up(F.col("tree"), F.col("level") + 1, F.col("at")).alias("parent"), (F.col("at") % WIDTH).alias("place"))
    above = subroots.select("tree", F.when(F.col("total") > 1, up(F.lit(TOP), F.lit(1), F.col("at"))).alias("parent"), (F.col("at") % WIDTH).alias("place"))
    return inner.unionByName(nodes.where("total = 1").join(above, "tree", "left"))


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and climb from each leaf to the root.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the digest to build from) and ``claimed`` (the digest that the
    document has now).  Returns ``doc_id, leaf, subroot, root``, ``proof`` (the siblings' digests on the way up, as one
    text), ``folded_root`` (where the claimed digest leads) and ``verified`` (it leads to the root).
    """
    spark = leaves.sparkSession
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", F.col("leaf").alias("digest"), "claimed")
    rows = with_positions(_saved(rows, "manifest-leaves"), "tree", ["doc_id", "digest"])
    levels = _levels(rows, "doc_id", "claimed")
    lone = rows.where("total = 1").select("tree", F.lit(0).alias("level"), "at", "total", "digest", F.array("digest").alias("below"),
                                          F.array("doc_id").alias("doc_id"), F.array("claimed").alias("claimed"))
    ends = _united([n.where("total = 1").select("tree", "digest") for n in (lone, *levels)])
    subroots = with_positions(ends.withColumn("top", F.lit(TOP)), "top", ["tree"])
    above = _levels(subroots.select(F.col("top").alias("tree"), "at", "total", "digest"))
    root = (above[-1] if above else subroots).select("digest").first()
    root = F.lit(root[0] if root else None).cast("string")

    fold = """transform(claimed, (x, i) -> struct(doc_id[i] AS doc_id, sha2(concat(array_join(slice(below, 1, i), ''), x,
              array_join(slice(below, i + 2, size(below)), '')), 256) AS folded))"""
    starts = [_linked(n, subroots).select("parent", "place", "below", claims.alias("claims")) for n, claims in [
        (lone, F.expr("transform(claimed, (x, i) -> struct(doc_id[i] AS doc_id, x AS folded))")), *[(n, F.expr(fold)) for n in levels[:1]]]]
    nodes = _united([_linked(n, subroots) for n in levels[1:]] + [_linked(n, subroots).withColumn("parent", F.when(F.col("total") > 1, F.col("parent"))) for n in above]
                    or [_linked(lone, subroots)])
    nodes = nodes.select(F.struct("tree", "level", "at").alias("node"), "parent", "place", "below",
                         ((F.col("tree") == TOP) & (F.col("level") == 1)).alias("first_above_sources"))

    limit = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = _saved(spark.sql(CLIMB, starts=_united(starts), nodes=nodes), "manifest-climb")
    finally:
        spark.conf.unset(ROW_LIMIT) if limit is None else spark.conf.set(ROW_LIMIT, limit)
    own = "array_join(slice(below, 1, i), ''), array_join(slice(below, i + 2, size(below)), '')"
    proofs = climbed.select("below", "siblings", "subroot", F.posexplode("claims").alias("i", "claim"))
    return proofs.select("claim.doc_id", F.expr("below[i]").alias("leaf"), F.coalesce("subroot", root).alias("subroot"), root.alias("root"),
                         F.expr(f"concat({own}, siblings)").alias("proof"), F.col("claim.folded").alias("folded_root"), (F.col("claim.folded") == root).alias("verified"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest and proofs of all documents, where every fifth document (by a checksum of its id) had its text lower-cased since."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fields = {name: F.col(name) for name in FIELDS}
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = record_digest(fields | {"text": F.translate("text", letters, letters.lower())})
    leaves = docs.select("doc_id", "source", record_digest(fields).alias("leaf"),
                         F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, changed).alias("changed"))
    proofs = prove(leaves.select("doc_id", "source", "leaf", F.coalesce("changed", "leaf").alias("claimed")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
