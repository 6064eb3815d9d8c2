"""Near-duplicate vectors: exact cosine links from quantised tile products.

All pairs of vectors are compared in tiles of two blocks.  Within a tile the vectors are rounded to 8-bit
integers, whose products are exact and cheap.  For each vector the length of its rounding error is known,
which bounds how far the product of two rounded vectors can be from their cosine.  Only the pairs whose
bound reaches across the threshold are computed again in double precision.

A tile reports for each vector how many it is linked with and the smallest vector that it reaches within
the tile, not the pairs, so a large group of copies costs a row per vector and tile.  Equal vectors are
joined before the comparison.

Rows: a vector that is null, empty, zero, or holds a null or non-finite component is linked with nothing;
so are vectors of different lengths with each other.  Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.session import fresh_dir

#: Vectors in a block; a tile holds two blocks.
BLOCK = 2000

#: Products of so many 8-bit values add up to less than 2**24, which single precision holds exactly.
EXACT_SUM = (1 << 24) // 127 ** 2

#: Rounding of the bound's own arithmetic.
_SLACK = 1e-9


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values (as float32, in which their products are exact), scale, error length, rounded length."""
    scale = np.abs(unit).max(1, keepdims=True) / 127
    values = np.rint(unit / scale)
    return values.astype(np.float32), scale[:, 0], np.linalg.norm(unit - values * scale, axis=1), np.linalg.norm(values * scale, axis=1)


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of whole 8-bit values, summed in slices that single precision can hold."""
    total = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], EXACT_SUM):
        total += a[:, at:at + EXACT_SUM] @ b[:, at:at + EXACT_SUM].T
    return total


def linked(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which vectors of ``x`` and ``y`` (doubles) have a cosine of at least ``threshold``."""
    sizes = [np.linalg.norm(v, axis=1) for v in (x, y)]
    (a, sa, ea, _), (b, sb, eb, lb) = (quantise(v / n[:, None]) for v, n in zip((x, y), sizes))
    links = np.zeros((len(x), len(y)), bool)
    for at in range(0, len(x), 512):
        rows = slice(at, at + 512)
        near = whole_products(a[rows], b) * sa[rows, None] * sb
        bound = ea[rows, None] * lb + eb + _SLACK  # |x.y - a.b| <= |x - a| |b| + |x| |y - b|, and |x| = 1
        links[rows] = near - bound >= threshold
        i, j = np.nonzero((near + bound >= threshold) & ~links[rows])
        for k in range(0, len(i), 100_000):
            p, q = i[k:k + 100_000] + at, j[k:k + 100_000]
            links[p, q] = np.einsum("ij,ij->i", x[p], y[q]) / (sizes[0][p] * sizes[1][q]) >= threshold
    return links


def reach(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row (``left``) and column (``right``) of a link matrix reaches."""
    roots = left.copy(), right.copy()
    waiting = links.any(1)
    while waiting.any():
        rows, columns = np.zeros(len(left), bool), np.zeros(len(right), bool)
        new = np.array([int(waiting.argmax())])
        while len(new):
            rows[new] = True
            found = links[new].any(0) & ~columns
            columns |= found
            new = np.flatnonzero(links[:, found].any(1) & ~rows)
        root = min(left[rows].min(), right[columns].min())
        roots[0][rows], roots[1][columns] = root, root
        waiting &= ~rows
    return roots


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of each row of ``vectors`` (``vec_id``, ``embedding``)."""
    spark = vectors.sparkSession
    path = fresh_dir(spark, "vector-classes")
    # Single-precision vectors travel as they are, at half the size; all cosines are in double precision.
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    value = F.col("embedding") if single else F.transform("embedding", lambda v: v.cast("double"))
    usable = (F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("v"))
    rows = rows.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.col("v")).alias("v"))
    # +0.0 and -0.0 are one value here and in the cosine.
    rows.select("vec_id", "v", F.sha2(F.concat_ws(",", F.transform("v", lambda x: (x + 0.0).cast("string"))), 256).alias("code")).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = rows.where("v is not null").groupBy("code").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("v").alias("v"))
    class_path = fresh_dir(spark, "vector-blocks")
    classes.write.parquet(class_path)
    classes = spark.read.parquet(class_path)
    blocks = -(-classes.count() // BLOCK)
    dealt = classes.select("first_id", "copies", "v", F.pmod(F.xxhash64("first_id"), F.lit(max(blocks, 1))).alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("other")
    dealt = dealt.select("*", other).select("first_id", "copies", "v", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ids, copies, own = (table[c].to_numpy() for c in ("first_id", "copies", "own"))
        dims = np.diff(table["v"].combine_chunks().offsets.to_numpy())
        flat, starts = table["v"].combine_chunks().flatten().to_numpy().astype(np.float64), np.concatenate([[0], np.cumsum(dims)])
        found = []
        for d in np.unique(dims):
            sides = []
            for block in (key[0].as_py(), key[1].as_py()):
                at = np.flatnonzero((own == block) & (dims == d))
                sides.append((ids[at], copies[at], flat[starts[at][:, None] + np.arange(d)]))
            (a, na, x), (b, nb, y) = sides
            if len(a) and len(b):
                links, same = linked(x, y, threshold), key[0] == key[1]
                if same:
                    np.fill_diagonal(links, False)
                roots = reach(links, a, b)
                found.append((a, links @ nb.astype(float), roots[0]))
                if not same:
                    found.append((b, na.astype(float) @ links, roots[1]))
        parts = [np.concatenate(p) for p in zip(*found)] if found else [np.zeros(0)] * 3
        some = parts[1] > 0
        return pa.table({"first_id": pa.array(parts[0][some], pa.int64()), "links": pa.array(parts[1][some], pa.int64()), "root": pa.array(parts[2][some], pa.int64())})

    tiles_path = fresh_dir(spark, "vector-links")
    dealt.groupBy("i", "j").applyInArrow(compare, "first_id long, links long, root long").write.parquet(tiles_path)
    tiles = spark.read.parquet(tiles_path)
    components = connected_components(tiles.select(F.col("first_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first_id")
    totals = tiles.groupBy("first_id").agg(F.sum("links").alias("links"))
    classes = classes.select("code", "first_id", "copies").join(totals, "first_id", "left").join(components, "first_id", "left")
    component = F.coalesce("component", "first_id", "vec_id")
    links = F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0))
    return (rows.select("vec_id", F.when(F.col("v").isNotNull(), F.col("code")).alias("code")).join(classes, "code", "left")
            .select("vec_id", links.cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of at least 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
