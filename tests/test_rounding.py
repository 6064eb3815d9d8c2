"""The exact mean rounds half to even exactly like Decimal arithmetic does."""

import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.numbers import half_even_mean


def test_half_even_mean_matches_decimal(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for g in range(400):
        n = rng.choice([1, 2, 3, 4, 7, 8, 40])
        values = [Decimal(rng.randint(-200000, 200000)).scaleb(-2) for _ in range(n)]
        if g % 5 == 0:  # force exact half-cent ties
            values = [Decimal("0.01"), Decimal("0.02")] if g % 10 == 0 else [Decimal("-0.01"), Decimal("-0.02")]
        rows += [(g, v) for v in values]
        mean = sum(values) / Decimal(len(values))
        expected[g] = mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    df = spark.createDataFrame(rows, "g int, v decimal(18,2)")
    out = df.groupBy("g").agg(half_even_mean(F.sum("v"), F.count("v")).alias("m"))
    got = {r.g: r.m for r in out.collect()}
    assert got == expected
    empty = spark.createDataFrame([(1, None)], "g int, v decimal(18,2)").groupBy("g").agg(
        half_even_mean(F.sum("v"), F.count("v")).alias("m")).first()
    assert empty.m is None
