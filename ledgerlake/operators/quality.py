"""Data-quality checks over landing extracts and staged tables.

Profiles and inference read each extract once and compute every column's figures in a single
aggregation; findings about staged tables are anti-joins and inner joins on keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas
from ledgerlake.functions.cleaning import (
    DOUBLE_PATTERN, LONG_PATTERN, blank_to_null, is_blank, is_padded, parse_column, strip_text,
)
from ledgerlake.operators.staging import VALID

#: Largest change of any value at which a double column is stored as float.
FLOAT_TOLERANCE = 5e-4

_INTEGRAL_RANGES = (
    ("tinyint", -(2 ** 7), 2 ** 7 - 1),
    ("smallint", -(2 ** 15), 2 ** 15 - 1),
    ("int", -(2 ** 31), 2 ** 31 - 1),
    ("bigint", -(2 ** 63), 2 ** 63 - 1),
)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _stack_columns(wide: DataFrame, table_name: str, columns: list[str], metrics: list[str],
                   types: dict[str, str], shared: tuple[str, ...] = ()) -> DataFrame:
    """Turn one wide row of ``<metric>__<column>`` values into one row per column.

    ``shared`` columns of the wide row are repeated on every output row.
    """
    structs = [F.struct(F.lit(c).alias("column_name"),
                        *[F.col(f"`{m}__{c}`").cast(types[m]).alias(m) for m in metrics])
               for c in columns]
    return wide.select(F.lit(table_name).alias("table_name"), *shared, F.inline(F.array(*structs)))


def shape_check(extracts: dict[str, DataFrame], staged: dict[str, DataFrame]) -> DataFrame:
    """Per extract: rows and columns of the extract and of its staged table, and whether both agree."""
    parts = []
    for name, raw in extracts.items():
        s = staged[name]
        for side, df in (("extract", raw), ("staged", s)):
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(side).alias("side"), "rows",
                F.lit(len(df.columns)).alias("columns")))
    counts = _union_all(parts)

    def pick(side: str, what: str, type_name: str):
        return F.max(F.when(F.col("side") == side, F.col(what))).cast(type_name)

    out = counts.groupBy("table_name").agg(
        pick("extract", "rows", "bigint").alias("extract_rows"),
        pick("extract", "columns", "int").alias("extract_columns"),
        pick("staged", "rows", "bigint").alias("staged_rows"),
        pick("staged", "columns", "int").alias("staged_columns"))
    return out.withColumn("same_shape", (F.col("extract_rows") == F.col("staged_rows"))
                          & (F.col("extract_columns") == F.col("staged_columns")))


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def infer_column_types(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per text column: long, double or string, from its trimmed non-missing values.

    long: every value is an optional minus and digits fitting 64 bits; double: every value is a
    decimal number (optional sign, one point, exponent); otherwise string.  ``bad_values``
    counts values that are neither.
    """
    parts = []
    for name, raw in extracts.items():
        cols = _text_columns(raw)
        aggs = []
        for c in cols:
            v = blank_to_null(c)
            is_long = v.rlike(LONG_PATTERN) & v.try_cast("bigint").isNotNull()
            is_double = v.rlike(DOUBLE_PATTERN)
            present = v.isNotNull()
            aggs += [F.count(v).alias(f"values__{c}"),
                     F.count(F.when(present & ~is_long, 1)).alias(f"not_long__{c}"),
                     F.count(F.when(present & ~is_long & ~is_double, 1)).alias(f"bad_values__{c}"),
                     F.count(F.when(present & ~is_double, 1)).alias(f"not_double__{c}")]
        wide = raw.agg(*aggs)
        metrics = ["values", "not_long", "not_double", "bad_values"]
        parts.append(_stack_columns(wide, name, cols, metrics, {m: "bigint" for m in metrics}))
    stats = _union_all(parts)
    inferred = (F.when((F.col("values") > 0) & (F.col("not_long") == 0), "long")
                .when((F.col("values") > 0) & (F.col("not_double") == 0), "double")
                .otherwise("string"))
    return stats.select("table_name", "column_name", inferred.alias("inferred_type"), "bad_values")


def column_quality_profile(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per landing column: lines, nulls, blanks, NA tokens, padded, malformed and distinct values.

    ``malformed`` counts the values the staging parsers reject for that column (quarantined
    values); text and delivery columns have none.
    """
    parts = []
    for name, raw in extracts.items():
        layout = schemas.LAYOUTS[name]
        kinds = dict(layout.columns)
        aggs = [F.count(F.lit(1)).alias("lines")]
        for c in raw.columns:
            is_text = isinstance(raw.schema[c].dataType, T.StringType)
            col = F.col(c)
            trimmed = strip_text(col) if is_text else col.cast("string")
            aggs += [
                F.count(F.when(col.isNull(), 1)).alias(f"nulls__{c}"),
                F.count(F.when(is_blank(col), 1) if is_text else F.lit(None)).alias(f"blanks__{c}"),
                F.count(F.when(trimmed == F.lit("NA"), 1) if is_text else F.lit(None)).alias(f"na_tokens__{c}"),
                F.count(F.when(is_padded(col), 1) if is_text else F.lit(None)).alias(f"padded__{c}"),
                F.count(F.when(parse_column(col, kinds[c])[1], 1) if c in kinds else F.lit(None)).alias(f"malformed__{c}"),
                F.count_distinct(trimmed).alias(f"distinct_trimmed__{c}"),
            ]
        wide = raw.agg(*aggs)
        metrics = ["nulls", "blanks", "na_tokens", "padded", "malformed", "distinct_trimmed"]
        parts.append(_stack_columns(wide, name, raw.columns, metrics,
                                    {m: "bigint" for m in metrics}, shared=("lines",)))
    return _union_all(parts).select("table_name", "column_name", "lines", "nulls", "blanks",
                                    "na_tokens", "padded", "malformed", "distinct_trimmed")


def category_spellings(columns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per (table, column, trimmed value): distinct raw spellings and lines.

    ``columns`` maps a label to ``(extract, column name)``; the label is reported as table_name.
    Raw texts are counted first (a partial aggregate), so only distinct spellings are shuffled.
    """
    parts = []
    for table_name, (raw, column) in columns.items():
        spelled = (raw.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw"))
                   .agg(F.count(F.lit(1)).alias("_lines")))
        parts.append(spelled.groupBy(strip_text("raw").alias("clean_value")).agg(
            F.count(F.lit(1)).alias("spellings"), F.sum("_lines").cast("bigint").alias("lines"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "clean_value", "spellings", "lines"))
    return _union_all(parts)


def _float_error(column: str) -> Column:
    """Largest change that single precision makes to a finite value; infinite if one is beyond its range."""
    value = F.col(column)
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    change = F.abs(value - value.cast("float").cast("double"))
    return F.coalesce(F.max(F.when(finite, change)), F.lit(0.0))


def float_error_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per double column: the largest error of single precision, and ``float`` where it is within FLOAT_TOLERANCE."""
    parts = []
    for name, df in tables.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
        if columns:
            wide = df.agg(*[_float_error(c).alias(f"max_error__{c}") for c in columns])
            parts.append(_stack_columns(wide, name, columns, ["max_error"], {"max_error": "double"}))
    return _union_all(parts).withColumn("narrow_type", F.when(F.col("max_error") <= FLOAT_TOLERANCE, "float").otherwise("double"))


def narrow_type_report(staged: dict[str, DataFrame]) -> DataFrame:
    """Per bigint column of each staged table: min, max and the narrowest signed type holding both.

    A double column has no min and max here; it becomes float if that changes no value by more than
    FLOAT_TOLERANCE.  NaN and infinite values stay what they are.
    """
    parts = []
    for name, df in staged.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.DoubleType))]
        if not cols:
            continue
        aggs = []
        for c in cols:
            if isinstance(df.schema[c].dataType, T.LongType):
                low, high, error = F.min(c), F.max(c), F.lit(None)
            else:
                low, high, error = F.lit(None), F.lit(None), _float_error(c)
            aggs += [low.alias(f"min_value__{c}"), high.alias(f"max_value__{c}"), error.alias(f"float_error__{c}")]
        wide = df.agg(*aggs)
        parts.append(_stack_columns(wide, name, cols, ["min_value", "max_value", "float_error"],
                                    {"min_value": "bigint", "max_value": "bigint", "float_error": "double"}))
    stats = _union_all(parts)
    choice = F.when(F.col("float_error") <= FLOAT_TOLERANCE, "float").when(F.col("float_error").isNotNull(), "double")
    for type_name, lo, hi in _INTEGRAL_RANGES:
        fits = F.col("min_value").isNull() | ((F.col("min_value") >= F.lit(lo)) & (F.col("max_value") <= F.lit(hi)))
        choice = choice.when(fits, type_name)
    return stats.withColumn("narrow_type", choice.otherwise("bigint")).drop("float_error")


def apply_narrow_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to their chosen types; integers are unchanged, doubles within FLOAT_TOLERANCE."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def duplicate_transaction_report(lines: DataFrame) -> DataFrame:
    """Transaction ids with two or more valid lines: lines, versions, first/last delivery, amount change.

    ``lines`` are typed transaction lines with ``valid`` (see ``typed_lines``).  Versions are
    distinct (account_id, date, amount, transaction_type) tuples with nulls equal; lines are first
    reduced to distinct versions per id, so the second aggregation sees few rows.
    """
    # Validity is folded into the aggregates rather than filtered first: a filter on parsed
    # values would be pushed below the redistribution of the scan and parse in one task.
    is_valid = F.col(VALID)
    versions = (lines.groupBy("transaction_id", "account_id", "date", "amount", "transaction_type")
                .agg(F.count(F.when(is_valid, 1)).alias("_lines"),
                     F.min(F.when(is_valid, F.col("extracted_at"))).alias("_first"),
                     F.max(F.when(is_valid, F.col("extracted_at"))).alias("_last"))
                .where(F.col("_lines") > 0))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_extracted_at"),
        F.max("_last").alias("last_extracted_at"),
        F.min("amount").alias("_min_amount"), F.max("amount").alias("_max_amount"),
        F.max(F.col("amount").isNull().cast("int")).alias("_has_null"),
        F.max(F.col("amount").isNotNull().cast("int")).alias("_has_value"))
    changed = ((F.col("_min_amount") != F.col("_max_amount"))
               | ((F.col("_has_null") == 1) & (F.col("_has_value") == 1)))
    return (per_id.where(F.col("lines") >= 2)
            .select("transaction_id", "lines", "versions", "first_extracted_at", "last_extracted_at",
                    F.coalesce(changed, F.lit(False)).alias("amount_changed")))


def orphan_transactions(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Staged transactions whose non-null account_id matches no staged account."""
    return (tx.where(F.col("account_id").isNotNull())
            .join(accounts.select("account_id"), "account_id", "left_anti")
            .select("transaction_id", "account_id", "date", "amount"))


def orphan_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged accounts whose non-null owner matches no staged customer."""
    return (accounts.where(F.col("customer_id").isNotNull())
            .join(customers.select("customer_id"), "customer_id", "left_anti")
            .select("account_id", "customer_id", "account_type"))


def transactions_before_account_open(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Staged transactions dated strictly before their account's created_date."""
    opened = accounts.select("account_id", "created_date").where(F.col("created_date").isNotNull())
    joined = tx.where(F.col("date").isNotNull()).select("transaction_id", "account_id", "date").join(
        opened, "account_id")
    return (joined.where(F.col("date") < F.col("created_date"))
            .select("transaction_id", "account_id", "date", "created_date",
                    F.datediff("created_date", "date").alias("days_early")))


def late_transactions(lines: DataFrame, days: int = 30) -> DataFrame:
    """Transactions whose first valid dated line arrived more than ``days`` after its date.

    The first arrival is the earliest ``extracted_at`` (ties take the earliest date).
    """
    usable = F.col(VALID) & F.col("date").isNotNull()
    first = (lines.groupBy("transaction_id")
             .agg(F.min(F.when(usable, F.struct("extracted_at", "date"))).alias("_first"))
             .where(F.col("_first").isNotNull()))
    out = first.select("transaction_id", F.col("_first.date").alias("date"),
                       F.col("_first.extracted_at").alias("first_extracted_at"))
    late = F.datediff(F.to_date("first_extracted_at"), F.col("date"))
    return out.withColumn("days_late", late).where(F.col("days_late") > F.lit(days))


def ingest_report(spark: SparkSession, requested: dict[str, DataFrame | None]) -> DataFrame:
    """Per requested name: loaded (with line and column counts) or missing."""
    parts = []
    for name, df in requested.items():
        if df is None:
            parts.append(spark.createDataFrame(
                [(name, "missing", None, None)],
                "table_name string, status string, lines bigint, columns int"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("lines")).select(
                F.lit(name).alias("table_name"), F.lit("loaded").alias("status"), "lines",
                F.lit(len(df.columns)).cast("int").alias("columns")))
    return _union_all(parts)
