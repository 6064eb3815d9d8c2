"""Typing landing extracts into staged tables.

Every landing line is trimmed and parsed once by :func:`clean_lines`, which keeps all lines and
records, per line, which values failed to parse.  From that single projection:

- :func:`quarantine_rows` lists each bad value (a line with two bad values gives two rows);
- :func:`stage` keeps the valid lines and reduces them to one row per key.

Reduction to one row per key is a grouped ``max`` over a struct whose first field is the
delivery time, so the latest delivery wins, a later correction replaces an earlier amount, and
identical repeats collapse.  The ``max`` is computed partially on each map task before the
shuffle, so the shuffle carries at most one row per key and task, and the result does not depend
on partitioning.  Ties on delivery time between different lines resolve to the greatest line
(nulls lowest), which is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.cleaning import parse_column, strip_text
from ledgerlake.sources.extracts import MALFORMED

BAD = "_bad_values"
VALID = "valid"


def clean_lines(raw: DataFrame, layout: schemas.ExtractLayout) -> DataFrame:
    """All lines of an extract, typed, with ``valid`` and the list of bad values.

    Output columns: the layout's typed columns, ``valid`` (boolean), ``_bad_values`` (array of
    ``struct<column_name, raw_value>``, only non-empty on invalid lines) and ``_record_id`` (the
    trimmed key text).
    """
    typed, bad_flags, bad_values = [], [], []
    for name, kind in layout.columns:
        value, bad = parse_column(F.col(name), kind)
        typed.append(value.alias(name))
        if kind in (schemas.TEXT, schemas.PASS, schemas.TIMESTAMP):
            continue
        bad_flags.append(bad)
        bad_values.append(F.when(bad, F.struct(F.lit(name).alias("column_name"),
                                               F.col(name).cast("string").alias("raw_value"))))
    if MALFORMED in raw.columns:
        bad_flags.append(F.col(MALFORMED).isNotNull())
        bad_values.append(F.when(bad_flags[-1], F.struct(F.lit(MALFORMED).alias("column_name"),
                                                         F.col(MALFORMED).alias("raw_value"))))
    any_bad = bad_flags[0]
    for flag in bad_flags[1:]:
        any_bad = any_bad | flag
    # Spark runs array_compact outside generated code, with all that it takes in; few lines need it.
    listed = F.array_compact(F.array(*bad_values))
    return raw.select(
        *typed,
        (~any_bad).alias(VALID),
        F.when(any_bad, listed).otherwise(F.array()).alias(BAD),
        strip_text(layout.key).alias("_record_id"),
    )


def typed_lines(raw: DataFrame, layout: schemas.ExtractLayout) -> DataFrame:
    """Every line typed, bad values nulled, with a ``valid`` flag (no helper columns)."""
    return clean_lines(raw, layout).select(*layout.names, VALID)


def quarantine_rows(raw: DataFrame, layout: schemas.ExtractLayout) -> DataFrame:
    """One row per bad value: table_name, record_id, column_name, raw_value (untrimmed)."""
    return quarantine_from_lines(clean_lines(raw, layout), layout)


def quarantine_from_lines(cleaned: DataFrame, layout: schemas.ExtractLayout) -> DataFrame:
    """Bad values of lines already produced by :func:`clean_lines`."""
    lines = cleaned.where(~F.col(VALID))
    return lines.select(
        F.lit(layout.staged).alias("table_name"),
        F.col("_record_id").alias("record_id"),
        F.inline(F.col(BAD)),
    ).select("table_name", "record_id", "column_name", "raw_value")


def latest_per_key(lines: DataFrame, key: str | tuple[str, ...], order_first: str | None = None,
                   valid: str | None = None) -> DataFrame:
    """One row per ``key`` (one column or several): the greatest line, ordered first by ``order_first`` when given.

    With ``valid`` (a boolean column), only lines where it is true compete, and keys without a
    valid line are dropped.  Folding validity into the aggregate, rather than filtering first,
    keeps the parsing projection from being evaluated twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in lines.columns if c != valid]
    others = [c for c in columns if c not in (*keys, order_first)]
    fields = ([order_first] if order_first else []) + others
    candidate = F.struct(*fields)
    if valid:
        candidate = F.when(F.col(valid), candidate)
    picked = lines.groupBy(*keys).agg(F.max(candidate).alias("_v"))
    if valid:
        picked = picked.where(F.col("_v").isNotNull())
    return picked.select(*keys, *[F.col("_v")[c].alias(c) for c in fields]).select(*columns)


def stage(raw: DataFrame, layout: schemas.ExtractLayout) -> DataFrame:
    """Staged rows of an extract: valid lines, one per key (latest delivery for transactions)."""
    return stage_from_lines(clean_lines(raw, layout), layout)


def stage_from_lines(cleaned: DataFrame, layout: schemas.ExtractLayout) -> DataFrame:
    """Staged rows from lines already produced by :func:`clean_lines`."""
    lines = cleaned.select(*layout.names, VALID)
    order_first = "extracted_at" if "extracted_at" in layout.names else None
    return latest_per_key(lines, layout.key, order_first, valid=VALID)


def stage_customers(raw: DataFrame) -> DataFrame:
    """customer_id, name, email, join_date; one row per customer."""
    return stage(raw, schemas.CUSTOMERS)


def stage_accounts(raw: DataFrame) -> DataFrame:
    """account_id, customer_id, account_type, balance, created_date; one row per account."""
    return stage(raw, schemas.ACCOUNTS)


def stage_transactions(raw: DataFrame) -> DataFrame:
    """The latest valid version of each transaction_id, with the file it came from."""
    return stage(raw, schemas.TRANSACTIONS)


def quarantine_all(raws: dict[str, DataFrame]) -> DataFrame:
    """Bad values of several extracts, keyed by staged table name (customers, accounts, ...)."""
    parts = [quarantine_rows(raws[name], schemas.LAYOUTS[name])
             for name in schemas.LAYOUTS if name in raws]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
