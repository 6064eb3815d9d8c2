"""Trimming and strict parsing of landing text, as JVM-side column expressions.

Landing values are text padded with spaces and tabs; missing values come as null, empty text or
the token ``NA``.  Every parser here ignores padding, maps empty text and ``NA`` to null, and parses
strictly: a value that does not have the exact shape of its kind yields null, and
:func:`parse_column` also reports it as bad.  Numbers and ISO dates are matched with their padding
and cast as they are, since casts skip it: trimming each value first takes longer than parsing it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake import schemas

#: Characters stripped from both ends of every landing value.
PAD_CHARS = " \t"
#: Trimmed texts that mean "no value".
NULL_TOKENS = ("", "NA")

#: Exact text shapes accepted for each parsed kind; ``\z`` is the very end, where ``$`` would allow a line break.
LONG_PATTERN = r"^-?[0-9]+\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
#: Decimal-number shape used by type inference: sign, digits with at most one point, exponent.
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` knows spaces only, but is much faster than ``btrim``)."""
    c = _col(c)
    return F.when(c.contains("\t"), F.btrim(c, F.lit(PAD_CHARS))).otherwise(F.trim(c))


def blank_to_null(c) -> Column:
    """Trimmed text with empty text and ``NA`` mapped to null."""
    t = strip_text(c)
    return F.when(~t.isin(*NULL_TOKENS), t)


def is_blank(c) -> Column:
    """Non-null text that is empty or only spaces and tabs."""
    c = _col(c)
    return c.isNotNull() & (strip_text(c) == F.lit(""))


def is_padded(c) -> Column:
    """Non-null text that changes when trimmed."""
    c = _col(c)
    return c.isNotNull() & (strip_text(c) != c)


def _matches(raw: Column, pattern: str) -> Column:
    """Whether landing text has the given shape between its padding."""
    pad = f"[{PAD_CHARS}]*"
    return raw.rlike("^" + pad + pattern.removeprefix("^").removesuffix(r"\z") + pad + r"\z")


def parse_long(raw: Column) -> Column:
    return F.when(_matches(raw, LONG_PATTERN), raw.try_cast("bigint"))


def parse_money(raw: Column) -> Column:
    return F.when(_matches(raw, MONEY_PATTERN), raw.try_cast(schemas.MONEY_TYPE))


def parse_iso_date(raw: Column) -> Column:
    """Strict ``yyyy-MM-dd``: the shape is fixed by the pattern, the calendar by the date cast
    (which rejects impossible days such as 2021-02-30 and is cheaper than a pattern formatter)."""
    return F.when(_matches(raw, ISO_DATE_PATTERN), raw.try_cast("date"))


def parse_dmy_date(raw: Column) -> Column:
    """Strict day-first ``dd/MM/yyyy``, reordered to ISO and cast like :func:`parse_iso_date`."""
    v = strip_text(raw)
    iso = F.concat(F.substring(v, 7, 4), F.lit("-"), F.substring(v, 4, 2), F.lit("-"), F.substring(v, 1, 2))
    return F.when(_matches(raw, DMY_DATE_PATTERN), iso.try_cast("date"))


_PARSERS = {
    schemas.ID: parse_long,
    schemas.LONG: parse_long,
    schemas.MONEY: parse_money,
    schemas.DATE_ISO: parse_iso_date,
    schemas.DATE_DMY: parse_dmy_date,
    schemas.TEXT: blank_to_null,
}


def parse_column(raw, kind: str) -> tuple[Column, Column]:
    """Return ``(typed value, is_bad)`` for one landing column of the given kind.

    A value is bad when it is present after trimming but does not parse; an ``id`` value is
    also bad when it is missing.  ``pass`` columns are returned unchanged and are never bad.
    """
    raw = _col(raw)
    if kind == schemas.PASS:
        return raw, F.lit(False)
    if kind == schemas.TIMESTAMP:
        return raw.cast("timestamp"), F.lit(False)
    typed = _PARSERS[kind](raw)
    if kind == schemas.TEXT:
        return typed, F.lit(False)
    if kind == schemas.ID:
        return typed, typed.isNull()
    return typed, typed.isNull() & blank_to_null(raw).isNotNull()


def month_key(c) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")
