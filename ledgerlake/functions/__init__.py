"""Column expressions shared by the operators: trimming, strict parsing, exact rounding."""

from ledgerlake.functions.cleaning import (
    blank_to_null, is_blank, is_padded, month_key, parse_column, strip_text,
)
from ledgerlake.functions.numbers import half_even_mean
