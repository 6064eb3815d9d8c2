"""Column layouts of the three landing extracts and of the staged tables.

Each landing column has a *kind* that decides how its trimmed text is parsed:

- ``id``: the record key, a 64-bit integer; a missing value is itself an error.
- ``long``: a 64-bit integer that may be missing.
- ``money``: a decimal with at most two places, staged as ``DECIMAL(18,2)``.
- ``date_iso`` / ``date_dmy``: a strict calendar date, ``yyyy-MM-dd`` or day-first ``dd/MM/yyyy``.
- ``text``: trimmed text, case and inner spacing kept.
- ``pass``: delivery metadata that is copied unchanged (never null in the extract).
- ``timestamp``: delivery time; kept as is when the extract carries a timestamp, parsed from
  text when it comes from CSV.
"""

from __future__ import annotations

from dataclasses import dataclass

ID, LONG, MONEY, DATE_ISO, DATE_DMY, TEXT, PASS, TIMESTAMP = (
    "id", "long", "money", "date_iso", "date_dmy", "text", "pass", "timestamp")

MONEY_TYPE = "decimal(18,2)"


@dataclass(frozen=True)
class ExtractLayout:
    """Name of a landing extract, the staged table it feeds and its typed columns."""

    extract: str
    staged: str
    columns: tuple[tuple[str, str], ...]

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]


CUSTOMERS = ExtractLayout(
    "customer_extract", "customers",
    (("customer_id", ID), ("name", TEXT), ("email", TEXT), ("join_date", DATE_ISO)),
)
ACCOUNTS = ExtractLayout(
    "account_extract", "accounts",
    (("account_id", ID), ("customer_id", LONG), ("account_type", TEXT), ("balance", MONEY),
     ("created_date", DATE_DMY)),
)
TRANSACTIONS = ExtractLayout(
    "transaction_extract", "transactions",
    (("transaction_id", ID), ("account_id", LONG), ("date", DATE_ISO), ("amount", MONEY),
     ("transaction_type", TEXT), ("source_file", PASS), ("extracted_at", TIMESTAMP)),
)

LAYOUTS = {layout.staged: layout for layout in (CUSTOMERS, ACCOUNTS, TRANSACTIONS)}
