"""Independent SQL statements of what the catalog queries return, for checking them.

Each constant is a complete DuckDB query over the landing extracts registered as views named
``customer_extract``, ``account_extract`` and ``transaction_extract``.  The staging rules are
restated here in SQL (trim spaces and tabs, empty text and ``NA`` are missing, strict parsing,
latest delivery per transaction, deterministic choice among equal delivery times), so a
disagreement with the Spark result points at a real defect in one of the two.
"""

from __future__ import annotations

PAD = "' ' || chr(9)"


def _v(c: str) -> str:
    """Trimmed value with empty text and NA as NULL."""
    return f"(CASE WHEN trim({c}, {PAD}) IN ('', 'NA') THEN NULL ELSE trim({c}, {PAD}) END)"


def _long(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({_v(c)}, '-?[0-9]+') THEN try_cast({_v(c)} AS BIGINT) END)"


def _money(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({_v(c)}, '-?[0-9]+(\\.[0-9]{{1,2}})?') "
            f"THEN try_cast({_v(c)} AS DECIMAL(18,2)) END)")


def _iso(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({_v(c)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({_v(c)}, '%Y-%m-%d') AS DATE) END)")


def _dmy(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({_v(c)}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({_v(c)}, '%d/%m/%Y') AS DATE) END)")


_PARSE = {"id": _long, "long": _long, "money": _money, "date_iso": _iso, "date_dmy": _dmy}

_LAYOUTS = {
    "customers": ("customer_extract",
                  [("customer_id", "id"), ("name", "text"), ("email", "text"), ("join_date", "date_iso")]),
    "accounts": ("account_extract",
                 [("account_id", "id"), ("customer_id", "long"), ("account_type", "text"),
                  ("balance", "money"), ("created_date", "date_dmy")]),
    "transactions": ("transaction_extract",
                     [("transaction_id", "id"), ("account_id", "long"), ("date", "date_iso"),
                      ("amount", "money"), ("transaction_type", "text"), ("source_file", "pass"),
                      ("extracted_at", "pass")]),
}


def _bad(c: str, kind: str) -> str:
    """SQL predicate: the value of ``c`` is rejected by staging."""
    if kind in ("text", "pass"):
        return "FALSE"
    bad = f"({_v(c)} IS NOT NULL AND {_PARSE[kind](c)} IS NULL)"
    if kind == "id":
        bad = f"({bad} OR {_v(c)} IS NULL)"
    return bad


def _typed(c: str, kind: str) -> str:
    if kind == "pass":
        return c
    if kind == "text":
        return _v(c)
    return _PARSE[kind](c)


def _lines_cte(name: str) -> str:
    extract, cols = _LAYOUTS[name]
    typed = ", ".join(f"{_typed(c, k)} AS {c}" for c, k in cols)
    bad = " OR ".join(_bad(c, k) for c, k in cols)
    return f"{name}_lines AS (SELECT {typed}, NOT ({bad}) AS valid FROM {extract})"


def _staged_cte(name: str) -> str:
    extract, cols = _LAYOUTS[name]
    key = cols[0][0]
    others = [c for c, _ in cols[1:] if c != "extracted_at"]
    order = (["extracted_at DESC"] if name == "transactions" else []) + [f"{c} DESC NULLS LAST" for c in others]
    names = ", ".join(c for c, _ in cols)
    return (f"{name} AS (SELECT {names} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {', '.join(order)}) AS _rn FROM {name}_lines WHERE valid) WHERE _rn = 1)")


#: Typed lines and staged tables of all three extracts, as a WITH clause.
STAGED_CTE = "WITH " + ",\n".join(
    [_lines_cte(n) for n in _LAYOUTS] + [_staged_cte(n) for n in _LAYOUTS])


def _half_even(total: str, n: str) -> str:
    """Exact mean of a 2-place decimal sum over a count, rounded half to even."""
    c = f"CAST({total} * 100 AS HUGEINT)"
    a = f"abs({c})"
    q = f"({a} // ({n}))"
    r = f"({a} % ({n}))"
    up = f"(CASE WHEN 2 * {r} > ({n}) OR (2 * {r} = ({n}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN ({n}) > 0 THEN CAST(CAST(sign({c}) * ({q} + {up}) AS DECIMAL(38,0)) "
            f"* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END)")


def _total(expr: str = "amount") -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(28,2))"


MONTH = "strftime(date, '%Y-%m')"
AS_OF = "DATE '2024-07-01'"

STAGE_CUSTOMERS_SQL = STAGED_CTE + "\nSELECT * FROM customers"
STAGE_ACCOUNTS_SQL = STAGED_CTE + "\nSELECT * FROM accounts"
STAGE_TRANSACTIONS_SQL = STAGED_CTE + "\nSELECT * FROM transactions"

CLEAN_VALUES_SQL = STAGED_CTE + "\nSELECT * FROM transactions_lines"


def _quarantine_select(name: str) -> str:
    extract, cols = _LAYOUTS[name]
    key = cols[0][0]
    parts = [f"SELECT '{name}' AS table_name, trim({key}, {PAD}) AS record_id, '{c}' AS column_name, "
             f"CAST({c} AS VARCHAR) AS raw_value FROM {extract} WHERE {_bad(c, k)}"
             for c, k in cols if k not in ("text", "pass")]
    return "\nUNION ALL\n".join(parts)


QUARANTINE_BAD_ROWS_SQL = "\nUNION ALL\n".join(_quarantine_select(n) for n in _LAYOUTS)

LANDING_TO_STAGING_SQL = STAGED_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}_lines)::BIGINT AS input_lines, "
    f"(SELECT count(*) FROM {n}_lines WHERE NOT valid)::BIGINT AS quarantined_lines, "
    f"(SELECT count(*) FROM {n})::BIGINT AS staged_rows, "
    f"((SELECT count(*) FROM {n}_lines) - (SELECT count(*) FROM {n}_lines WHERE NOT valid) "
    f"- (SELECT count(*) FROM {n}))::BIGINT AS dropped_lines, {len(_LAYOUTS[n][1])}::INTEGER AS staged_columns"
    for n in _LAYOUTS)

SHAPE_CHECK_SQL = STAGED_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {e})::BIGINT AS extract_rows, "
    f"{len(c)}::INTEGER AS extract_columns, (SELECT count(*) FROM {n})::BIGINT AS staged_rows, "
    f"{len(c)}::INTEGER AS staged_columns, "
    f"((SELECT count(*) FROM {e}) = (SELECT count(*) FROM {n})) AS same_shape"
    for n, (e, c) in _LAYOUTS.items())

CLEAN_HEADERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS table_name, {i}::INTEGER AS position, '{c}' AS raw_name, '{c}' AS clean_name"
    for e, cols in _LAYOUTS.values() for i, (c, _) in enumerate(cols, start=1))

INGEST_CSV_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, 'loaded' AS status, (SELECT count(*) FROM {e})::BIGINT AS lines, "
     f"{len(c)}::INTEGER AS columns" for n, (e, c) in _LAYOUTS.items()]
    + ["SELECT 'refunds', 'missing', NULL::BIGINT, NULL::INTEGER"])

INGEST_MANY_SQL = STAGED_CTE + """
SELECT l.source_file, l.extracted_at, l.lines, l.bad_lines, coalesce(k.kept_rows, 0)::BIGINT AS kept_rows
FROM (SELECT source_file, min(extracted_at) AS extracted_at, count(*)::BIGINT AS lines,
             count(*) FILTER (WHERE NOT valid)::BIGINT AS bad_lines
      FROM transactions_lines GROUP BY source_file) l
LEFT JOIN (SELECT source_file, count(*) AS kept_rows FROM transactions GROUP BY source_file) k
  USING (source_file)"""

_DOUBLE = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _infer_select(extract: str, c: str) -> str:
    v = _v(c)
    is_long = f"(regexp_full_match({v}, '-?[0-9]+') AND try_cast({v} AS BIGINT) IS NOT NULL)"
    is_double = f"regexp_full_match({v}, {_DOUBLE})"
    return (f"SELECT '{extract}' AS table_name, '{c}' AS column_name, "
            f"CASE WHEN count({v}) > 0 AND count(*) FILTER (WHERE {v} IS NOT NULL AND NOT {is_long}) = 0 THEN 'long' "
            f"WHEN count({v}) > 0 AND count(*) FILTER (WHERE {v} IS NOT NULL AND NOT {is_double}) = 0 THEN 'double' "
            f"ELSE 'string' END AS inferred_type, "
            f"count(*) FILTER (WHERE {v} IS NOT NULL AND NOT {is_long} AND NOT {is_double})::BIGINT AS bad_values "
            f"FROM {extract}")


INFER_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    _infer_select(e, c) for e, cols in _LAYOUTS.values() for c, k in cols if c != "extracted_at")


def _narrow_select(name: str, c: str) -> str:
    lo, hi = f"min({c})", f"max({c})"
    fits = [("tinyint", -(2 ** 7), 2 ** 7 - 1), ("smallint", -(2 ** 15), 2 ** 15 - 1),
            ("int", -(2 ** 31), 2 ** 31 - 1)]
    cases = " ".join(f"WHEN {lo} IS NULL OR ({lo} >= {a} AND {hi} <= {b}) THEN '{t}'" for t, a, b in fits)
    return (f"SELECT '{name}' AS table_name, '{c}' AS column_name, {lo}::BIGINT AS min_value, "
            f"{hi}::BIGINT AS max_value, CASE {cases} ELSE 'bigint' END AS narrow_type FROM {name}")


NARROW_TYPES_SQL = STAGED_CTE + "\n" + "\nUNION ALL\n".join(
    _narrow_select(n, c) for n, (_, cols) in _LAYOUTS.items() for c, k in cols if k in ("id", "long"))


def _profile_select(extract: str, c: str, kind: str) -> str:
    if kind == "pass" and c == "extracted_at":
        return (f"SELECT '{extract}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS lines, "
                f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, "
                f"0::BIGINT AS na_tokens, 0::BIGINT AS padded, 0::BIGINT AS malformed, "
                f"count(DISTINCT {c})::BIGINT AS distinct_trimmed FROM {extract}")
    t = f"trim({c}, {PAD})"
    return (f"SELECT '{extract}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS lines, "
            f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {t} = '')::BIGINT AS blanks, "
            f"count(*) FILTER (WHERE {t} = 'NA')::BIGINT AS na_tokens, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {t} <> {c})::BIGINT AS padded, "
            f"count(*) FILTER (WHERE {_bad(c, kind)})::BIGINT AS malformed, "
            f"count(DISTINCT {t})::BIGINT AS distinct_trimmed FROM {extract}")


COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_select(e, c, k) for e, cols in _LAYOUTS.values() for c, k in cols)

CATEGORY_SPELLINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS table_name, '{c}' AS column_name, trim({c}, {PAD}) AS clean_value, "
    f"count(DISTINCT {c})::BIGINT AS spellings, count(*)::BIGINT AS lines FROM {e} "
    f"WHERE {c} IS NOT NULL GROUP BY 3"
    for e, c in (("account_extract", "account_type"), ("transaction_extract", "transaction_type")))

DUPLICATE_TRANSACTION_REPORT_SQL = STAGED_CTE + """
SELECT transaction_id, count(*)::BIGINT AS lines,
       count(DISTINCT (account_id, date, amount, transaction_type))::BIGINT AS versions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       (count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END)) >= 2 AS amount_changed
FROM transactions_lines WHERE valid GROUP BY transaction_id HAVING count(*) >= 2"""

LATE_TRANSACTIONS_SQL = STAGED_CTE + """
SELECT transaction_id, date, extracted_at AS first_extracted_at,
       (CAST(extracted_at AS DATE) - date)::INTEGER AS days_late
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at, date) AS rn
      FROM transactions_lines WHERE valid AND date IS NOT NULL)
WHERE rn = 1 AND CAST(extracted_at AS DATE) - date > 30"""

ORPHAN_TRANSACTIONS_SQL = STAGED_CTE + """
SELECT transaction_id, account_id, date, amount FROM transactions t
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)"""

ORPHAN_ACCOUNTS_SQL = STAGED_CTE + """
SELECT account_id, customer_id, account_type FROM accounts a
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)"""

TRANSACTIONS_BEFORE_ACCOUNT_OPEN_SQL = STAGED_CTE + """
SELECT t.transaction_id, t.account_id, t.date, a.created_date, (a.created_date - t.date)::INTEGER AS days_early
FROM transactions t JOIN accounts a USING (account_id) WHERE t.date < a.created_date"""

TOTALS_BY_CUSTOMER_AND_TYPE_SQL = STAGED_CTE + f"""
SELECT a.customer_id, a.account_type, t.transaction_type, {_total('t.amount')} AS amount
FROM transactions t JOIN accounts a USING (account_id) JOIN customers c ON c.customer_id = a.customer_id
WHERE a.account_type IS NOT NULL AND t.transaction_type IS NOT NULL
GROUP BY 1, 2, 3"""

TOTALS_BY_ACCOUNT_TYPE_SQL = STAGED_CTE + f"""
SELECT a.account_type, t.transaction_type, {_total('t.amount')} AS amount, count(*)::BIGINT AS transactions
FROM transactions t JOIN accounts a USING (account_id)
WHERE a.account_type IS NOT NULL AND t.transaction_type IS NOT NULL GROUP BY 1, 2"""

HIGH_RISK_ROWS_SQL = STAGED_CTE + "\nSELECT * FROM transactions WHERE amount > 10000"

HIGH_RISK_TOTALS_SQL = STAGED_CTE + f"""
SELECT account_id, {_total()} AS amount FROM transactions
WHERE amount > 10000 AND account_id IS NOT NULL GROUP BY 1"""

HIGH_RISK_BY_CUSTOMER_SQL = STAGED_CTE + f"""
SELECT a.customer_id, count(*)::BIGINT AS high_risk_count, {_total('t.amount')} AS high_risk_amount
FROM transactions t JOIN accounts a USING (account_id) JOIN customers c ON c.customer_id = a.customer_id
WHERE t.amount > 10000 GROUP BY 1"""

HIGH_RISK_MONTHLY_SQL = STAGED_CTE + f"""
SELECT {MONTH} AS month, count(*)::BIGINT AS high_risk_count, {_total()} AS high_risk_amount,
       count(DISTINCT account_id)::BIGINT AS accounts
FROM transactions WHERE amount > 10000 AND date IS NOT NULL GROUP BY 1"""

RUNNING_BALANCES_SQL = STAGED_CTE + """
SELECT DISTINCT account_id, CASE WHEN amount IS NOT NULL THEN CAST(sum(amount) OVER (
    PARTITION BY account_id ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS DECIMAL(28,2)) END AS cumulative_balance
FROM transactions WHERE account_id IS NOT NULL"""

RUNNING_BALANCES_BY_DATE_SQL = STAGED_CTE + """
SELECT transaction_id, account_id, date, amount, CASE WHEN amount IS NOT NULL THEN CAST(sum(amount) OVER (
    PARTITION BY account_id ORDER BY date, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS DECIMAL(28,2)) END AS running_balance
FROM transactions WHERE account_id IS NOT NULL AND date IS NOT NULL"""

FINAL_BALANCES_SQL = STAGED_CTE + f"""
SELECT account_id, {_total()} AS cumulative_balance FROM transactions WHERE account_id IS NOT NULL GROUP BY 1"""

MONTHLY_METRICS_SQL = STAGED_CTE + f"""
SELECT {MONTH} AS month, {_total()} AS total_amount, {_half_even('sum(amount)', 'count(amount)')} AS average_amount,
       count(amount)::BIGINT AS transaction_count
FROM transactions WHERE date IS NOT NULL GROUP BY 1"""

MONTHLY_METRICS_BY_TYPE_SQL = STAGED_CTE + f"""
SELECT {MONTH} AS month, transaction_type, {_total()} AS total_amount,
       {_half_even('sum(amount)', 'count(amount)')} AS average_amount, count(amount)::BIGINT AS transaction_count
FROM transactions WHERE date IS NOT NULL AND transaction_type IS NOT NULL GROUP BY 1, 2"""

MONTHLY_TOTALS_BY_ACCOUNT_TYPE_SQL = STAGED_CTE + f"""
SELECT {MONTH} AS month, a.account_type, {_total('t.amount')} AS total_amount,
       count(*)::BIGINT AS transaction_count, count(DISTINCT account_id)::BIGINT AS accounts
FROM transactions t JOIN accounts a USING (account_id)
WHERE t.date IS NOT NULL AND a.account_type IS NOT NULL GROUP BY 1, 2"""

MONTHLY_ACTIVE_ACCOUNTS_SQL = STAGED_CTE + f"""
SELECT {MONTH} AS month, count(DISTINCT account_id)::BIGINT AS active_accounts, count(*)::BIGINT AS transactions
FROM transactions WHERE date IS NOT NULL AND account_id IS NOT NULL GROUP BY 1"""

ACCOUNT_ACTIVITY_SPAN_SQL = STAGED_CTE + f"""
SELECT account_id, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS transactions,
       {_total()} AS total_amount
FROM transactions WHERE account_id IS NOT NULL GROUP BY 1"""

AVG_PER_CUSTOMER_SQL = STAGED_CTE + f"""
SELECT c.customer_id, {_half_even('sum(t.amount)', 'count(t.amount)')} AS average_transaction_amount
FROM transactions t JOIN customers c ON t.account_id = c.customer_id GROUP BY 1"""

AVG_PER_CUSTOMER_BY_OWNER_SQL = STAGED_CTE + f"""
SELECT a.customer_id, {_half_even('sum(t.amount)', 'count(t.amount)')} AS average_transaction_amount
FROM transactions t JOIN accounts a USING (account_id) JOIN customers c ON c.customer_id = a.customer_id
GROUP BY 1"""

CUSTOMER_SUMMARY_SQL = STAGED_CTE + f"""
SELECT c.customer_id, c.name, c.email,
       (SELECT count(*) FROM accounts a WHERE a.customer_id = c.customer_id)::BIGINT AS accounts,
       count(t.transaction_id)::BIGINT AS transactions, {_total('t.amount')} AS total_amount,
       {_half_even('sum(t.amount)', 'count(t.amount)')} AS average_amount,
       max(t.date) AS last_transaction_date
FROM customers c
LEFT JOIN accounts a ON a.customer_id = c.customer_id
LEFT JOIN transactions t ON t.account_id = a.account_id
GROUP BY c.customer_id, c.name, c.email"""

NET_BALANCE_BY_ACCOUNT_SQL = STAGED_CTE + """
SELECT a.account_id, a.balance AS opening_balance,
       CAST(coalesce(sum(t.amount) FILTER (WHERE lower(t.transaction_type) = 'credit'), 0) AS DECIMAL(28,2)) AS credits,
       CAST(coalesce(sum(t.amount) FILTER (WHERE lower(t.transaction_type) = 'debit'), 0) AS DECIMAL(28,2)) AS debits,
       count(t.transaction_id)::BIGINT AS transactions,
       CAST(coalesce(a.balance, 0)
            + coalesce(sum(t.amount) FILTER (WHERE lower(t.transaction_type) = 'credit'), 0)
            - coalesce(sum(t.amount) FILTER (WHERE lower(t.transaction_type) = 'debit'), 0) AS DECIMAL(28,2)) AS net_balance
FROM accounts a LEFT JOIN transactions t USING (account_id)
GROUP BY a.account_id, a.balance"""

MONTHLY_NET_FLOW_SQL = STAGED_CTE + f"""
SELECT {MONTH} AS month,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(transaction_type) = 'credit'), 0) AS DECIMAL(28,2)) AS credits,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(transaction_type) = 'debit'), 0) AS DECIMAL(28,2)) AS debits,
       count(amount) FILTER (WHERE lower(transaction_type) = 'credit')::BIGINT AS credit_count,
       count(amount) FILTER (WHERE lower(transaction_type) = 'debit')::BIGINT AS debit_count,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(transaction_type) = 'credit'), 0)
            - coalesce(sum(amount) FILTER (WHERE lower(transaction_type) = 'debit'), 0) AS DECIMAL(28,2)) AS net_flow
FROM transactions WHERE date IS NOT NULL GROUP BY 1"""

_FEATURES = f"""
, facts AS (
  SELECT t.account_id, max(t.date) AS last_transaction_date
  FROM transactions t WHERE t.account_id IS NOT NULL GROUP BY 1),
features0 AS (
  SELECT t.transaction_id, t.account_id, t.date, t.amount, t.transaction_type, a.customer_id, a.account_type,
         a.balance, a.created_date, c.name, c.email, c.join_date, f.last_transaction_date,
         ({AS_OF} - f.last_transaction_date)::INTEGER AS last_transaction_days_ago,
         ({AS_OF} - c.join_date)::BIGINT AS _join_days
  FROM transactions t
  LEFT JOIN accounts a ON a.account_id = t.account_id
  LEFT JOIN customers c ON c.customer_id = a.customer_id
  LEFT JOIN facts f ON f.account_id = t.account_id),
fill AS (SELECT CAST(sum(_join_days) AS DOUBLE) / count(_join_days) AS mean_days FROM features0),
features AS (
  SELECT * EXCLUDE (_join_days), coalesce(CAST(_join_days AS DOUBLE), (SELECT mean_days FROM fill)) AS join_days_ago
  FROM features0),
labels AS (
  SELECT *, (CASE WHEN last_transaction_days_ago > 400 THEN 1 ELSE 0 END)::INTEGER AS churn FROM features)
"""

CHURN_FEATURES_SQL = STAGED_CTE + _FEATURES + "SELECT * FROM features"
CHURN_LABELS_SQL = STAGED_CTE + _FEATURES + "SELECT * FROM labels"
CHURN_RESULTS_SQL = CHURN_LABELS_SQL
CHURN_CLASS_BALANCE_SQL = STAGED_CTE + _FEATURES + "SELECT churn, count(*)::BIGINT AS rows FROM labels GROUP BY 1"
CHURN_MULTI_THRESHOLD_SQL = STAGED_CTE + _FEATURES + """
SELECT transaction_id, account_id, th.threshold_days, last_transaction_days_ago,
       (CASE WHEN last_transaction_days_ago > th.threshold_days THEN 1 ELSE 0 END)::INTEGER AS churn
FROM features, (SELECT unnest([30, 60, 90])::INTEGER AS threshold_days) th"""
CHURN_SPLIT_SQL = STAGED_CTE + _FEATURES + """
SELECT transaction_id, churn,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(transaction_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM labels"""
CHURNED_ACCOUNTS_SQL = STAGED_CTE + _FEATURES + """
SELECT DISTINCT account_id, customer_id, last_transaction_date, last_transaction_days_ago, churn
FROM labels WHERE account_id IS NOT NULL"""
CHURN_RATE_BY_ACCOUNT_TYPE_SQL = STAGED_CTE + _FEATURES + """
, churned AS (SELECT DISTINCT account_id, churn FROM labels WHERE account_id IS NOT NULL)
SELECT a.account_type, count(*)::BIGINT AS accounts, sum(churn)::BIGINT AS churned,
       CAST(sum(churn) AS DOUBLE) / count(*) AS churn_rate
FROM churned JOIN accounts a USING (account_id) WHERE a.account_type IS NOT NULL GROUP BY 1"""

INACTIVE_ACCOUNTS_SQL = STAGED_CTE + f"""
SELECT a.account_id, a.customer_id, a.account_type, l.last_transaction_date,
       ({AS_OF} - l.last_transaction_date)::INTEGER AS days_inactive
FROM accounts a LEFT JOIN (SELECT account_id, max(date) AS last_transaction_date FROM transactions
                           WHERE account_id IS NOT NULL GROUP BY 1) l USING (account_id)
WHERE l.last_transaction_date IS NULL OR {AS_OF} - l.last_transaction_date > 400"""

CHURN_FEATURES_LEAK_FREE_SQL = STAGED_CTE + """
, used AS (
  SELECT account_id, max(date) FILTER (WHERE date < DATE '2023-05-28') AS last_date, max(date) AS latest
  FROM transactions WHERE account_id IS NOT NULL GROUP BY 1 HAVING min(date) < DATE '2023-05-28'),
rows AS (
  SELECT u.account_id, a.customer_id, (DATE '2023-05-28' - last_date)::INTEGER AS last_transaction_days_ago,
         CASE WHEN c.join_date < DATE '2023-05-28' THEN DATE '2023-05-28' - c.join_date END AS days,
         (latest < DATE '2023-05-28')::INTEGER AS churn
  FROM used u LEFT JOIN accounts a USING (account_id) LEFT JOIN customers c ON c.customer_id = a.customer_id)
SELECT account_id, customer_id, last_transaction_days_ago,
       coalesce(days::DOUBLE, (SELECT sum(days)::DOUBLE / count(days) FROM rows)) AS join_days_ago, churn FROM rows"""

# The state at the end of each month is computed anew from the lines known by then.
MONTHLY_RESTATEMENTS_SQL = STAGED_CTE + """
, ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(extracted_at)), date_trunc('month', max(extracted_at)), INTERVAL 1 MONTH)) AS known
  FROM transactions_lines),
current AS (
  SELECT *, row_number() OVER (PARTITION BY known, transaction_id ORDER BY extracted_at DESC, account_id DESC NULLS LAST, date DESC NULLS LAST,
                               amount DESC NULLS LAST, transaction_type DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM ends JOIN transactions_lines ON valid AND extracted_at < known + INTERVAL 1 MONTH),
states AS (
  SELECT known, strftime(date, '%Y-%m') AS month, sum(amount) AS total, count(amount) AS n
  FROM current WHERE rn = 1 AND date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT m.month, e.known, coalesce(s.total, 0) AS total, coalesce(s.n, 0) AS n
  FROM (SELECT DISTINCT month FROM states) m CROSS JOIN ends e LEFT JOIN states s ON s.month = m.month AND s.known = e.known),
steps AS (
  SELECT *, total - coalesce(lag(total) OVER w, 0) AS change, n - coalesce(lag(n) OVER w, 0) AS change_n
  FROM grid WINDOW w AS (PARTITION BY month ORDER BY known))
SELECT month, strftime(known, '%Y-%m') AS known_month, total::DECIMAL(28,2) AS total_amount, n::BIGINT AS transaction_count,
       change::DECIMAL(28,2) AS change_amount, change_n::BIGINT AS change_count
FROM steps WHERE change <> 0 OR change_n <> 0"""

CUSTOMER_RETENTION_SQL = STAGED_CTE + f"""
, cohorts AS (SELECT customer_id, date_trunc('month', join_date)::DATE AS joined FROM customers WHERE join_date IS NOT NULL),
grid AS (
  SELECT joined, customers, unnest(generate_series(joined, {AS_OF} - INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month
  FROM (SELECT joined, count(*) AS customers FROM cohorts GROUP BY 1)),
active AS (
  SELECT c.joined, date_trunc('month', t.date)::DATE AS month, count(DISTINCT c.customer_id) AS n
  FROM cohorts c JOIN accounts a USING (customer_id) JOIN transactions t USING (account_id) WHERE t.date IS NOT NULL GROUP BY ALL)
SELECT strftime(joined, '%Y-%m') AS join_month, date_diff('month', joined, month)::INTEGER AS months_since_join, customers,
       coalesce(n, 0)::BIGINT AS active_customers, coalesce(n, 0) / customers::DOUBLE AS retention
FROM grid LEFT JOIN active USING (joined, month)"""

ACCOUNT_STATEMENTS_SQL = STAGED_CTE + f"""
, moves AS (
  SELECT account_id, {MONTH} AS month, coalesce(sum(amount) FILTER (WHERE transaction_type = 'credit'), 0) AS credits,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'debit'), 0) AS debits, count(*) AS transactions
  FROM transactions WHERE date IS NOT NULL GROUP BY ALL)
SELECT m.account_id, m.month,
       (a.balance + coalesce((SELECT sum(e.credits - e.debits) FROM moves e WHERE e.account_id = m.account_id AND e.month < m.month), 0))::DECIMAL(28,2) AS opening_balance,
       credits::DECIMAL(28,2) AS credits, debits::DECIMAL(28,2) AS debits,
       (a.balance + (SELECT sum(e.credits - e.debits) FROM moves e WHERE e.account_id = m.account_id AND e.month <= m.month))::DECIMAL(28,2) AS closing_balance,
       transactions::BIGINT AS transactions
FROM moves m JOIN accounts a USING (account_id)"""


def _float_select(table: str, column: str) -> str:
    value = f"CAST({column} AS DOUBLE)"
    # A finite value beyond single precision's range can't be cast; its error is infinite.
    error = (f"CASE WHEN NOT isfinite({value}) THEN 0 WHEN try_cast({value} AS FLOAT) IS NULL THEN 'Infinity'::DOUBLE "
             f"ELSE abs({value} - CAST(CAST({value} AS FLOAT) AS DOUBLE)) END")
    return (f"SELECT table_name, column_name, max_error, CASE WHEN max_error <= 0.0005 THEN 'float' ELSE 'double' END AS narrow_type FROM "
            f"(SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(max({error}), 0)::DOUBLE AS max_error FROM {table} WHERE {column} IS NOT NULL)")


NARROW_FLOATS_SQL = STAGED_CTE + "\n" + "\nUNION ALL\n".join(
    _float_select(table, column) for table, columns in {
        "lineitem": ("l_quantity", "l_extendedprice", "l_discount", "l_tax"), "orders": ("o_totalprice",), "part": ("p_retailprice",),
        "customer": ("c_acctbal",), "accounts": ("balance",), "transactions": ("amount",)}.items() for column in columns)

SILENCE_SURVIVAL_SQL = STAGED_CTE + f"""
, active AS (SELECT DISTINCT account_id, date FROM transactions WHERE account_id IS NOT NULL AND date < {AS_OF}),
silences AS (
  SELECT coalesce(back, {AS_OF} - 1) - date AS days, back IS NOT NULL AS ended
  FROM (SELECT date, lead(date) OVER (PARTITION BY account_id ORDER BY date) AS back FROM active)),
lengths AS (
  SELECT days, (SELECT count(*) FROM silences s WHERE s.days >= r.days) AS at_risk, count(*) AS returned FROM silences r WHERE ended GROUP BY days)
SELECT days::INTEGER AS silence_days, at_risk::BIGINT AS at_risk, returned::BIGINT AS returned,
       (SELECT product(1 - e.returned / e.at_risk::DOUBLE) FROM lengths e WHERE e.days <= lengths.days) AS still_silent
FROM lengths"""

# Each overdrawn day belongs to the stretch that the days since the last one at 0 or above make.
OVERDRAFT_PERIODS_SQL = STAGED_CTE + """
, closings AS (
  SELECT account_id, NULL::DATE AS date, balance AS closing FROM accounts WHERE balance IS NOT NULL
  UNION ALL
  SELECT d.account_id, d.date, a.balance + (
      SELECT coalesce(sum(CASE t.transaction_type WHEN 'credit' THEN t.amount WHEN 'debit' THEN -t.amount END), 0)
      FROM transactions t WHERE t.account_id = d.account_id AND t.date <= d.date)
  FROM (SELECT DISTINCT account_id, date FROM transactions WHERE date IS NOT NULL) d JOIN accounts a USING (account_id) WHERE a.balance IS NOT NULL),
stretches AS (
  SELECT *, count(*) FILTER (WHERE closing >= 0) OVER (PARTITION BY account_id ORDER BY date NULLS FIRST) AS good_days,
         min(date) FILTER (WHERE closing >= 0) OVER (PARTITION BY account_id ORDER BY date NULLS FIRST ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS over
  FROM closings)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY good_days)::INTEGER AS period,
       CASE WHEN count(*) = count(date) THEN min(date) END AS start_date, min(over) AS end_date, min(closing)::DECIMAL(28,2) AS lowest_balance
FROM stretches WHERE closing < 0 GROUP BY account_id, good_days"""

SPLIT_HIGH_RISK_SQL = STAGED_CTE + """
, small AS (
  SELECT c.customer_id, t.date, t.amount FROM transactions t JOIN accounts a USING (account_id) JOIN customers c ON c.customer_id = a.customer_id
  WHERE t.date IS NOT NULL AND t.amount <= 10000)
SELECT d.customer_id, d.date, count(*)::BIGINT AS transactions, sum(s.amount)::DECIMAL(28,2) AS total_amount
FROM (SELECT DISTINCT customer_id, date FROM small) d JOIN small s ON s.customer_id = d.customer_id AND s.date BETWEEN d.date - 6 AND d.date
GROUP BY 1, 2 HAVING sum(s.amount) > 10000"""

CUSTOMER_SEGMENTS_SQL = STAGED_CTE + f"""
, active AS (
  SELECT c.customer_id, ({AS_OF} - max(t.date))::INTEGER AS last_transaction_days_ago, count(*)::BIGINT AS transactions, {_total('t.amount')} AS total_amount
  FROM transactions t JOIN accounts a USING (account_id) JOIN customers c ON c.customer_id = a.customer_id WHERE t.date IS NOT NULL GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_transaction_days_ago DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INTEGER AS amount_score
FROM active"""

#: Query name to its SQL statement.
CATALOG_SQL = {
    "stage_customers": STAGE_CUSTOMERS_SQL,
    "stage_accounts": STAGE_ACCOUNTS_SQL,
    "stage_transactions": STAGE_TRANSACTIONS_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "landing_to_staging": LANDING_TO_STAGING_SQL,
    "clean_values": CLEAN_VALUES_SQL,
    "clean_headers": CLEAN_HEADERS_SQL,
    "ingest_csv": INGEST_CSV_SQL,
    "ingest_many": INGEST_MANY_SQL,
    "shape_check": SHAPE_CHECK_SQL,
    "infer_column_types": INFER_COLUMN_TYPES_SQL,
    "narrow_types": NARROW_TYPES_SQL,
    "column_quality_profile": COLUMN_QUALITY_PROFILE_SQL,
    "category_spellings": CATEGORY_SPELLINGS_SQL,
    "duplicate_transaction_report": DUPLICATE_TRANSACTION_REPORT_SQL,
    "late_transactions": LATE_TRANSACTIONS_SQL,
    "orphan_transactions": ORPHAN_TRANSACTIONS_SQL,
    "orphan_accounts": ORPHAN_ACCOUNTS_SQL,
    "transactions_before_account_open": TRANSACTIONS_BEFORE_ACCOUNT_OPEN_SQL,
    "totals_by_customer_and_type": TOTALS_BY_CUSTOMER_AND_TYPE_SQL,
    "totals_by_account_type": TOTALS_BY_ACCOUNT_TYPE_SQL,
    "high_risk_rows": HIGH_RISK_ROWS_SQL,
    "high_risk_totals": HIGH_RISK_TOTALS_SQL,
    "high_risk_by_customer": HIGH_RISK_BY_CUSTOMER_SQL,
    "high_risk_monthly": HIGH_RISK_MONTHLY_SQL,
    "running_balances": RUNNING_BALANCES_SQL,
    "running_balances_by_date": RUNNING_BALANCES_BY_DATE_SQL,
    "final_balances": FINAL_BALANCES_SQL,
    "monthly_metrics": MONTHLY_METRICS_SQL,
    "monthly_metrics_by_type": MONTHLY_METRICS_BY_TYPE_SQL,
    "monthly_totals_by_account_type": MONTHLY_TOTALS_BY_ACCOUNT_TYPE_SQL,
    "monthly_active_accounts": MONTHLY_ACTIVE_ACCOUNTS_SQL,
    "account_activity_span": ACCOUNT_ACTIVITY_SPAN_SQL,
    "avg_per_customer": AVG_PER_CUSTOMER_SQL,
    "avg_per_customer_by_owner": AVG_PER_CUSTOMER_BY_OWNER_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "churn_features": CHURN_FEATURES_SQL,
    "churn_labels": CHURN_LABELS_SQL,
    "churn_results": CHURN_RESULTS_SQL,
    "churn_class_balance": CHURN_CLASS_BALANCE_SQL,
    "churn_multi_threshold": CHURN_MULTI_THRESHOLD_SQL,
    "churn_split": CHURN_SPLIT_SQL,
    "churned_accounts": CHURNED_ACCOUNTS_SQL,
    "churn_rate_by_account_type": CHURN_RATE_BY_ACCOUNT_TYPE_SQL,
    "inactive_accounts": INACTIVE_ACCOUNTS_SQL,
    "incremental_upsert_transactions": STAGE_TRANSACTIONS_SQL,
    "net_balance_by_account": NET_BALANCE_BY_ACCOUNT_SQL,
    "monthly_net_flow": MONTHLY_NET_FLOW_SQL,
    "churn_features_leak_free": CHURN_FEATURES_LEAK_FREE_SQL,
    "monthly_restatements": MONTHLY_RESTATEMENTS_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "account_statements": ACCOUNT_STATEMENTS_SQL,
    "narrow_floats": NARROW_FLOATS_SQL,
    "silence_survival": SILENCE_SURVIVAL_SQL,
    "overdraft_periods": OVERDRAFT_PERIODS_SQL,
    "split_high_risk": SPLIT_HIGH_RISK_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
}
