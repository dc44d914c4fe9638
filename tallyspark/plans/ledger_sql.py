"""Independent SQL (DuckDB dialect) stating what the ledger jobs return.

Each constant is an independent formulation of one job over the raw tables, registered as
views under their table names; the test suite runs it in DuckDB and compares the rows with
the Spark job. Sums are taken as DECIMAL(38,6), as the jobs do.
"""

from tallyspark.functions.tokens import MISSING_VALUE_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS)

# Outer white space in the Unicode sense, for RE2.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _pattern_regex(fmt: str) -> str:
    out = f"regexp_replace({fmt}, '([.^$|?*+()\\[\\]{{}}\\\\])', '\\\\\\1', 'g')"
    for run, digits in (
        ("yyyy", "[0-9]{4}"), ("yy", "[0-9]{2}"), ("MM", "[0-9]{2}"), ("M", "[0-9]{1,2}"),
        ("dd", "[0-9]{2}"), ("d", "[0-9]{1,2}"), ("HH", "[0-9]{2}"), ("H", "[0-9]{1,2}"),
        ("mm", "[0-9]{2}"), ("m", "[0-9]{1,2}"), ("ss", "[0-9]{2}"), ("s", "[0-9]{1,2}"),
    ):
        out = f"replace({out}, '{run}', '{digits}')"
    return out


def _date_from_pattern(d: str, fmt: str) -> str:
    """Pair the date's digit runs with the pattern's letter runs, then validate the day."""
    digits = f"list_filter(string_split_regex({d}, '[^0-9]+'), lambda x: x <> '')"
    firsts = f"list_transform(list_filter(string_split_regex({fmt}, '[^a-zA-Z]+'), lambda x: x <> ''), lambda x: x[1])"

    def part(letter: str) -> str:
        return f"{digits}[list_position({firsts}, '{letter}')]"

    ymd = f"try_strptime({part('y')} || '-' || {part('M')} || '-' || {part('d')}, '%Y-%m-%d')"
    clock_ok = " AND ".join(
        f"coalesce(TRY_CAST({part(letter)} AS INTEGER) <= {top}, TRUE)"
        for letter, top in (("H", 23), ("m", 59), ("s", 59))
    )
    return f"CASE WHEN {clock_ok} THEN CAST({ymd} AS DATE) END"


def _parsed_lines(uploads: str = "rk = 1") -> str:
    fmt = "coalesce(c.date_format, 'yyyy-M-d')"
    d = _nulled("l.date")
    a = _nulled("l.amount")
    amount_re = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
    return f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY account_id, file_name
                                     ORDER BY uploaded_at DESC, file_id DESC) AS rk
        FROM ledger_files
    ),
    cur AS (SELECT file_id, account_id, date_format FROM ranked WHERE {uploads}),
    lines AS (
        SELECT DISTINCT ON (file_id, line_no) file_id, line_no, date, amount, category, merchant
        FROM ledger_entries
    ),
    typed AS (
        SELECT c.account_id, l.file_id, l.line_no, l.date AS raw_date, l.amount AS raw_amount,
            CASE WHEN regexp_full_match({d}, '^' || {_pattern_regex(fmt)} || '$')
                 THEN {_date_from_pattern(d, fmt)} END AS date,
            CASE WHEN regexp_full_match({a}, {amount_re})
                 THEN TRY_CAST(trim({a}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS amount0,
            regexp_replace(coalesce({_nulled('l.category')}, 'Uncategorized'), '^{_WS}+|{_WS}+$', '', 'g') AS category,
            regexp_replace(coalesce({_nulled('l.merchant')}, 'Unknown'), '^{_WS}+|{_WS}+$', '', 'g') AS merchant
        FROM lines l JOIN cur c USING (file_id)
    )
    SELECT account_id, file_id, line_no, raw_date, raw_amount, date,
           CASE WHEN isfinite(amount0) THEN amount0 END AS amount, category, merchant
    FROM typed
    """


PARSED_LINES_SQL = _parsed_lines()

CLEAN_LEDGER_SQL = f"""
SELECT account_id, file_id, line_no, date, amount, category, merchant
FROM ({PARSED_LINES_SQL}) p
WHERE date IS NOT NULL AND amount IS NOT NULL
"""

REJECTED_ROWS_SQL = f"""
SELECT file_id, line_no, account_id,
       CASE WHEN date IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason, raw_date, raw_amount
FROM ({PARSED_LINES_SQL}) p
WHERE date IS NULL OR amount IS NULL
"""

SUPERSEDED_UPLOADS_SQL = """
SELECT file_id, account_id, file_name, uploaded_at, current_file_id FROM (
    SELECT *, first_value(file_id) OVER (PARTITION BY account_id, file_name
                                         ORDER BY uploaded_at DESC, file_id DESC) AS current_file_id
    FROM ledger_files)
WHERE file_id <> current_file_id
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT file_id, line_no, any_value(account_id) AS account_id, count(*) AS copies
FROM ledger_entries GROUP BY file_id, line_no HAVING count(*) > 1
"""

UNKNOWN_ACCOUNT_LINES_SQL = f"""
SELECT file_id, line_no, account_id FROM ({CLEAN_LEDGER_SQL}) t
WHERE account_id NOT IN (SELECT account_id FROM accounts)
"""

LEDGER_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({CLEAN_LEDGER_SQL}) t"

_TX = f"WITH tx AS ({CLEAN_LEDGER_SQL})"
_SPEND = "CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE)"

TOTAL_SPENDING_SQL = f"{_TX} SELECT coalesce({_SPEND}, 0.0) AS total_spending FROM tx"

SPENDING_BY_CATEGORY_SQL = f"""{_TX}
SELECT category, {_SPEND} AS total_spent, count(*) AS transaction_count FROM tx
GROUP BY category ORDER BY total_spent DESC, category"""

MONTHLY_TREND_SQL = f"""{_TX}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, {_SPEND} AS total_spent,
       count(*) AS transaction_count
FROM tx GROUP BY 1 ORDER BY 1"""

SPENDING_BY_MERCHANT_SQL = f"""{_TX}
SELECT merchant, {_SPEND} AS total_spent, count(*) AS transaction_count FROM tx
GROUP BY merchant ORDER BY total_spent DESC, merchant"""

TOP_MERCHANTS_SQL = SPENDING_BY_MERCHANT_SQL + " LIMIT 10"
TOP_MERCHANTS_LIMIT_5_SQL = SPENDING_BY_MERCHANT_SQL + " LIMIT 5"

CATEGORY_MONTH_SPEND_SQL = f"""{_TX}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, category, {_SPEND} AS total_spent
FROM tx GROUP BY 1, 2 ORDER BY category, month"""

COVERAGE_PROFILE_SQL = f"""{_TX}
SELECT count(*) AS row_count, count(DISTINCT category) AS category_count,
       count(DISTINCT merchant) AS merchant_count, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) AS INTEGER) AS span_days
FROM tx"""

TOTAL_SPENDING_PER_ACCOUNT_SQL = f"""{_TX}
SELECT account_id, {_SPEND} AS total_spending FROM tx GROUP BY account_id"""

SPENDING_BY_CATEGORY_PER_ACCOUNT_SQL = f"""{_TX}
SELECT account_id, category, {_SPEND} AS total_spent, count(*) AS transaction_count FROM tx
GROUP BY account_id, category ORDER BY account_id, total_spent DESC, category"""

MONTHLY_TREND_PER_ACCOUNT_SQL = f"""{_TX}
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, {_SPEND} AS total_spent,
       count(*) AS transaction_count
FROM tx GROUP BY 1, 2 ORDER BY 1, 2"""

TOP_MERCHANTS_PER_ACCOUNT_SQL = f"""{_TX}
SELECT * FROM (
    SELECT account_id,
           CAST(row_number() OVER (PARTITION BY account_id ORDER BY total_spent DESC, merchant) AS INTEGER) AS rank,
           merchant, total_spent, transaction_count
    FROM (SELECT account_id, merchant, {_SPEND} AS total_spent, count(*) AS transaction_count
          FROM tx GROUP BY account_id, merchant))
WHERE rank <= 10 ORDER BY account_id, rank"""

TOP_MERCHANTS_PER_CATEGORY_SQL = f"""{_TX}
SELECT * FROM (
    SELECT category,
           CAST(row_number() OVER (PARTITION BY category ORDER BY total_spent DESC, merchant) AS INTEGER) AS rank,
           merchant, total_spent, transaction_count
    FROM (SELECT category, merchant, {_SPEND} AS total_spent, count(*) AS transaction_count
          FROM tx GROUP BY category, merchant))
WHERE rank <= 10 ORDER BY category, rank"""

CATEGORY_MONTH_SPEND_PER_ACCOUNT_SQL = f"""{_TX}
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category, {_SPEND} AS total_spent
FROM tx GROUP BY 1, 2, 3"""

COVERAGE_PROFILE_PER_ACCOUNT_SQL = f"""{_TX}
SELECT account_id, count(*) AS row_count, count(DISTINCT category) AS category_count,
       count(DISTINCT merchant) AS merchant_count, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) AS INTEGER) AS span_days
FROM tx GROUP BY account_id"""

# Coverage of April 2022 to March 2023; its label counts are exact.
PERIOD_COVERAGE_SQL = f"""{COVERAGE_PROFILE_PER_ACCOUNT_SQL.removesuffix("GROUP BY account_id")}
WHERE date >= DATE '2022-04-01' AND date < DATE '2023-04-01' GROUP BY account_id"""

_EARLY_LEDGER_SQL = CLEAN_LEDGER_SQL.replace(
    "FROM ledger_files", "FROM (SELECT * FROM ledger_files WHERE uploaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00') f"
)

PUBLISH_LEDGER_SQL = f"""
SELECT version, count(amount) AS row_count, CAST(coalesce(sum(CAST(amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_spending,
       version = 2 AS is_current
FROM (VALUES (1), (2)) v(version)
LEFT JOIN (SELECT 1 AS version, amount FROM ({_EARLY_LEDGER_SQL}) UNION ALL SELECT 2, amount FROM ({CLEAN_LEDGER_SQL})) t
USING (version) GROUP BY version"""

LOAD_LEDGER_SQL = f"SELECT count(*) AS rows_loaded FROM ({CLEAN_LEDGER_SQL}) t"

RECURRING_PAYMENTS_SQL = f"""{_TX},
charged AS (SELECT DISTINCT account_id, merchant, amount, CAST(date_trunc('month', date) AS DATE) AS month
            FROM tx WHERE amount > 0),
starts AS (SELECT * FROM charged c WHERE NOT EXISTS (
    SELECT 1 FROM charged p WHERE p.account_id = c.account_id AND p.merchant = c.merchant AND p.amount = c.amount
    AND p.month = c.month - INTERVAL 1 MONTH)),
ends AS (SELECT * FROM charged c WHERE NOT EXISTS (
    SELECT 1 FROM charged n WHERE n.account_id = c.account_id AND n.merchant = c.merchant AND n.amount = c.amount
    AND n.month = c.month + INTERVAL 1 MONTH))
SELECT s.account_id, s.merchant, s.amount, s.month AS first_month, min(e.month) AS last_month,
       CAST(date_diff('month', s.month, min(e.month)) + 1 AS INTEGER) AS months
FROM starts s JOIN ends e ON e.account_id = s.account_id AND e.merchant = s.merchant AND e.amount = s.amount
     AND e.month >= s.month
GROUP BY 1, 2, 3, 4 HAVING months >= 3"""

STATEMENT_CORRECTIONS_SQL = f"""
WITH pairs AS ({SUPERSEDED_UPLOADS_SQL}),
valid AS (SELECT * FROM ({_parsed_lines("TRUE")}) p WHERE date IS NOT NULL AND amount IS NOT NULL),
old AS (SELECT p.file_id AS pair, date, amount, category, merchant,
               row_number() OVER (PARTITION BY p.file_id, date, amount, category, merchant) AS k
        FROM pairs p JOIN valid v ON v.file_id = p.file_id),
cur AS (SELECT p.file_id AS pair, date, amount, category, merchant,
               row_number() OVER (PARTITION BY p.file_id, date, amount, category, merchant) AS k
        FROM pairs p JOIN valid v ON v.file_id = p.current_file_id),
removed AS (SELECT pair, count(*) AS n FROM old ANTI JOIN cur USING (pair, date, amount, category, merchant, k) GROUP BY pair),
added AS (SELECT pair, count(*) AS n FROM cur ANTI JOIN old USING (pair, date, amount, category, merchant, k) GROUP BY pair),
old_sum AS (SELECT pair, sum(CAST(amount AS DECIMAL(38,6))) AS s FROM old GROUP BY pair),
cur_sum AS (SELECT pair, sum(CAST(amount AS DECIMAL(38,6))) AS s FROM cur GROUP BY pair)
SELECT p.file_id, p.current_file_id, p.account_id, coalesce(r.n, 0) AS removed_count, coalesce(a.n, 0) AS added_count,
       CAST(coalesce(c.s, 0) - coalesce(o.s, 0) AS DOUBLE) AS total_change
FROM pairs p LEFT JOIN removed r ON r.pair = p.file_id LEFT JOIN added a ON a.pair = p.file_id
     LEFT JOIN old_sum o ON o.pair = p.file_id LEFT JOIN cur_sum c ON c.pair = p.file_id"""

SINGLE_CURRENCY_REPORT_SQL = f"""
    WITH rates AS (
        SELECT currency, rate_date, arg_max(usd_rate, rate_id) AS usd_rate FROM exchange_rates
        WHERE usd_rate > 0 AND isfinite(usd_rate) GROUP BY ALL
    ),
    tx AS (
        SELECT t.date, t.category, t.amount, a.currency FROM ({CLEAN_LEDGER_SQL}) t LEFT JOIN accounts a USING (account_id)
    ),
    priced AS (
        SELECT tx.*, CASE WHEN tx.currency = 'USD' THEN 1 ELSE r.usd_rate END AS rate
        FROM tx ASOF LEFT JOIN rates r ON tx.currency = r.currency AND tx.date >= r.rate_date
    )
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, category, SUM(amount * rate) AS total_usd,
           COUNT(rate) AS transaction_count, COUNT(*) - COUNT(rate) AS unconverted_count
    FROM priced GROUP BY ALL"""

# nfc_normalize, lower and the white space class state the same key as the job's Python function.
UNIFY_LABELS_SQL = f"""
    WITH spelled AS (
        SELECT kind, label, COUNT(*) AS transaction_count
        FROM (SELECT 'category' AS kind, category AS label FROM ({CLEAN_LEDGER_SQL})
              UNION ALL SELECT 'merchant', merchant FROM ({CLEAN_LEDGER_SQL}))
        GROUP BY ALL
    ),
    keyed AS (SELECT *, regexp_replace(lower(nfc_normalize(label)), '{_WS}+', ' ', 'g') AS key FROM spelled)
    SELECT kind, label, first_value(label) OVER (PARTITION BY kind, key ORDER BY transaction_count DESC, label) AS unified,
           transaction_count
    FROM keyed"""

# Ranks every merchant's categories within the account and over all accounts, and takes the first of each.
FILL_CATEGORIES_SQL = f"""
    WITH labels AS MATERIALIZED ({UNIFY_LABELS_SQL}),
    tx AS MATERIALIZED (
        SELECT t.file_id, t.line_no, t.account_id, m.unified AS merchant, c.unified AS category,
               lower(c.unified) IN ('', 'uncategorized') AS lacking, lower(m.unified) IN ('', 'unknown') AS unnamed
        FROM ({CLEAN_LEDGER_SQL}) t
        JOIN labels c ON c.kind = 'category' AND c.label = t.category
        JOIN labels m ON m.kind = 'merchant' AND m.label = t.merchant
    ),
    own AS (
        SELECT account_id, merchant, category FROM tx WHERE NOT lacking GROUP BY account_id, merchant, category
        QUALIFY row_number() OVER (PARTITION BY account_id, merchant ORDER BY count(*) DESC, category) = 1
    ),
    everywhere AS (
        SELECT merchant, category FROM tx WHERE NOT lacking GROUP BY merchant, category
        QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY count(*) DESC, category) = 1
    )
    SELECT tx.file_id, tx.line_no, tx.account_id, tx.merchant,
           CASE WHEN NOT unnamed THEN coalesce(own.category, everywhere.category) END AS found_category,
           CASE WHEN unnamed THEN 'none' WHEN own.category IS NOT NULL THEN 'account'
                WHEN everywhere.category IS NOT NULL THEN 'all' ELSE 'none' END AS source
    FROM tx LEFT JOIN own USING (account_id, merchant) LEFT JOIN everywhere ON everywhere.merchant = tx.merchant
    WHERE lacking"""
