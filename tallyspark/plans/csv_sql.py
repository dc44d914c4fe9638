"""Independent SQL (DuckDB dialect) for the CSV-upload jobs.

Fields are pulled with a quote-aware pattern (each match is a quoted field or a run of
non-commas, after the line start or a comma) and unquoted; the field rules then match the
statement-line rules with the ``yyyy-M-d`` pattern.
"""

from tallyspark.plans.ledger_sql import _WS, _date_from_pattern, _nulled, _pattern_regex

_SPLIT = """
SELECT file_id, account_id, file_name, line_no, line,
       list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
FROM csv_lines"""

_VERDICT = f"""
WITH split AS ({_SPLIT}),
hdr AS (
    SELECT file_id, len(fields) AS n_header,
           coalesce(list_position(fields, 'date'), 0) AS p_date,
           coalesce(list_position(fields, 'amount'), 0) AS p_amount,
           coalesce(list_position(fields, 'category'), 0) AS p_category,
           coalesce(list_position(fields, 'merchant'), 0) AS p_merchant
    FROM split WHERE line_no = 1
),
files AS (
    SELECT file_id, arg_min(account_id, line_no) AS account_id, arg_min(file_name, line_no) AS file_name
    FROM split GROUP BY file_id
),
long_lines AS (
    SELECT s.file_id, min(s.line_no) AS bad_line FROM split s JOIN hdr h USING (file_id)
    WHERE s.line_no > 1 AND len(s.fields) > h.n_header GROUP BY s.file_id
),
verdict AS (
    SELECT f.file_id, f.account_id, f.file_name, h.p_date, h.p_amount, h.p_category, h.p_merchant,
        CASE WHEN coalesce(h.p_date, 0) = 0 THEN 'date'
             WHEN h.p_amount = 0 THEN 'amount'
             WHEN h.p_category = 0 THEN 'category'
             WHEN h.p_merchant = 0 THEN 'merchant' END AS missing_column,
        l.bad_line
    FROM files f LEFT JOIN hdr h USING (file_id) LEFT JOIN long_lines l USING (file_id)
)"""

CSV_HEADER_CHECK_SQL = f"""{_VERDICT}
SELECT file_id, account_id, file_name,
       CASE WHEN missing_column IS NOT NULL THEN 'missing_column' ELSE 'too_many_fields' END AS reason,
       missing_column,
       CAST(CASE WHEN missing_column IS NULL THEN bad_line END AS INTEGER) AS bad_line
FROM verdict WHERE missing_column IS NOT NULL OR bad_line IS NOT NULL"""

CSV_INGEST_SQL = f"""{_VERDICT}
SELECT s.file_id, s.account_id, s.line_no,
       {_nulled('s.fields[v.p_date]')} AS date,
       {_nulled('s.fields[v.p_amount]')} AS amount,
       {_nulled('s.fields[v.p_category]')} AS category,
       {_nulled('s.fields[v.p_merchant]')} AS merchant
FROM split s JOIN verdict v USING (file_id)
WHERE v.missing_column IS NULL AND v.bad_line IS NULL AND s.line_no > 1 AND s.line <> ''"""

_FMT = "'yyyy-M-d'"
_AMOUNT_RE = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_TYPED = f"""
SELECT file_id, line_no, account_id, date AS raw_date, amount AS raw_amount,
       (date IS NULL AND amount IS NULL AND category IS NULL AND merchant IS NULL) AS blank,
       CASE WHEN regexp_full_match(date, '^' || {_pattern_regex(_FMT)} || '$')
            THEN {_date_from_pattern('date', _FMT)} END AS d,
       CASE WHEN regexp_full_match(amount, {_AMOUNT_RE})
            THEN TRY_CAST(trim(amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS a0,
       regexp_replace(coalesce(category, 'Uncategorized'), '^{_WS}+|{_WS}+$', '', 'g') AS category,
       regexp_replace(coalesce(merchant, 'Unknown'), '^{_WS}+|{_WS}+$', '', 'g') AS merchant
FROM ({CSV_INGEST_SQL})"""

_CSV_TX = f"""
SELECT account_id, file_id, line_no, d AS date, a0 AS amount, category, merchant
FROM ({_TYPED}) WHERE NOT blank AND d IS NOT NULL AND a0 IS NOT NULL AND isfinite(a0)"""

CSV_REJECTED_ROWS_SQL = f"""
SELECT file_id, line_no, account_id,
       CASE WHEN blank THEN 'blank' WHEN d IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason,
       raw_date, raw_amount
FROM ({_TYPED}) WHERE blank OR d IS NULL OR a0 IS NULL OR NOT isfinite(a0)"""

LOAD_CSV_LEDGER_SQL = f"SELECT count(*) AS rows_loaded FROM ({_CSV_TX})"

CSV_MONTHLY_TREND_SQL = f"""
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_spent, count(*) AS transaction_count
FROM ({_CSV_TX}) GROUP BY 1, 2"""
