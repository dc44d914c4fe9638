"""Independent SQL (DuckDB dialect) for the spike, forecast and display jobs.

Independent formulations over the raw tables, used by the test suite as oracles. The spike
decision is restated in 128-bit integer units of 10^-6: with d = 3t - S over the three
previous months (sum S, sum of squares Q), a month spikes when d > 0 and
2 d^2 > 12 (3Q - S^2), which is ``t > mean + 2 * sample_std`` without rounding.
"""

from tallyspark.plans.ledger_sql import CLEAN_LEDGER_SQL

_TX = f"WITH tx AS ({CLEAN_LEDGER_SQL})"
_EXACT = "SUM(CAST(amount AS DECIMAL(38,6)))"


def _baseline(keys: str) -> str:
    part = f"{keys}, category" if keys else "category"
    sel = f"{keys}, " if keys else ""
    return f"""{_TX},
cm AS (
    SELECT {sel}CAST(date_trunc('month', date) AS DATE) AS month, category,
           {_EXACT} AS exact_spent, CAST({_EXACT} AS DOUBLE) AS total_spent
    FROM tx GROUP BY ALL
),
u AS (SELECT *, CAST(exact_spent * 1000000 AS HUGEINT) AS t FROM cm),
win AS (
    SELECT *,
        count(*) OVER w AS n, sum(t) OVER w AS s, sum(t * t) OVER w AS q,
        min(total_spent) OVER w AS lo, max(total_spent) OVER w AS hi,
        avg(total_spent) OVER w AS mean_d, stddev_samp(total_spent) OVER w AS std_d
    FROM u
    WINDOW w AS (PARTITION BY {part} ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
scored AS (
    SELECT {sel}month, category, total_spent,
        CASE WHEN n = 3 THEN (CASE WHEN lo = hi THEN lo ELSE CAST(s AS DOUBLE) / 3e6 END) END AS rolling_mean,
        CASE WHEN n = 3 THEN (CASE WHEN lo = hi THEN 0.0 ELSE std_d END) END AS rolling_std,
        CASE WHEN n = 3 THEN (3 * t - s > 0 AND 2 * (3 * t - s) * (3 * t - s) > 12 * (3 * q - s * s)) END AS is_spike
    FROM win
)
SELECT {sel}month, category, total_spent, rolling_mean, rolling_std,
       rolling_mean + 2 * rolling_std AS threshold, total_spent - rolling_mean AS amount_above_normal,
       is_spike
FROM scored"""


_BASE = _baseline("")
_BASE_ACCT = _baseline("account_id")
_COLS = "month, category, total_spent, rolling_mean, rolling_std, threshold, amount_above_normal"

TRAILING_BASELINE_SQL = f"SELECT {_COLS} FROM ({_BASE})"
SPENDING_ANOMALIES_SQL = f"SELECT {_COLS} FROM ({_BASE}) WHERE is_spike ORDER BY month DESC, amount_above_normal DESC, category"
ANOMALY_REPORT_SQL = f"""
SELECT strftime(month, '%Y-%m') AS month, category, total_spent AS spending, rolling_mean AS rolling_mean_3m,
       rolling_std AS rolling_std_3m, amount_above_normal AS above_normal
FROM ({_BASE}) WHERE is_spike"""
TRAILING_BASELINE_PER_ACCOUNT_SQL = f"SELECT account_id, {_COLS} FROM ({_BASE_ACCT})"
SPENDING_ANOMALIES_PER_ACCOUNT_SQL = f"SELECT account_id, {_COLS} FROM ({_BASE_ACCT}) WHERE is_spike"
ANOMALY_REPORT_PER_ACCOUNT_SQL = f"""
SELECT account_id, strftime(month, '%Y-%m') AS month, category, total_spent AS spending,
       rolling_mean AS rolling_mean_3m, rolling_std AS rolling_std_3m, amount_above_normal AS above_normal
FROM ({_BASE_ACCT}) WHERE is_spike"""
SPIKE_COUNT_PER_ACCOUNT_SQL = f"""
SELECT account_id, count(*) AS spikes, max(month) AS latest_month, max(amount_above_normal) AS max_above_normal
FROM ({_BASE_ACCT}) WHERE is_spike GROUP BY account_id"""

# Monthly series of the whole ledger and of each account.
_MONTHLY = f"""{_TX}
SELECT CAST(date_trunc('month', date) AS DATE) AS ds, CAST({_EXACT} AS DOUBLE) AS y FROM tx GROUP BY 1"""
_MONTHLY_ACCT = f"""{_TX}
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS ds, CAST({_EXACT} AS DOUBLE) AS y
FROM tx GROUP BY 1, 2"""
_MONTHLY_CAT = f"""{_TX}
SELECT category, CAST(date_trunc('month', date) AS DATE) AS ds, CAST({_EXACT} AS DOUBLE) AS y
FROM tx GROUP BY 1, 2"""
_SUPPLIED = """
SELECT series_id, CAST(timezone('UTC', month) AS DATE) AS ds, SUM(total_spent) AS y
FROM series_points
WHERE month IS NOT NULL AND total_spent IS NOT NULL AND isfinite(total_spent)
GROUP BY 1, 2"""


def _drift(series: str, key: str) -> str:
    sel = f"{key}, " if key else ""
    group = f"GROUP BY {key}" if key else ""
    return f"""
WITH s AS ({series}),
sm AS (
    SELECT {sel}count(*) AS n, max(ds) AS last_ds, arg_min(y, ds) AS first_y, arg_max(y, ds) AS last_y
    FROM s {group}
),
f AS (
    SELECT {sel}CAST(last_ds + CAST(h.range AS INTEGER) AS DATE) AS ds,
           greatest(last_y + CAST(h.range AS DOUBLE) * ((last_y - first_y) / (n - 1)) / 30.4375, 0.0) AS yhat
    FROM sm, range(1, 31) h
    WHERE n >= 2
)
SELECT {sel}ds, yhat, yhat * 0.9 AS yhat_lower, yhat * 1.1 AS yhat_upper FROM f"""


PREPARE_SERIES_SQL = _SUPPLIED
DRIFT_FORECAST_SQL = _drift(_MONTHLY, "")
DRIFT_FORECAST_PER_ACCOUNT_SQL = _drift(_MONTHLY_ACCT, "account_id")
DRIFT_FORECAST_PER_CATEGORY_SQL = _drift(_MONTHLY_CAT, "category")
SUPPLIED_SERIES_FORECAST_SQL = _drift(_SUPPLIED, "series_id")

MONTHLY_CHANGE_SQL = f"""
SELECT account_id, ds, y, y - lag(y) OVER (PARTITION BY account_id ORDER BY ds) AS change
FROM ({_MONTHLY_ACCT})"""

SERIES_SUMMARY_SQL = f"""
SELECT account_id, count(*) AS n_points, min(ds) AS first_ds, max(ds) AS last_ds,
       arg_min(y, ds) AS first_y, arg_max(y, ds) AS last_y,
       CASE WHEN count(*) > 1 THEN (arg_max(y, ds) - arg_min(y, ds)) / (count(*) - 1) END AS mean_change
FROM ({_MONTHLY_ACCT}) GROUP BY account_id"""

FUTURE_CALENDAR_SQL = f"""
SELECT account_id, CAST(h.range AS INTEGER) AS h, CAST(last_ds + CAST(h.range AS INTEGER) AS DATE) AS ds
FROM (SELECT account_id, count(*) AS n, max(ds) AS last_ds FROM ({_MONTHLY_ACCT}) GROUP BY 1) sm,
     range(1, 31) h
WHERE n >= 2"""

FORECAST_TIMELINE_SQL = f"""
SELECT ds AS date, y AS historical_spending, CAST(NULL AS DOUBLE) AS predicted_spending FROM ({_MONTHLY})
UNION ALL
SELECT ds AS date, CAST(NULL AS DOUBLE), yhat FROM ({DRIFT_FORECAST_SQL})"""

FORECAST_TIMELINE_PER_ACCOUNT_SQL = f"""
SELECT account_id, ds AS date, y AS historical_spending, CAST(NULL AS DOUBLE) AS predicted_spending
FROM ({_MONTHLY_ACCT})
UNION ALL
SELECT account_id, ds AS date, CAST(NULL AS DOUBLE), yhat FROM ({DRIFT_FORECAST_PER_ACCOUNT_SQL})"""

LINEAR_TREND_FORECAST_SQL = f"""
WITH s AS (SELECT account_id, CAST(ds - DATE '1970-01-01' AS DOUBLE) AS t, y, ds FROM ({_MONTHLY_ACCT})),
fit AS (
    SELECT account_id, count(*) AS n, max(ds) AS last_ds, regr_slope(y, t) AS b, regr_intercept(y, t) AS a,
           regr_sxx(y, t) AS sxx, regr_syy(y, t) AS syy, regr_sxy(y, t) AS sxy, regr_avgx(y, t) AS mean_t
    FROM s GROUP BY account_id HAVING count(*) >= 3
),
f AS (
    SELECT account_id, CAST(last_ds + CAST(h.range AS INTEGER) AS DATE) AS ds,
           CAST((last_ds + CAST(h.range AS INTEGER)) - DATE '1970-01-01' AS DOUBLE) AS tf, *
    FROM fit, range(1, 31) h
),
g AS (
    SELECT account_id, ds, a + b * tf AS yhat,
           coalesce(1.2815515655446004 * sqrt(greatest(syy - sxy * sxy / sxx, 0.0) / (n - 2))
                    * sqrt(1.0 + 1.0 / n + (tf - mean_t) * (tf - mean_t) / sxx), 0.0) AS half
    FROM f
)
SELECT account_id, ds, yhat, yhat - half AS yhat_lower, yhat + half AS yhat_upper FROM g"""

SPENDING_LABELS_SQL = f"""{_TX},
per AS (SELECT category, {_EXACT} AS spent, count(*) AS transaction_count FROM tx GROUP BY category),
tot AS (SELECT coalesce(SUM(spent), 0) AS total FROM per)
SELECT category, '$' || format('{{:,.2f}}', CAST(round(spent, 2) AS DOUBLE)) AS spent_label, transaction_count,
       '$' || format('{{:,.2f}}', CAST(round(total, 2) AS DOUBLE)) AS total_label
FROM per, tot ORDER BY spent DESC, category"""

SPIKE_DRIVERS_SQL = f"""
WITH tx AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS m FROM ({CLEAN_LEDGER_SQL}) t),
ranked AS (SELECT account_id, category, m, row_number() OVER (PARTITION BY account_id, category ORDER BY m) AS place
           FROM (SELECT DISTINCT account_id, category, m FROM tx)),
spikes AS (SELECT r.* FROM ranked r JOIN ({SPENDING_ANOMALIES_PER_ACCOUNT_SQL}) s
           ON s.account_id = r.account_id AND s.category = r.category AND s.month = r.m),
paid AS (SELECT s.account_id, s.m AS month, s.category, t.merchant,
                coalesce(sum(CAST(amount AS DECIMAL(38,6))) FILTER (b.place = s.place), 0) AS spent,
                coalesce(sum(CAST(amount AS DECIMAL(38,6))) FILTER (b.place < s.place), 0) AS before
         FROM spikes s
         JOIN ranked b ON b.account_id = s.account_id AND b.category = s.category AND b.place BETWEEN s.place - 3 AND s.place
         JOIN tx t ON t.account_id = b.account_id AND t.category = b.category AND t.m = b.m
         GROUP BY 1, 2, 3, 4)
SELECT account_id, month, category, merchant, CAST(spent AS DOUBLE) AS month_spent, CAST(before AS DOUBLE) / 3 AS usual_spent,
       CAST(3 * spent - before AS DOUBLE) / 3 AS increase
FROM paid"""
