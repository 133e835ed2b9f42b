"""DuckDB SQL reference queries for the backtests."""

from loanflow.plans.cash_sql import (
    TEST_LOANS_WITH_RATE,
    TRAINING_LOANS_WITH_RATE,
    build_class_shares_sql,
    build_expected_payments_sql,
)
from loanflow.plans.features_sql import TRAINING_LOANS
from loanflow.plans.splits_sql import CONTIGUOUS_FOLDS

DAILY_CASH_BACKTEST = f"""
SELECT repay_date AS cash_date, coalesce(expected, 0) AS expected_amt,
       coalesce(on_time, 0) AS on_time_amt, coalesce(late, 0) AS late_amt
FROM (SELECT repay_date, sum(expected) AS expected
      FROM ({build_expected_payments_sql(TRAINING_LOANS)}) GROUP BY ALL)
FULL JOIN (SELECT repay_date, sum(repay_amt) FILTER (label < 32) AS on_time,
                  sum(repay_amt) FILTER (label = 32) AS late
           FROM ({TRAINING_LOANS}) WHERE repay_date IS NOT NULL GROUP BY ALL) USING (repay_date)
"""

PORTFOLIO_DAILY_ERROR = f"""
WITH held AS (
    SELECT * FROM (SELECT DISTINCT * FROM portfolio_loans)
    JOIN ({TRAINING_LOANS}) USING (listing_id)
), expected AS (
    SELECT portfolio_id, e.repay_date, sum(expected) AS amount
    FROM held JOIN ({build_expected_payments_sql(TRAINING_LOANS)}) e USING (listing_id) GROUP BY ALL
), actual AS (
    SELECT portfolio_id, repay_date, sum(repay_amt) AS amount
    FROM held WHERE label < 32 GROUP BY ALL
), errors AS (
    SELECT portfolio_id, count(*) AS day_count,
           sqrt(avg(pow(coalesce(expected.amount, 0) - coalesce(actual.amount, 0), 2))) AS rmse
    FROM expected FULL JOIN actual USING (portfolio_id, repay_date) GROUP BY ALL
)
SELECT portfolio_id, loans, coalesce(day_count, 0) AS days, rmse, avg(rmse) OVER () AS mean_rmse
FROM (SELECT portfolio_id, count(*) AS loans FROM held GROUP BY ALL)
LEFT JOIN errors USING (portfolio_id)
"""

_ERROR_METRICS = """
count(DISTINCT listing_id) AS loans,
avg(-ln(greatest(p, 1e-15))) FILTER (class_id = label) AS log_loss,
sqrt(avg(pow(due_amt * (1 - p), 2)) FILTER (class_id = label)) AS amount_error
"""

_LOANS_WITH_FOLDS = f"""
SELECT l.*, fold, fold AS fit
FROM ({TRAINING_LOANS_WITH_RATE}) l JOIN ({CONTIGUOUS_FOLDS}) USING (listing_id)
"""
_TRAINING_LOANS_PER_FOLD = f"""
SELECT rate, label, f.fit FROM ({_LOANS_WITH_FOLDS}) JOIN range(5) f(fit) ON f.fit != fold
"""
_TEST_LOANS_PER_FOLD = f"SELECT * FROM ({TEST_LOANS_WITH_RATE}), range(5) f(fit)"
_OUT_OF_FOLD_SHARES = build_class_shares_sql(
    _LOANS_WITH_FOLDS, _TRAINING_LOANS_PER_FOLD, "rate", scope="fit"
)

FOLD_PROBABILITY_ERRORS = (
    f"SELECT fold, {_ERROR_METRICS} FROM ({_OUT_OF_FOLD_SHARES}) GROUP BY fold"
)

OUT_OF_FOLD_FREQUENCIES = f"""
SELECT listing_id, class_id, fold, p AS prob FROM ({_OUT_OF_FOLD_SHARES})
UNION ALL
SELECT listing_id, class_id, NULL, avg(p)
FROM ({build_class_shares_sql(_TEST_LOANS_PER_FOLD, _TRAINING_LOANS_PER_FOLD, "rate", scope="fit")})
GROUP BY listing_id, class_id
"""

OVERDUE_CALIBRATION = f"""
SELECT least(floor(p * 16), 15)::INT AS band, band / 16 AS band_start, count(*) AS loans,
       sum(due_amt) AS due_total, avg(p) AS expected_overdue,
       avg((label = 32)::INT) AS actual_overdue
FROM ({_OUT_OF_FOLD_SHARES})
WHERE class_id = 32
GROUP BY band
"""

_LOANS_WITH_MONTH = f"""
SELECT *, date_trunc('month', auditing_date)::DATE AS auditing_month FROM ({TRAINING_LOANS_WITH_RATE})
"""
_KNOWN_OUTCOMES_BY_MONTH = f"""
SELECT auditing_month, rate, label
FROM (SELECT DISTINCT auditing_month FROM ({_LOANS_WITH_MONTH}))
JOIN ({TRAINING_LOANS_WITH_RATE}) ON due_date < auditing_month
"""

WALK_FORWARD_BACKTEST = f"""
SELECT auditing_month, known_loans, {_ERROR_METRICS},
       avg(p) FILTER (class_id = 32) AS expected_overdue, avg((label = 32)::INT) AS actual_overdue
FROM ({build_class_shares_sql(_LOANS_WITH_MONTH, _KNOWN_OUTCOMES_BY_MONTH, "rate", scope="auditing_month")})
JOIN (SELECT auditing_month, count(*) AS known_loans FROM ({_KNOWN_OUTCOMES_BY_MONTH}) GROUP BY ALL)
     USING (auditing_month)
GROUP BY auditing_month, known_loans
"""

OVERDUE_RULE_EFFECT = f"""
SELECT CASE WHEN p > 2.5 * m THEN 'zeroed' WHEN p < 0.4 * m THEN 'raised' ELSE 'kept' END
           AS rule_branch,
       count(*) AS loans, sum(due_amt) AS due_total, sum(due_amt * (1 - p)) AS plain_amt,
       sum(due_amt * CASE WHEN p > 2.5 * m THEN 0 WHEN p < 0.4 * m THEN 1 ELSE 1 - p END)
           AS ruled_amt,
       coalesce(sum(repay_amt) FILTER (label < 32), 0) AS actual_amt
FROM (
    SELECT *, greatest(day_term + 1, 0) AS span, sum(p * span) OVER () / sum(span) OVER () AS m
    FROM ({build_class_shares_sql(TRAINING_LOANS_WITH_RATE, TRAINING_LOANS_WITH_RATE, "rate")})
    WHERE class_id = 32)
GROUP BY rule_branch
"""

OPEN_LOAN_REFORECAST = f"""
WITH loans AS ({TRAINING_LOANS}), shares AS (
    SELECT day_term, label, count(*) / sum(count(*)) OVER (PARTITION BY day_term) AS p
    FROM loans GROUP BY day_term, label
), mornings AS (
    SELECT *, (SELECT sum(p) FROM shares s
               WHERE s.day_term = m.day_term
                 AND (s.label = 32 OR s.label <= days_left)) AS remaining
    FROM (SELECT *, unnest(range(day_term + 1))::INT AS days_left FROM loans) m
    WHERE repay_date IS NULL OR repay_date >= due_date - days_left
)
SELECT due_date - days_left AS as_of_date, due_date - k AS cash_date, count(*) AS loans,
       coalesce(sum(due_amt * p / remaining), 0) AS expected_amt,
       coalesce(sum(repay_amt) FILTER (repay_date = due_date - k), 0) AS actual_amt
FROM (SELECT *, unnest(range(days_left + 1))::INT AS k FROM mornings) d
LEFT JOIN shares s ON s.day_term = d.day_term AND s.label = k AND s.label < 32
GROUP BY ALL
"""
