"""DuckDB SQL equivalents of the class share forecasts, using one row per loan and class."""

from loanflow.plans.features_sql import TEST_LOANS, TRAINING_LOANS

TRAINING_LOANS_WITH_RATE = f"""
SELECT l.*, rate FROM ({TRAINING_LOANS}) l LEFT JOIN listing_info USING (listing_id)
"""
TEST_LOANS_WITH_RATE = f"""
SELECT l.*, rate FROM ({TEST_LOANS}) l LEFT JOIN listing_info USING (listing_id)
"""


def build_class_shares_sql(
    loans: str, training_loans: str, group_key: str, scope: str = "0"
) -> str:
    """Build SQL for ``p`` per loan and class, from training loans with the same scope and key."""
    return f"""
    WITH classes AS (
        SELECT range::INT AS class_id FROM range(33)
    ), fitted AS (
        SELECT {scope} AS scope, {group_key}, label, class_id FROM ({training_loans}), classes
    ), own AS (
        SELECT scope, class_id, {group_key}, avg((label = class_id)::INT) AS p FROM fitted GROUP BY ALL
    ), overall AS (
        SELECT scope, class_id, avg((label = class_id)::INT) AS p FROM fitted GROUP BY ALL
    )
    SELECT l.*, coalesce(own.p, overall.p) AS p
    FROM (SELECT *, {scope} AS scope FROM ({loans}), classes) l
    JOIN overall USING (scope, class_id)
    LEFT JOIN own USING (scope, class_id, {group_key})
    """


def build_calendar_sql(loans: str) -> str:
    return f"""
    SELECT listing_id, auditing_date + k AS repay_date, day_term - k AS days_before_due
    FROM (SELECT *, unnest(range(day_term + 1))::INT AS k FROM ({loans}))
    """


def build_expected_payments_sql(loans: str) -> str:
    return f"""
    SELECT d.listing_id, d.repay_date, coalesce(due_amt * p, 0) AS expected
    FROM ({build_calendar_sql(loans)}) d
    LEFT JOIN ({build_class_shares_sql(loans, TRAINING_LOANS, "day_term")}) s
           ON s.listing_id = d.listing_id AND class_id = days_before_due AND class_id < 32
    """


_SHARES_BY_DAY_TERM = build_class_shares_sql(TEST_LOANS, TRAINING_LOANS, "day_term")
_SHARES_BY_RATE = build_class_shares_sql(
    TEST_LOANS_WITH_RATE, TRAINING_LOANS_WITH_RATE, "rate"
)

_FORECAST_SQL_TEMPLATE = """
SELECT l.listing_id, t.repay_date,
       CASE WHEN t.repay_date IS NOT NULL THEN coalesce(l.due_amt * p, 0) END AS repay_amt
FROM loan_test l
LEFT JOIN (SELECT DISTINCT * FROM forecast_template) t USING (listing_id)
LEFT JOIN ({shares}) s
       ON s.listing_id = l.listing_id AND class_id = l.due_date - t.repay_date AND class_id < 32
"""

BASELINE_REPAYMENT_FORECAST = _FORECAST_SQL_TEMPLATE.format(shares=_SHARES_BY_DAY_TERM)

REPAYMENT_CALENDAR = build_calendar_sql(TEST_LOANS)

DAILY_TOTALS = f"""
SELECT repay_date, count(*) AS loans, sum(expected) AS expected_amt
FROM ({build_expected_payments_sql(TEST_LOANS)})
GROUP BY repay_date
"""

DAILY_EXPECTED_CASH = f"""
SELECT *, sum(expected_amt) OVER (ORDER BY repay_date) AS cumulative_amt FROM ({DAILY_TOTALS})
"""

PORTFOLIO_DAILY_FORECAST = f"""
SELECT portfolio_id, repay_date, count(*) AS loans, sum(expected) AS expected_amt
FROM (SELECT DISTINCT * FROM portfolio_loans)
JOIN ({build_expected_payments_sql(TEST_LOANS)}) USING (listing_id)
GROUP BY ALL
"""

RATE_CLASS_PROBABILITIES = f"""
SELECT listing_id, auditing_date, due_date, due_amt,
       {", ".join(f"max(p) FILTER (class_id = {k}) AS prob_{k}" for k in range(33))}
FROM ({_SHARES_BY_RATE})
GROUP BY ALL
"""

OVERDUE_RULE_CASH_FLOW = f"""
SELECT listing_id, repay_date,
       repay_amt * CASE rule_branch WHEN 'zeroed' THEN 0 WHEN 'raised' THEN 1 / (1 - p) ELSE 1 END
           AS repay_amt,
       rule_branch
FROM (
    SELECT d.*, p,
           CASE WHEN p > 2.5 * avg(p) OVER () THEN 'zeroed'
                WHEN p < 0.4 * avg(p) OVER () THEN 'raised' ELSE 'kept' END AS rule_branch
    FROM ({_FORECAST_SQL_TEMPLATE.format(shares=_SHARES_BY_RATE)}) d
    JOIN ({_SHARES_BY_RATE}) s ON s.listing_id = d.listing_id AND class_id = 32)
"""

BLENDED_OVERDUE_PROBABILITIES = f"""
WITH records AS (
    SELECT l.listing_id,
           (count(*) FILTER (h.repay_date > h.due_date)
            + (SELECT avg((label = 32)::INT) FROM ({TRAINING_LOANS}))) / (count(order_id) + 1) AS q
    FROM loan_test l
    LEFT JOIN user_repay_logs h
           ON h.user_id = l.user_id AND order_id = 1 AND h.due_date < l.auditing_date
    GROUP BY l.listing_id
), shares AS (
    SELECT *, max(p) FILTER (class_id = 32) OVER (PARTITION BY listing_id) AS overdue
    FROM ({_SHARES_BY_RATE})
)
SELECT listing_id, class_id,
       CASE WHEN overdue = 1 THEN p
            WHEN class_id = 32 THEN (q + overdue) / 2
            ELSE p * (1 - (q + overdue) / 2) / (1 - overdue) END AS prob
FROM shares JOIN records USING (listing_id)
"""

FORECAST_RECONCILIATION = f"""
SELECT s.listing_id, due_amt, count(repay_date)::INT AS covered_days,
       due_amt * coalesce(sum(p) FILTER (repay_date IS NOT NULL), 0) AS forecast_amt,
       due_amt * coalesce(sum(p) FILTER (repay_date IS NULL AND class_id < 32), 0) AS dropped_amt,
       due_amt * sum(p) FILTER (class_id = 32) AS overdue_amt
FROM ({_SHARES_BY_RATE}) s
LEFT JOIN (SELECT DISTINCT * FROM forecast_template) t
       ON t.listing_id = s.listing_id AND repay_date = due_date - class_id AND class_id < 32
GROUP BY s.listing_id, due_amt
"""
