"""DuckDB SQL versions of the reports."""

from loanflow.plans.cash_sql import build_expected_payments_sql
from loanflow.plans.features_sql import (
    BORROWER_FEATURES,
    CALENDAR_FEATURES,
    TAG_FEATURES,
    TRAINING_LOANS,
)
from loanflow.plans.preparation_sql import LOAN_TOKENS

REPAYMENT_TIMING_CURVE = f"""
SELECT day_term, k AS label, count(*) FILTER (l.label = k) AS loans,
       coalesce(sum(due_amt) FILTER (l.label = k), 0) AS due_total,
       loans / count(*) AS loan_share, due_total / nullif(sum(due_amt), 0) AS amount_share,
       CASE WHEN k < 32 THEN avg((l.label BETWEEN k AND 31)::INT) END AS paid_by_share
FROM (SELECT *, unnest(range(33))::INT AS k FROM ({TRAINING_LOANS})) l
GROUP BY day_term, k
"""

PAYDAY_EFFECTS = f"""
WITH loan_days AS (
    SELECT d.repay_date, expected, d.repay_date = l.repay_date AS paid
    FROM ({build_expected_payments_sql(f"SELECT * REPLACE (1 AS due_amt) FROM ({TRAINING_LOANS})")}) d
    JOIN ({TRAINING_LOANS}) l USING (listing_id)
)
SELECT calendar, day_no::INT AS day_no, sum(expected) AS expected_payments,
       count(*) FILTER (paid) AS payments, payments / nullif(expected_payments, 0) AS lift
FROM (SELECT *, 'day_of_month' AS calendar, day(repay_date) AS day_no FROM loan_days
      UNION ALL
      SELECT *, 'day_of_week', isodow(repay_date) - 1 FROM loan_days)
GROUP BY calendar, day_no
"""

OVERDUE_RATE_BY_SEGMENT = f"""
SELECT column_name, category, count(*) AS loans, count(*) FILTER (label = 32) AS overdue_loans,
       overdue_loans / loans AS overdue_rate, avg(label) FILTER (label < 32) AS mean_days_early
FROM (
    SELECT label, gender, map_age::TEXT AS map_age, cell_province, id_province,
           same_province_label::TEXT AS same_province_label, new_tag::TEXT AS new_tag,
           term::TEXT AS term, due_dayofweek::TEXT AS due_dayofweek
    FROM ({TRAINING_LOANS})
    JOIN ({BORROWER_FEATURES}) USING (listing_id)
    JOIN ({TAG_FEATURES}) USING (listing_id)
    JOIN ({CALENDAR_FEATURES}) USING (listing_id)
    LEFT JOIN listing_info USING (listing_id)
) UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (label))))
GROUP BY column_name, category
"""

TAG_OVERDUE_RATES = f"""
SELECT token, count(*) AS loans, count(*) FILTER (label = 32) AS overdue_loans,
       overdue_loans / loans AS overdue_rate,
       overdue_rate / (SELECT nullif(avg((label = 32)::INT), 0) FROM ({TRAINING_LOANS})) AS lift
FROM ({TRAINING_LOANS}) JOIN ({LOAN_TOKENS}) USING (listing_id)
GROUP BY token
HAVING loans >= 10
"""
