"""DuckDB SQL reference queries for the audits."""

from loanflow.plans.cash_sql import REPAYMENT_CALENDAR
from loanflow.plans.features_sql import LABELLED_LOANS, TRAINING_LOANS


def _build_check_sql(name: str, source_sql: str, failure_predicate: str) -> str:
    return f"""
    SELECT '{name}' AS check_name, count(*) AS rows_checked, count(*) FILTER (fails) AS rows_failed
    FROM (SELECT {failure_predicate} AS fails FROM ({source_sql}) t)
    """


_CONFLICT_PREDICATE = "count(DISTINCT t) OVER (PARTITION BY user_id, insertdate) > 1"

INPUT_AUDIT = " UNION ALL ".join(
    [
        _build_check_sql(
            "no_listing",
            LABELLED_LOANS,
            "listing_id NOT IN (SELECT listing_id FROM listing_info)",
        ),
        _build_check_sql(
            "no_profile",
            LABELLED_LOANS,
            "user_id NOT IN (SELECT user_id FROM user_info)",
        ),
        _build_check_sql(
            "no_tags",
            LABELLED_LOANS,
            "user_id NOT IN (SELECT user_id FROM user_taglist)",
        ),
        _build_check_sql("paid_late", TRAINING_LOANS, "repay_date > due_date"),
        _build_check_sql(
            "paid_before_loan", TRAINING_LOANS, "repay_date < auditing_date"
        ),
        _build_check_sql(
            "incomplete_listing", "FROM listing_info", "term + rate + principal IS NULL"
        ),
        _build_check_sql(
            "repeated_instalment",
            "FROM user_repay_logs",
            "row_number() OVER (PARTITION BY listing_id, order_id) > 1",
        ),
        _build_check_sql(
            "repeated_event",
            "FROM user_behavior_logs",
            "row_number() OVER (PARTITION BY t) > 1",
        ),
        _build_check_sql("profile_conflict", "FROM user_info", _CONFLICT_PREDICATE),
        _build_check_sql("tag_conflict", "FROM user_taglist", _CONFLICT_PREDICATE),
    ]
)

TEMPLATE_AUDIT = f"""
SELECT *, 'missing_day' AS problem
FROM (SELECT listing_id, repay_date FROM ({REPAYMENT_CALENDAR}) EXCEPT FROM forecast_template)
UNION
SELECT listing_id, repay_date,
       CASE WHEN due_date IS NULL THEN 'unknown_loan'
            WHEN repay_date < auditing_date THEN 'before_loan'
            WHEN repay_date > due_date THEN 'after_due' END AS problem
FROM forecast_template LEFT JOIN loan_test USING (listing_id)
WHERE problem IS NOT NULL
"""

LEAKAGE_AUDIT = f"""
SELECT loan_set, auditing_month, count(*) AS loans, count(*) FILTER (own) AS own_outcome,
       count(*) FILTER (due_later) AS later_instalments,
       count(*) FILTER (profiled_later) AS later_profile,
       count(*) FILTER (NOT fresh AND tagged_earlier AND tagged_later) AS lost_tags
FROM (
    SELECT CASE WHEN label IS NULL THEN 'test' ELSE 'train' END AS loan_set,
           date_trunc('month', auditing_date)::DATE AS auditing_month,
           EXISTS (FROM user_repay_logs h WHERE h.user_id = l.user_id AND order_id = 1
                   AND h.listing_id = l.listing_id) AS own,
           EXISTS (FROM user_repay_logs h WHERE h.user_id = l.user_id AND order_id = 1
                   AND h.due_date >= auditing_date) AS due_later,
           (SELECT min(insertdate) FROM user_info h WHERE h.user_id = l.user_id) >= auditing_date
               AS profiled_later,
           EXISTS (FROM user_taglist h WHERE h.user_id = l.user_id
                   AND insertdate = auditing_date - 1) AS fresh,
           EXISTS (FROM user_taglist h WHERE h.user_id = l.user_id
                   AND insertdate < auditing_date AND taglist IS NOT NULL) AS tagged_earlier,
           EXISTS (FROM user_taglist h WHERE h.user_id = l.user_id
                   AND insertdate >= auditing_date) AS tagged_later
    FROM ({LABELLED_LOANS}) l)
GROUP BY ALL
"""
