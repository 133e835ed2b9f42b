"""DuckDB SQL equivalents of the feature jobs, joining loans directly to borrower history."""

TRAINING_LOANS = r"""
SELECT listing_id, user_id, auditing_date, due_date, due_amt, paid AS repay_date,
       CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS repay_amt,
       CASE WHEN paid <= due_date THEN least(due_date - paid, 31) ELSE 32 END::INT AS label,
       (due_date - auditing_date)::INT AS day_term
FROM (
    SELECT *, try_cast(repay_amt AS DOUBLE) AS amount,
           CASE WHEN regexp_full_match(repay_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(repay_date AS DATE) END AS paid
    FROM loan_train)
"""

TEST_LOANS = "SELECT *, (due_date - auditing_date)::INT AS day_term FROM loan_test"

LABELLED_LOANS = f"({TRAINING_LOANS}) UNION ALL BY NAME ({TEST_LOANS})"

CALENDAR_FEATURES = f"""
SELECT listing_id,
       year(due_date)::INT AS due_year, month(due_date)::INT AS due_month,
       day(due_date)::INT AS due_day, (isodow(due_date) - 1)::INT AS due_dayofweek,
       year(auditing_date)::INT AS auditing_year, month(auditing_date)::INT AS auditing_mon,
       day(auditing_date)::INT AS auditing_day, (isodow(auditing_date) - 1)::INT AS aud_dayofweek
FROM ({LABELLED_LOANS})
"""

COHORT_RATE_FEATURES = f"""
SELECT *, (cohort_rate - rate) / nullif(cohort_rate, 0) AS rate_delta
FROM (
    SELECT listing_id, term, rate,
           CASE WHEN term IS NOT NULL
                THEN median(rate) OVER (PARTITION BY date_trunc('month', l.auditing_date), term)
           END AS cohort_rate
    FROM ({LABELLED_LOANS}) l LEFT JOIN listing_info USING (listing_id))
"""

PRIOR_LOAN_PAIRS = f"""
SELECT l.listing_id, h.listing_id AS prior_listing_id, h.auditing_date AS prior_date,
       h.principal AS prior_principal, (l.auditing_date - h.auditing_date)::INT AS days_before,
       CASE WHEN h.listing_id IS NOT NULL THEN row_number() OVER (
           PARTITION BY l.listing_id ORDER BY h.auditing_date DESC, h.listing_id DESC)
       END::INT AS recency_rank
FROM ({LABELLED_LOANS}) l
LEFT JOIN listing_info h ON h.user_id = l.user_id AND h.auditing_date < l.auditing_date
"""

PRIOR_LOAN_FEATURES = f"""
SELECT listing_id, principal, count(prior_listing_id) AS total_list_count,
       avg(prior_principal) AS mean_principal, stddev_samp(prior_principal) AS std_principal,
       count(*) FILTER (days_before < 60) AS recent_list_num, max(prior_date) AS last_list_time,
       min(days_before) AS time_difference,
       (principal - mean_principal) / nullif(mean_principal, 0) AS delta_principal
FROM ({PRIOR_LOAN_PAIRS}) LEFT JOIN listing_info USING (listing_id)
GROUP BY listing_id, principal
"""

_FIRST_INSTALMENTS = """
SELECT *, greatest(due_date - repay_date, -1)::INT AS early FROM user_repay_logs WHERE order_id = 1
"""

PRIOR_REPAYMENT_FEATURES = f"""
SELECT l.listing_id, count(early) AS prior_repayments, avg(early) AS advance_mean,
       stddev_samp(early) AS advance_std
FROM ({LABELLED_LOANS}) l
LEFT JOIN ({_FIRST_INSTALMENTS}) h ON h.user_id = l.user_id AND h.repay_date < l.auditing_date
GROUP BY l.listing_id
"""

BEHAVIOR_COUNT_COLUMNS = """
count(behavior_time) AS behavior_count, count(*) FILTER (behavior_type = 1) AS behavior_1,
count(*) FILTER (behavior_type = 2) AS behavior_2,
count(*) FILTER (behavior_type = 3) AS behavior_3,
count(*) FILTER (hour(behavior_time) < 6) AS behavior_dawn
"""

PRIOR_BEHAVIOR_FEATURES = f"""
SELECT listing_id, {BEHAVIOR_COUNT_COLUMNS},
       behavior_1 / nullif(behavior_count, 0) AS share_1,
       behavior_2 / nullif(behavior_count, 0) AS share_2,
       behavior_3 / nullif(behavior_count, 0) AS share_3,
       behavior_dawn / nullif(behavior_count, 0) AS share_dawn
FROM ({LABELLED_LOANS}) l
LEFT JOIN user_behavior_logs h ON h.user_id = l.user_id AND h.behavior_time < l.auditing_date
GROUP BY listing_id
"""

_BORROWER_PROFILE_TEMPLATE = """
SELECT listing_id, reg_mon, gender, age, cell_province, id_province, id_city,
       insertdate AS info_insert_date,
       CASE WHEN cell_province = id_province THEN 0 ELSE 1 END AS same_province_label,
       CASE WHEN age < 25 THEN 0 WHEN age < 30 THEN 1 WHEN age < 35 THEN 2 WHEN age < 40 THEN 3
            WHEN age < 50 THEN 4 WHEN age >= 50 THEN 5 END AS map_age
FROM ({loans}) l LEFT JOIN user_info h ON h.user_id = l.user_id AND {visible}
QUALIFY row_number() OVER (
    PARTITION BY listing_id
    ORDER BY insertdate {direction}, reg_mon, gender, age, cell_province, id_province, id_city) = 1
"""

BORROWER_FEATURES = _BORROWER_PROFILE_TEMPLATE.format(
    loans=LABELLED_LOANS, visible="true", direction="ASC"
)

ASOF_BORROWER_FEATURES = _BORROWER_PROFILE_TEMPLATE.format(
    loans=LABELLED_LOANS, visible="insertdate < auditing_date", direction="DESC"
)

TAG_SNAPSHOTS = (
    "SELECT user_id, max(taglist) AS taglist, insertdate FROM user_taglist GROUP BY ALL"
)

LATEST_TAGS = f"""
SELECT * FROM ({TAG_SNAPSHOTS}) QUALIFY insertdate = max(insertdate) OVER (PARTITION BY user_id)
"""

TAG_FEATURES = f"""
SELECT listing_id,
       CASE WHEN fresh.user_id IS NOT NULL THEN fresh.taglist
            WHEN latest.insertdate < auditing_date THEN latest.taglist END AS taglist,
       (fresh.user_id IS NOT NULL)::INT AS new_tag
FROM ({LABELLED_LOANS}) l
LEFT JOIN ({TAG_SNAPSHOTS}) fresh
       ON fresh.user_id = l.user_id AND fresh.insertdate = auditing_date - 1
LEFT JOIN ({LATEST_TAGS}) latest ON latest.user_id = l.user_id
"""

ASOF_TAG_FEATURES = f"""
SELECT listing_id, taglist, insertdate AS tag_insert_date,
       coalesce(auditing_date - insertdate = 1, false)::INT AS new_tag
FROM ({LABELLED_LOANS}) l
LEFT JOIN user_taglist h
       ON h.user_id = l.user_id AND insertdate < auditing_date AND taglist IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY insertdate DESC, taglist DESC) = 1
"""

_PROFILE_STATISTICS = """
max(early) AS early_repay_days_max, median(early)::DOUBLE AS early_repay_days_median,
sum(early)::BIGINT AS early_repay_days_sum, avg(early) AS early_repay_days_mean,
stddev_samp(early) AS early_repay_days_std,
max(h.due_amt) AS due_amt_max, min(h.due_amt) AS due_amt_min, median(h.due_amt) AS due_amt_median,
avg(h.due_amt) AS due_amt_mean, sum(h.due_amt) AS due_amt_sum,
stddev_samp(h.due_amt) AS due_amt_std, list(h.due_amt) FILTER (h.due_amt IS NOT NULL) AS amounts
"""

_SKEW_KURTOSIS_TEMPLATE = """
SELECT * EXCLUDE (amounts, n, m2, m3, m4, skew, kurt),
       CASE WHEN n < 3 THEN NULL
            WHEN due_amt_min = due_amt_max OR abs(skew) <= 1e-9 THEN 0
            ELSE skew END AS due_amt_skew,
       CASE WHEN due_amt_min = due_amt_max THEN NULL
            WHEN abs(kurt) <= 1e-9 THEN 0 ELSE kurt END AS due_amt_kurt,
       due_amt_max - due_amt_min AS due_amt_ptp
FROM (
    SELECT *, len(amounts) AS n,
           list_avg([pow(x - due_amt_mean, 2) FOR x IN amounts]) AS m2,
           list_avg([pow(x - due_amt_mean, 3) FOR x IN amounts]) AS m3,
           list_avg([pow(x - due_amt_mean, 4) FOR x IN amounts]) AS m4,
           m3 * sqrt(n * (n - 1)) / nullif(pow(m2, 1.5) * (n - 2), 0) AS skew,
           m4 / nullif(m2 * m2, 0) - 3 AS kurt
    FROM ({}))
"""

REPAYMENT_PROFILE_WITH_COUNT = _SKEW_KURTOSIS_TEMPLATE.format(f"""
SELECT user_id, count(*) AS instalments,
       avg((repay_date != DATE '2200-01-01')::INT) AS repay_mean, {_PROFILE_STATISTICS}
FROM ({_FIRST_INSTALMENTS}) h
GROUP BY user_id
""")

REPAYMENT_PROFILE = (
    f"SELECT * EXCLUDE (instalments) FROM ({REPAYMENT_PROFILE_WITH_COUNT})"
)

ASOF_REPAYMENT_PROFILE = _SKEW_KURTOSIS_TEMPLATE.format(f"""
SELECT l.listing_id, count(early) AS instalments,
       avg((h.repay_date < l.auditing_date)::INT) AS repay_mean, {_PROFILE_STATISTICS}
FROM ({LABELLED_LOANS}) l
LEFT JOIN ({_FIRST_INSTALMENTS}) h ON h.user_id = l.user_id AND h.due_date < l.auditing_date
GROUP BY l.listing_id
""")


def _build_feature_table_sql(
    borrowers_sql: str, tags_sql: str, profiles_sql: str, profile_join_key: str
) -> str:
    return f"""
    SELECT l.*, total_list_count, mean_principal, std_principal, recent_list_num, last_list_time,
           advance_mean, advance_std, behavior_count, behavior_1, behavior_2, behavior_3,
           behavior_dawn, term, rate, principal, time_difference, delta_principal,
           reg_mon, gender, age, cell_province, id_province, id_city, info_insert_date,
           same_province_label, taglist, new_tag, due_month, due_day, due_dayofweek, aud_dayofweek,
           auditing_mon, auditing_year, cohort_rate, rate_delta,
           repay_mean, COLUMNS('^(early_repay_days|due_amt)_')
    FROM ({LABELLED_LOANS}) l
    JOIN ({PRIOR_LOAN_FEATURES}) USING (listing_id)
    JOIN ({PRIOR_REPAYMENT_FEATURES}) USING (listing_id)
    JOIN ({PRIOR_BEHAVIOR_FEATURES}) USING (listing_id)
    JOIN ({CALENDAR_FEATURES}) USING (listing_id)
    JOIN ({COHORT_RATE_FEATURES}) USING (listing_id)
    JOIN ({borrowers_sql}) USING (listing_id)
    JOIN ({tags_sql}) USING (listing_id)
    LEFT JOIN ({profiles_sql}) USING ({profile_join_key})
    """


LOAN_FEATURE_TABLE = _build_feature_table_sql(
    BORROWER_FEATURES, TAG_FEATURES, REPAYMENT_PROFILE, "user_id"
)

ASOF_FEATURE_TABLE = _build_feature_table_sql(
    ASOF_BORROWER_FEATURES, ASOF_TAG_FEATURES, ASOF_REPAYMENT_PROFILE, "listing_id"
)

# Assumes all strings can be encoded in GBK.
FEATURE_FILE_ROUNDTRIP = f"""
SELECT * REPLACE (nullif(gender, '') AS gender, nullif(cell_province, '') AS cell_province,
                  nullif(id_province, '') AS id_province, nullif(id_city, '') AS id_city,
                  nullif(taglist, '') AS taglist)
FROM ({LOAN_FEATURE_TABLE})
"""

DEBT_BURDEN_FEATURES = f"""
WITH instalments AS (
    SELECT *, (auditing_date + to_months(k))::DATE AS due, principal / term AS amount
    FROM (SELECT *, unnest(range(1, term + 1))::INT AS k FROM listing_info)
), owed AS (
    SELECT l.listing_id, i.listing_id AS earlier, amount, due < l.auditing_date AS late,
           due BETWEEN l.auditing_date AND l.due_date AS soon
    FROM ({LABELLED_LOANS}) l
    JOIN instalments i ON i.user_id = l.user_id AND i.auditing_date < l.auditing_date
    WHERE NOT EXISTS (
        FROM user_repay_logs r
        WHERE r.listing_id = i.listing_id AND r.order_id = k AND r.repay_date < l.auditing_date)
)
SELECT listing_id, count(DISTINCT earlier) AS open_listings,
       coalesce(sum(amount), 0) AS open_principal, count(*) FILTER (late) AS arrears_instalments,
       count(DISTINCT earlier) FILTER (soon) AS upcoming_listings,
       coalesce(sum(amount) FILTER (soon), 0) AS upcoming_principal
FROM ({LABELLED_LOANS}) LEFT JOIN owed USING (listing_id)
GROUP BY listing_id
"""
