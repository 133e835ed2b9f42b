"""DuckDB SQL versions of the preprocessing jobs, with one row per loan and feature."""

from loanflow.plans.features_sql import (
    BORROWER_FEATURES,
    LABELLED_LOANS,
    LOAN_FEATURE_TABLE,
    TAG_FEATURES,
)

# Columns scaled by their maximum absolute value.
_SCALED_COLUMNS = [
    "advance_mean",
    "advance_std",
    "due_amt",
    "mean_principal",
    "recent_list_num",
    "std_principal",
    "total_list_count",
    "term",
    "rate",
    "principal",
    "time_difference",
    "delta_principal",
    "age",
    "due_month",
    "due_day",
    "due_dayofweek",
    "aud_dayofweek",
]
_SCALED_VARIANCES = ["advance_var", "var_principal"]

_ALTERNATIVE_FEATURE_TABLE = f"""
SELECT * EXCLUDE (std_principal, advance_std, early_repay_days_std, due_amt_std)
         REPLACE ((cohort_rate - rate) / nullif(cohort_rate, 0) AS rate_delta),
       behavior_1 / nullif(behavior_count, 0) AS share_1,
       behavior_2 / nullif(behavior_count, 0) AS share_2,
       behavior_3 / nullif(behavior_count, 0) AS share_3,
       behavior_dawn / nullif(behavior_count, 0) AS share_dawn,
       year(due_date) AS due_year, day(auditing_date) AS auditing_day,
       std_principal ** 2 AS var_principal, advance_std ** 2 AS advance_var,
       early_repay_days_std ** 2 AS early_repay_days_var, due_amt_std ** 2 AS due_amt_var
FROM (
    SELECT * REPLACE (avg(rate) FILTER (term IS NOT NULL)
                      OVER (PARTITION BY auditing_year, auditing_mon, term) AS cohort_rate)
    FROM ({LOAN_FEATURE_TABLE}))
"""


def _build_numeric_values_sql(features: str) -> str:
    return f"""
    FROM (
        SELECT listing_id, label, COLUMNS(* EXCLUDE (
            listing_id, auditing_date, due_date, repay_date, repay_amt, label, day_term,
            last_list_time, reg_mon, gender, cell_province, id_province, id_city, info_insert_date,
            same_province_label, taglist, new_tag))::DOUBLE
        FROM ({features})
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (listing_id, label))))
    """


NUMERIC_VALUES = _build_numeric_values_sql(
    f"SELECT * EXCLUDE (user_id) FROM ({LOAN_FEATURE_TABLE})"
)

LOAN_TOKENS = rf"""
SELECT listing_id, token, count(*)::INT AS occurrences
FROM (SELECT listing_id, unnest(regexp_extract_all(
                 lower(coalesce(taglist, 'nan')), '[\pL\pN_][\pL\pN_]+')) AS token
      FROM ({TAG_FEATURES}))
GROUP BY ALL
"""

_CATEGORIES = f"""
FROM (
    SELECT listing_id, day_term::TEXT AS day_term, gender, cell_province, id_province,
           new_tag::TEXT AS new_tag, same_province_label::TEXT AS same_province_label,
           map_age::TEXT AS map_age, id_city
    FROM ({LABELLED_LOANS})
    JOIN ({BORROWER_FEATURES}) USING (listing_id)
    JOIN ({TAG_FEATURES}) USING (listing_id)
) UNPIVOT (category FOR column_name IN (COLUMNS(* EXCLUDE (listing_id))))
"""

_ALL_IDS = f"SELECT listing_id FROM ({LABELLED_LOANS})"
_TRAINING_IDS = "SELECT listing_id FROM loan_train"


def _build_vocabulary_sql(fit_ids_sql: str, vocab_size: int = 1000) -> str:
    return f"""
    SELECT token, (row_number() OVER (ORDER BY token) - 1)::INT AS token_index, loan_count,
           total_count
    FROM (
        SELECT token, count(*) AS loan_count, sum(occurrences)::BIGINT AS total_count
        FROM ({LOAN_TOKENS})
        WHERE listing_id IN ({fit_ids_sql})
        GROUP BY token
        HAVING loan_count >= 10 AND 10 * loan_count <= 9 * (SELECT count(*) FROM ({fit_ids_sql}))
        ORDER BY total_count DESC, token
        LIMIT {vocab_size})
    """


def _build_scaled_values_sql(fit_ids_sql: str, values_sql: str = NUMERIC_VALUES) -> str:
    return f"""
    WITH cells AS ({values_sql})
    SELECT listing_id, feature, coalesce(value, mean, 0) / CASE
               WHEN list_contains({_SCALED_COLUMNS + _SCALED_VARIANCES}, feature) AND largest > 0
               THEN largest ELSE 1
           END AS value
    FROM cells
    JOIN (SELECT feature, avg(value) AS mean, max(abs(value)) AS largest
          FROM cells WHERE listing_id IN ({fit_ids_sql}) GROUP BY feature) USING (feature)
    """


def _build_matrix_sql(
    fit_ids_sql: str, values_sql: str = NUMERIC_VALUES, tags: int = 1000
) -> str:
    return f"""
    ({_build_scaled_values_sql(fit_ids_sql, values_sql)})
    UNION ALL
    SELECT listing_id, column_name || '=' || category, 1
    FROM ({_CATEGORIES})
    SEMI JOIN (FROM ({_CATEGORIES}) WHERE listing_id IN ({fit_ids_sql}))
         USING (column_name, category)
    UNION ALL
    SELECT listing_id, 'tag=' || token, occurrences
    FROM ({LOAN_TOKENS}) JOIN ({_build_vocabulary_sql(fit_ids_sql, tags)}) USING (token)
    """


TAG_VOCABULARY = _build_vocabulary_sql(_ALL_IDS)

LOAN_TAG_COUNTS = f"""
SELECT listing_id, token, token_index, occurrences
FROM ({LOAN_TOKENS}) JOIN ({TAG_VOCABULARY}) USING (token)
"""

ONE_HOT_FEATURES = f"""
SELECT *, (dense_rank() OVER (ORDER BY
    list_position(['day_term', 'gender', 'cell_province', 'id_province', 'new_tag',
                   'same_province_label', 'map_age', 'id_city'], column_name),
    CASE WHEN column_name = 'day_term' THEN category::INT END,
    category) - 1)::INT AS feature_index
FROM ({_CATEGORIES})
"""

SCALED_FEATURES = f"""
SELECT listing_id, {", ".join(f"max(value) FILTER (feature = '{c}') AS {c}" for c in _SCALED_COLUMNS)}
FROM ({_build_scaled_values_sql(_ALL_IDS)})
GROUP BY listing_id
"""

MODEL_MATRIX = f"""
SELECT m.*, label FROM ({_build_matrix_sql(_ALL_IDS)}) m JOIN ({LABELLED_LOANS}) USING (listing_id)
"""

CONFIGURED_MODEL_MATRIX = f"""
SELECT m.*, label
FROM ({_build_matrix_sql(_ALL_IDS, _build_numeric_values_sql(_ALTERNATIVE_FEATURE_TABLE), tags=500)}) m
JOIN ({LABELLED_LOANS}) USING (listing_id)
WHERE NOT starts_with(feature, 'id_city=')
"""

SAVED_PREPARATION_MATRIX = f"""
SELECT * FROM ({_build_matrix_sql(_TRAINING_IDS)}) SEMI JOIN loan_test USING (listing_id)
"""
