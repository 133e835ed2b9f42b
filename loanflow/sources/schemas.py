"""Declared schemas, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

_LOAN = {
    "listing_id": "bigint",
    "user_id": "bigint",
    "auditing_date": "date",
    "due_date": "date",
    "due_amt": "double",
}
_OUTCOME = {"repay_date": "date", "repay_amt": "double"}
_LISTING = {"term": "int", "rate": "double", "principal": "double"}

BORROWER_PROFILE = {
    "reg_mon": "date",
    "gender": "string",
    "age": "int",
    "cell_province": "string",
    "id_province": "string",
    "id_city": "string",
}

INPUT_TABLES = {
    "loan_train": _LOAN | {"repay_date": "string", "repay_amt": "string"},
    "loan_test": _LOAN,
    "listing_info": {
        "listing_id": "bigint",
        "user_id": "bigint",
        "auditing_date": "date",
        **_LISTING,
    },
    "user_repay_logs": {
        "user_id": "bigint",
        "listing_id": "bigint",
        "order_id": "int",
        "due_date": "date",
        "due_amt": "double",
        **_OUTCOME,
    },
    "user_behavior_logs": {
        "user_id": "bigint",
        "behavior_time": "timestamp_ntz",
        "behavior_type": "int",
    },
    "user_info": {"user_id": "bigint", **BORROWER_PROFILE, "insertdate": "date"},
    "user_taglist": {"user_id": "bigint", "taglist": "string", "insertdate": "date"},
    "forecast_template": {"listing_id": "bigint", "repay_date": "date"},
    "portfolio_loans": {"portfolio_id": "bigint", "listing_id": "bigint"},
}

# Tables delivered as CSV. Loading them also parses the training outcomes into typed columns.
DELIVERED_TABLES = {
    name: schema for name, schema in INPUT_TABLES.items() if name != "portfolio_loans"
} | {"loan_train": _LOAN | _OUTCOME}

REPAYMENT_PROFILE = {
    "repay_mean": "double",
    "early_repay_days_max": "int",
    "early_repay_days_median": "double",
    "early_repay_days_sum": "bigint",
    "early_repay_days_mean": "double",
    "early_repay_days_std": "double",
    "due_amt_max": "double",
    "due_amt_min": "double",
    "due_amt_median": "double",
    "due_amt_mean": "double",
    "due_amt_sum": "double",
    "due_amt_std": "double",
    "due_amt_skew": "double",
    "due_amt_kurt": "double",
    "due_amt_ptp": "double",
}

LISTING_HISTORY = {
    "total_list_count": "bigint",
    "mean_principal": "double",
    "std_principal": "double",
    "recent_list_num": "bigint",
    "last_list_time": "date",
}

BEHAVIOR_COUNTS = {
    "behavior_count": "bigint",
    "behavior_1": "bigint",
    "behavior_2": "bigint",
    "behavior_3": "bigint",
    "behavior_dawn": "bigint",
}

FEATURE_TABLE = {
    **_LOAN,
    **_OUTCOME,
    "label": "int",
    "day_term": "int",
    **LISTING_HISTORY,
    "advance_mean": "double",
    "advance_std": "double",
    **BEHAVIOR_COUNTS,
    **_LISTING,
    "time_difference": "int",
    "delta_principal": "double",
    **BORROWER_PROFILE,
    "info_insert_date": "date",
    "same_province_label": "int",
    "taglist": "string",
    "new_tag": "int",
    "due_month": "int",
    "due_day": "int",
    "due_dayofweek": "int",
    "aud_dayofweek": "int",
    "auditing_mon": "int",
    "auditing_year": "int",
    "cohort_rate": "double",
    "rate_delta": "double",
    **REPAYMENT_PROFILE,
}

FORECAST = {"listing_id": "bigint", **_OUTCOME}
IMPORTANCES = {"Value": "double", "Feature": "int"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
