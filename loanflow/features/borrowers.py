"""Select a borrower profile snapshot for each loan.

All profile columns for a loan come from the same row. Same-day ties are broken by the profile
columns in ascending order, nulls last, so the result is deterministic regardless of input order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.borrower import age_band, province_mismatch
from loanflow.operators import timeline
from loanflow.operators.timeline import History
from loanflow.sources.schemas import BORROWER_PROFILE


def build_earliest_profile_history(user_info: DataFrame) -> History:
    """Select each borrower's earliest profile, even if it was recorded after origination."""
    profiles = user_info.groupBy("user_id").agg(_earliest_profile_agg())
    return History(borrowers=[profiles], features=_profile_feature_columns())


def build_point_in_time_profile_history(user_info: DataFrame) -> History:
    """Select the latest profile recorded before each loan's origination date."""
    profiles = user_info.groupBy("user_id", F.col("insertdate").alias("day")).agg(
        _earliest_profile_agg()
    )
    window_exprs = {"profile": timeline.last_non_null("profile")}
    return History(
        days=[profiles], carried=window_exprs, features=_profile_feature_columns()
    )


def _earliest_profile_agg() -> Column:
    nulls_last = ", ".join(f"{c} IS NULL AS no_{c}, {c}" for c in BORROWER_PROFILE)
    return F.expr(
        f"min(struct(insertdate AS info_insert_date, {nulls_last})) AS profile"
    )


def _profile_feature_columns() -> dict[str, Column]:
    return {
        **{c: F.expr(f"profile.{c}") for c in [*BORROWER_PROFILE, "info_insert_date"]},
        "same_province_label": province_mismatch(
            "profile.cell_province", "profile.id_province"
        ),
        "map_age": age_band("profile.age"),
    }
