"""Configuration options for the feature matrix."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.features.behavior import with_behavior_shares
from loanflow.features.cohorts import with_cohort_rate
from loanflow.features.loans import CALENDAR_EXPRESSIONS
from loanflow.ml.preparation import (
    CATEGORICAL_FEATURES,
    SCALED_FEATURES,
    UNSCALED_FEATURES,
    Preparation,
    TagLimits,
)

_BEHAVIOR_SHARES = ("share_1", "share_2", "share_3", "share_dawn")
_EXTRA_CALENDAR_FEATURES = ("due_year", "auditing_day")
# Maps each standard deviation column to its variance column.
_STD_TO_VARIANCE = {
    "std_principal": "var_principal",
    "advance_std": "advance_var",
    "early_repay_days_std": "early_repay_days_var",
    "due_amt_std": "due_amt_var",
}


@dataclass(frozen=True)
class MatrixOptions:
    """Model feature options. Changing them does not require rebuilding the feature table.

    Attributes:
        fill: whether to impute nulls with the column mean instead of leaving them missing.
        tags: the maximum size of the tag vocabulary.
        cities: whether to one-hot encode ``id_city``.
        borrower_id: whether to include ``user_id`` as a feature.
        behavior_shares: whether to include each event type's share of all events.
        full_calendar: whether to include the due year and origination day.
        cohort_mean: whether to use the mean cohort rate instead of the median.
        variances: whether to use variances instead of standard deviations.
    """

    fill: bool = True
    tags: int = 1000
    cities: bool = True
    borrower_id: bool = False
    behavior_shares: bool = False
    full_calendar: bool = False
    cohort_mean: bool = False
    variances: bool = False

    def derive(self, features: DataFrame) -> DataFrame:
        """Add the derived columns required by ``preparation`` to a feature table."""
        if self.behavior_shares:
            features = with_behavior_shares(features)
        if self.full_calendar:
            features = features.withColumns(
                {c: F.expr(CALENDAR_EXPRESSIONS[c]) for c in _EXTRA_CALENDAR_FEATURES}
            )
        if self.cohort_mean:
            features = with_cohort_rate(features, mean=True)
        if self.variances:
            features = features.withColumns(
                {v: F.col(s) * F.col(s) for s, v in _STD_TO_VARIANCE.items()}
            )
        return features

    def preparation(self) -> Preparation:
        rename_map = _STD_TO_VARIANCE if self.variances else {}
        unscaled = [rename_map.get(column, column) for column in UNSCALED_FEATURES]
        unscaled += ["user_id"] if self.borrower_id else []
        unscaled += _BEHAVIOR_SHARES if self.behavior_shares else []
        unscaled += _EXTRA_CALENDAR_FEATURES if self.full_calendar else []
        return Preparation(
            self.fill,
            [rename_map.get(column, column) for column in SCALED_FEATURES],
            unscaled,
            [
                column
                for column in CATEGORICAL_FEATURES
                if self.cities or column != "id_city"
            ],
            TagLimits(size=self.tags),
        )


# Fewer one-hot and tag features, with all optional numeric features enabled.
ALTERNATIVE_FEATURES = MatrixOptions(
    tags=500,
    cities=False,
    borrower_id=True,
    behavior_shares=True,
    full_calendar=True,
    cohort_mean=True,
    variances=True,
)
