"""Feature selection based on boosted tree feature importances."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from loanflow.ml.boosting import BoostedTrees, BoostingSettings
from loanflow.ml.vectors import vector_size, slice_features
from loanflow.operators.folds import with_holdout
from loanflow.session import create_small_dataframe

MAX_SELECTED_FEATURES = 1000


def compute_feature_importances(
    train_df: DataFrame, settings: BoostingSettings
) -> DataFrame:
    """Compute split-count importances, using a stratified 20% holdout for early stopping."""
    split_counts = (
        BoostedTrees(settings)
        .fit(with_holdout(train_df, seed=settings.seed))
        .split_counts()
    )
    rows = [
        (i, float(split_counts[i])) for i in range(vector_size(train_df, "features"))
    ]
    return create_small_dataframe(
        train_df.sparkSession, rows, "feature_index int, importance double"
    )


def rank_features(
    importances_df: DataFrame, keep: int = MAX_SELECTED_FEATURES
) -> DataFrame:
    """Add ``importance_rank`` and ``selected``, breaking ties by descending feature index."""
    # An unpartitioned window is safe: there is one row per feature, and preparation caps the count.
    rank_sql = "row_number() OVER (ORDER BY importance DESC, feature_index DESC)"
    ranked_df = importances_df.selectExpr("*", f"{rank_sql} AS importance_rank")
    return ranked_df.selectExpr("*", f"importance_rank <= {keep} AS selected")


def selected_positions(ranked_df: DataFrame) -> list[int]:
    return sorted(row.feature_index for row in ranked_df.filter("selected").collect())


class FeatureSubsetModel(Model):
    """Slices ``features`` to the subset a model was trained on, then applies that model."""

    def __init__(self, positions: Sequence[int], model: Model):
        super().__init__()
        self.positions = positions
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(slice_features(dataset, self.positions, "features"))


class FeatureSelectionEstimator(Estimator):
    """Fits ``estimator`` on the ``keep`` most important features."""

    def __init__(
        self,
        estimator: Estimator,
        settings: BoostingSettings,
        keep: int = MAX_SELECTED_FEATURES,
    ):
        super().__init__()
        self.estimator = estimator
        self.settings = settings
        self.keep = keep

    def _fit(self, dataset: DataFrame) -> FeatureSubsetModel:
        ranked_df = rank_features(
            compute_feature_importances(dataset, self.settings), self.keep
        )
        positions = selected_positions(ranked_df)
        sliced_df = slice_features(dataset, positions, "features")
        return FeatureSubsetModel(positions, self.estimator.fit(sliced_df))
