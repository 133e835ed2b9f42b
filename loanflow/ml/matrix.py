"""The model matrix: one feature vector per loan, plus the feature names."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from loanflow.ml.missing import encode_missing_values
from loanflow.ml.options import MatrixOptions
from loanflow.ml.vectors import slice_features
from loanflow.sources.storage import materialize_to_parquet


@dataclass(frozen=True)
class ModelMatrix:
    loans: DataFrame
    feature_names: Sequence[str]

    @classmethod
    def prepare(
        cls, features: DataFrame, options: MatrixOptions = MatrixOptions()
    ) -> Self:
        """Fit preprocessing on the combined training and test loans, and materialize the matrix.

        ``features`` is scanned several times, so it should be a materialized table. Nulls that are
        not imputed are encoded by ``encode_missing_values``.
        """
        features = options.derive(features)
        preprocessor = options.preparation().fit(features)
        loans = preprocessor.transform(features)
        names = preprocessor.feature_names
        if not options.fill:
            loans = encode_missing_values(loans, len(preprocessor.scalings))
            names += [f"{scaling.column}=missing" for scaling in preprocessor.scalings]
        return cls(materialize_to_parquet(loans), names)

    @property
    def training(self) -> DataFrame:
        """Labelled loans, with their due and repaid amounts."""
        return self.loans.filter("label IS NOT NULL").select(
            "listing_id", "features", "label", "repay_amt", "due_amt"
        )

    @property
    def scoring(self) -> DataFrame:
        """Unlabelled loans, with the columns needed to convert probabilities to daily cash flows."""
        return self.loans.filter("label IS NULL").select(
            "listing_id", "features", "auditing_date", "due_date", "due_amt"
        )

    def narrowed(self, indices: Sequence[int]) -> Self:
        """Return a matrix of all loans with only the features at ``indices``."""
        names = [self.feature_names[index] for index in indices]
        return type(self)(slice_features(self.loans, indices, "features"), names)
