"""Preprocessing that converts the feature table to one sparse vector per loan.

Each vector contains scaled numeric features, unscaled numeric features, one-hot indicators and tag
counts, in that order. Fitting collects only statistics and names to the driver. The transform
requires no shuffle and supports streaming DataFrames.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.functions.arrays import array_literal
from loanflow.functions.borrower import age_band
from loanflow.functions.text import tag_tokens
from loanflow.ml.vectors import explode_vector, sized_vector
from loanflow.session import run_concurrently
from loanflow.sources.schemas import BEHAVIOR_COUNTS, REPAYMENT_PROFILE
from loanflow.sources.storage import read_json_document, write_json_document

# Numeric columns scaled by their maximum absolute value.
SCALED_FEATURES = (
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
)
UNSCALED_FEATURES = (
    *BEHAVIOR_COUNTS,
    "auditing_mon",
    "auditing_year",
    "cohort_rate",
    "rate_delta",
    *REPAYMENT_PROFILE,
)
NUMERIC_FEATURES = SCALED_FEATURES + UNSCALED_FEATURES
# Columns to one-hot encode, in feature vector order.
CATEGORICAL_FEATURES = (
    "day_term",
    "gender",
    "cell_province",
    "id_province",
    "new_tag",
    "same_province_label",
    "map_age",
    "id_city",
)
# Columns passed through alongside the feature vector.
LOAN_COLUMNS = (
    "listing_id",
    "auditing_date",
    "due_date",
    "due_amt",
    "repay_date",
    "repay_amt",
    "label",
)
# Cap the vector size, because every task and every tree holds the full feature layout.
MAX_INDICATORS = 1_000_000


class Scaling(NamedTuple):
    """Scaling for a numeric column: divide by ``divisor``, then impute nulls with ``fill``."""

    column: str
    divisor: float
    fill: float | None

    def apply(self) -> Column:
        fill_sql = "NULL" if self.fill is None else f"{self.fill!r}D"
        return F.expr(
            f"coalesce({self.column} / {self.divisor!r}D, {fill_sql}) AS {self.column}"
        )


class TagLimits(NamedTuple):
    """Limits the vocabulary to the ``size`` most frequent tags within document frequency bounds."""

    min_loans: int = 10
    max_share: float = 0.9
    size: int = 1000


def fit_scalings(
    loans: DataFrame,
    scaled: Sequence[str],
    unscaled: Sequence[str] = (),
    fill: bool = True,
) -> list[Scaling]:
    """Fit all column scalings in one pass. The fill value is the mean, or 0 if it is undefined."""
    divisor_exprs = [f"coalesce(nullif(max(abs(double({c}))), 0D), 1D)" for c in scaled]
    divisor_exprs += ["1D"] * len(unscaled)
    columns = [*scaled, *unscaled]
    # Clamp the mean: rounding can push it past a constant column's value, and a scaled fill past 1.
    mean_exprs = [
        f"sign(avg({c})) * least(abs(avg({c})), max(abs(double({c}))))" for c in scaled
    ]
    mean_exprs += [f"avg({c})" for c in unscaled]
    stats_df = loans.selectExpr(
        f"array({', '.join(divisor_exprs)})", f"array({', '.join(mean_exprs)})"
    )
    return [
        Scaling(column, divisor, (mean or 0.0) / divisor if fill else None)
        for column, divisor, mean in zip(columns, *stats_df.first())
    ]


def unpivot_categories(
    loans: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Unpivot categorical columns to one row per loan and non-null value, cast to string.

    ``place`` is the sort key: column order first, then numeric value or string code point order.
    """
    string_cols = {name for name, data_type in loans.dtypes if data_type == "string"}
    structs = ", ".join(
        f"""struct('{c}' AS column_name, string({c}) AS category,
                   struct({index} AS column, bigint({"NULL" if c in string_cols else c}) AS number,
                          string({c}) AS text) AS place)"""
        for index, c in enumerate(columns)
    )
    return loans.selectExpr("listing_id", f"inline(array({structs}))").filter(
        "category IS NOT NULL"
    )


def fit_vocabulary(loans: DataFrame, limits: TagLimits = TagLimits()) -> DataFrame:
    """Return the ``taglist`` vocabulary as ``token``, ``loan_count`` and ``total_count``."""
    # Prepend each loan's distinct tokens to its full token list to compute both counts in one pass.
    return (
        loans.select(tag_tokens("taglist").alias("tokens"))
        .selectExpr("tokens", "array_distinct(tokens) AS unique")
        .selectExpr(
            "size(unique) AS ahead", "posexplode(unique || tokens) AS (place, token)"
        )
        .groupBy("token")
        .agg(
            F.expr("count_if(place < ahead) AS loan_count"),
            F.expr("count_if(place >= ahead) AS total_count"),
        )
        .withColumn("loans", loans.agg(F.count("*")).scalar())
        .filter(
            f"loan_count >= {limits.min_loans} AND loan_count <= {limits.max_share} * loans"
        )
        .drop("loans")
        .orderBy(F.desc("total_count"), "token")
        .limit(limits.size)
    )


def count_terms(df: DataFrame, terms: Column, vocabulary: Sequence[str]) -> DataFrame:
    """Add ``counts``, a sparse term frequency vector of ``terms`` over ``vocabulary``."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary), "_terms", "counts"
    )
    vectorized_df = vectorizer.transform(df.withColumn("_terms", terms)).drop("_terms")
    return vectorized_df.withColumn("counts", sized_vector("counts", len(vocabulary)))


class PreparationModel(Model):
    """Fitted preprocessing model. Ignores unknown categories and tags, and does not clip values."""

    def __init__(
        self,
        scalings: Sequence[Scaling],
        indicators: Sequence[str],
        tags: Sequence[str],
    ):
        super().__init__()
        self.scalings = list(scalings)
        self.indicators = list(indicators)
        self.tags = list(tags)

    @property
    def feature_names(self) -> list[str]:
        """Feature names in vector order."""
        numeric_cols = [scaling.column for scaling in self.scalings]
        return [*numeric_cols, *self.indicators, *(f"tag={tag}" for tag in self.tags)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Indicators and tags can share a vocabulary because tags never contain an equals sign.
        categorical_cols = dict.fromkeys(
            name.partition("=")[0] for name in self.indicators
        )
        indicators_sql = ", ".join(
            f"ifnull('{c}=' || {c}, '')" for c in categorical_cols
        )
        terms = F.concat(F.expr(f"array({indicators_sql})"), tag_tokens("taglist"))
        prepared_df = _with_age_band(dataset).select(
            F.expr(f"struct({', '.join(LOAN_COLUMNS)}) AS loan"),
            terms.alias("terms"),
            *(scaling.apply() for scaling in self.scalings),
        )
        input_cols = [scaling.column for scaling in self.scalings]
        if self.indicators or self.tags:
            prepared_df = count_terms(
                prepared_df, F.col("terms"), self.indicators + self.tags
            )
            input_cols.append("counts")
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
        features = sized_vector("features", len(self.feature_names))
        return assembler.transform(prepared_df).select("loan.*", features)

    def to_rows(self, matrix_df: DataFrame) -> DataFrame:
        """Explode vectors to ``feature``/``value`` rows. Only numeric features keep their zeros."""
        feature_name = F.get(array_literal(self.feature_names, "string"), "index")
        exploded_df = explode_vector(
            matrix_df, "features", keep_zeros_below=len(self.scalings)
        )
        return exploded_df.select(
            "listing_id", feature_name.alias("feature"), "value", "label"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        state = {
            "scalings": self.scalings,
            "indicators": self.indicators,
            "tags": self.tags,
        }
        write_json_document(spark, folder, "preparation", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        state = read_json_document(spark, folder, "preparation")
        return cls(
            [Scaling(*item) for item in state["scalings"]],
            state["indicators"],
            state["tags"],
        )


class Preparation(Estimator):
    """Fits scaling factors, imputation means, categories and the tag vocabulary on a feature table.

    Args:
        fill: whether to impute nulls with the column mean. Otherwise they become NaN in the vector.
        unscaled: numeric columns to leave unscaled; include ``user_id`` to use it as a feature.
    """

    def __init__(
        self,
        fill: bool = True,
        scaled: Sequence[str] = SCALED_FEATURES,
        unscaled: Sequence[str] = UNSCALED_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        tag_limits: TagLimits = TagLimits(),
    ):
        super().__init__()
        self.fill = fill
        self.scaled = scaled
        self.unscaled = unscaled
        self.categorical = categorical
        self.tag_limits = tag_limits

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        scalings, indicators, tag_rows = run_concurrently(
            dataset.sparkSession,
            [
                partial(fit_scalings, dataset, self.scaled, self.unscaled, self.fill),
                partial(self._fit_indicators, dataset),
                lambda: fit_vocabulary(dataset, self.tag_limits).collect(),
            ],
        )
        return PreparationModel(
            scalings, indicators, sorted(row.token for row in tag_rows)
        )

    def _fit_indicators(self, features: DataFrame) -> list[str]:
        if not self.categorical:
            return []
        unpivoted_df = unpivot_categories(_with_age_band(features), self.categorical)
        categories = unpivoted_df.drop("listing_id").distinct().take(MAX_INDICATORS + 1)
        if len(categories) > MAX_INDICATORS:
            raise ValueError(
                f"{list(self.categorical)} have over {MAX_INDICATORS} categories between them; "
                "leave out the columns that are closer to an id than to a category"
            )
        return [
            f"{c.column_name}={c.category}"
            for c in sorted(categories, key=lambda c: c.place)
        ]


def _with_age_band(features: DataFrame) -> DataFrame:
    return features.withColumn("map_age", age_band("age"))
