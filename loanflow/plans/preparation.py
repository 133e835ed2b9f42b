"""Preprocessing jobs for the full model matrix and for each of its components."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.features.borrowers import build_earliest_profile_history
from loanflow.features.listings import listing_history, with_listing_changes
from loanflow.features.loans import with_calendar
from loanflow.features.repayments import build_early_repayment_history
from loanflow.features.table import build_features
from loanflow.features.tags import build_current_tag_history
from loanflow.functions.arrays import array_literal
from loanflow.functions.text import tag_tokens
from loanflow.ml import preparation
from loanflow.ml.matrix import ModelMatrix
from loanflow.ml.options import ALTERNATIVE_FEATURES, MatrixOptions
from loanflow.ml.preparation import SCALED_FEATURES, Preparation, PreparationModel
from loanflow.ml.vectors import explode_vector
from loanflow.operators.lookup import LookupTable
from loanflow.operators.positions import assign_row_positions
from loanflow.operators.timeline import attach_histories
from loanflow.plans.inputs import resolve_output_folder, read_all_loans, with_terms
from loanflow.session import run_concurrently
from loanflow.sources.storage import (
    checkpoint_dataframe,
    replace_table,
    materialize_to_parquet,
)
from loanflow.sources.tables import FeatureInputs, read_table

__all__ = [
    "model_matrix",
    "configured_model_matrix",
    "saved_preparation_matrix",
    "scaled_features",
    "one_hot_features",
    "tag_vocabulary",
    "loan_tag_counts",
]


def stored_features(
    spark: SparkSession, data_dir: str, point_in_time: bool = False
) -> DataFrame:
    """Materialize the feature table to avoid recomputing it on each preprocessing pass."""
    return materialize_to_parquet(
        build_features(FeatureInputs.read(spark, data_dir), point_in_time)
    )


def build_model_matrix(
    spark: SparkSession,
    data_dir: str,
    options: MatrixOptions = MatrixOptions(),
    point_in_time: bool = False,
) -> ModelMatrix:
    """Build the matrix used by all models, split into training and scoring loans."""
    return ModelMatrix.prepare(stored_features(spark, data_dir, point_in_time), options)


def model_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: MatrixOptions = MatrixOptions(),
) -> DataFrame:
    """Encode, scale and impute features into a sparse vector per loan and return its entries.

    Writes the vectors to ``training_matrix.parquet`` with ``label``, ``repay_amt`` and ``due_amt``,
    and to ``scoring_matrix.parquet`` with the origination date, due date and ``due_amt``.
    """
    features = options.derive(stored_features(spark, data_dir))
    preparation_model = options.preparation().fit(features)
    matrix = ModelMatrix(
        preparation_model.transform(features), preparation_model.feature_names
    )
    output_folder = resolve_output_folder(spark, output_dir)
    training, scoring = run_concurrently(
        spark,
        [
            partial(replace_table, matrix.training, output_folder, "training_matrix"),
            partial(replace_table, matrix.scoring, output_folder, "scoring_matrix"),
        ],
    )
    return preparation_model.to_rows(
        training.unionByName(scoring, allowMissingColumns=True)
    )


def configured_model_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: MatrixOptions = ALTERNATIVE_FEATURES,
) -> DataFrame:
    """Build the model matrix for a smaller feature set with more numeric features.

    By default it keeps 500 tags, drops cities, adds the borrower id, behaviour shares and all
    calendar features, and uses cohort means and variances.
    """
    return model_matrix(spark, data_dir, output_dir, options)


def saved_preparation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preparation model on training loans only, save it, and apply it to the test loans.

    This is how new loans are preprocessed in production. Unseen categories and tags are ignored,
    and scaled values may fall outside [-1, 1]. Returns one row per test loan and feature.
    """
    features = stored_features(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    Preparation().fit(features.filter("label IS NOT NULL")).save(spark, output_folder)
    loaded_model = PreparationModel.load(spark, output_folder)
    return loaded_model.to_rows(
        loaded_model.transform(features.filter("label IS NULL"))
    ).drop("label")


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply max-abs scaling and mean imputation to 17 numeric features.

    Both statistics are computed over training and test loans. Values are not centred, so zeros and
    signs are preserved.
    """
    loans = attach_histories(
        with_terms(read_all_loans(spark, data_dir), data_dir),
        listing_history(read_table(spark, data_dir, "listing_info")),
        build_early_repayment_history(read_table(spark, data_dir, "user_repay_logs")),
        build_earliest_profile_history(read_table(spark, data_dir, "user_info")),
    )
    loans = with_calendar(with_listing_changes(loans)).selectExpr(
        "listing_id", *SCALED_FEATURES
    )
    loans = checkpoint_dataframe(loans)
    scalers = preparation.fit_scalings(loans, SCALED_FEATURES)
    return loans.select("listing_id", *(scaler.apply() for scaler in scalers))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's active one-hot indices, numbered across all eight categorical features.

    There is one row per loan and non-null feature. Every value is a category regardless of
    frequency, and matching is case- and whitespace-sensitive.
    """
    loans = attach_histories(
        read_all_loans(spark, data_dir),
        build_earliest_profile_history(read_table(spark, data_dir, "user_info")),
        build_current_tag_history(read_table(spark, data_dir, "user_taglist")),
    )
    loans = checkpoint_dataframe(
        loans.select("listing_id", *preparation.CATEGORICAL_FEATURES)
    )
    loan_categories = preparation.unpivot_categories(loans)
    categories, _ = assign_row_positions(
        loan_categories.drop("listing_id").distinct(), "place"
    )
    category_index = categories.selectExpr(
        "column_name", "category", "int(row_position) AS feature_index"
    )
    return (
        LookupTable.of(category_index)
        .attach(loan_categories, ["column_name", "category"])
        .select("listing_id", "column_name", "category", "feature_index")
    )


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of up to 1,000 tags, filtered by document frequency.

    A tag must appear in at least 10 loans and at most 90% of them. The most frequent are selected,
    with ties broken by ascending token. ``token_index`` numbers them in code-point order.
    """
    # The unpartitioned window is safe: it only covers the selected tags.
    token_index_sql = "row_number() OVER (ORDER BY token) - 1 AS token_index"
    vocabulary = preparation.fit_vocabulary(_read_loan_tags(spark, data_dir))
    return vocabulary.selectExpr("token", token_index_sql, "loan_count", "total_count")


def loan_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary tag in each loan's tag list.

    Returns one row per loan and tag present. A null tag list is treated as the single tag ``nan``.
    """
    loans = _read_loan_tags(spark, data_dir)
    tokens = sorted(row.token for row in preparation.fit_vocabulary(loans).collect())
    # MLlib rejects an empty vocabulary. "" is a safe placeholder because tokens are never empty.
    term_counts = preparation.count_terms(loans, tag_tokens("taglist"), tokens or [""])
    return explode_vector(term_counts, "counts").select(
        "listing_id",
        F.get(array_literal(tokens, "string"), "index").alias("token"),
        F.expr("index AS token_index"),
        F.expr("int(value) AS occurrences"),
    )


def _read_loan_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    history = build_current_tag_history(read_table(spark, data_dir, "user_taglist"))
    loans = attach_histories(read_all_loans(spark, data_dir), history)
    return checkpoint_dataframe(loans.select("listing_id", "taglist"))
