"""Missing-value encoding for MLlib trees, which have no native NaN handling."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.ml.vectors import sized_vector, vector_size, slice_features

# Far below any real value, but does not overflow when MLlib averages it to compute a threshold.
MISSING_SENTINEL = -1e300


def encode_missing_values(df: DataFrame, numbers: int) -> DataFrame:
    """Encode NaNs in the first ``numbers`` elements of ``features``.

    Replaces each NaN with ``MISSING_SENTINEL`` and appends one missing-value indicator per element,
    so a single split can isolate missing values no matter how rare they are. Also adds
    ``missing_features``, the number of missing values per loan.
    """
    num_features = vector_size(df, "features")
    parts_df = slice_features(df, range(numbers), "_numbers")
    parts_df = parts_df.withColumn("_numbers", vector_to_array("_numbers"))
    parts_df = parts_df.withColumn(
        "missing_features", F.size(F.filter("_numbers", F.isnan))
    )
    encodings = {
        "_values": f"nanvl(x, {MISSING_SENTINEL}D)",
        "_flags": "double(isnan(x))",
    }
    for name, encoding in encodings.items():
        encoded = array_to_vector(F.expr(f"transform(_numbers, x -> {encoding})"))
        parts_df = parts_df.withColumn(name, encoded).withColumn(
            name, sized_vector(name, numbers)
        )
    input_cols = ["_values", "_flags"]
    if num_features > numbers:
        parts_df = slice_features(parts_df, range(numbers, num_features), "_counts")
        input_cols.insert(1, "_counts")
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    encoded_df = assembler.transform(parts_df.drop("features"))
    encoded_df = encoded_df.withColumn(
        "features", sized_vector("features", num_features + numbers)
    )
    return encoded_df.select(*df.columns, "missing_features")
