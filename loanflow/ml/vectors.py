"""Helpers for MLlib vector and label columns."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sized_vector(vector_col: str, size: int) -> Column:
    """Replace a vector column's metadata with just its size.

    MLlib stages attach per-feature metadata, which would otherwise be serialized with every plan.
    """
    return F.col(vector_col).alias(
        vector_col, metadata={"ml_attr": {"num_attrs": size}}
    )


def vector_size(df: DataFrame, vector_col: str) -> int:
    """Return the vector size from the column metadata set by ``sized_vector`` or an MLlib stage."""
    return df.schema[vector_col].metadata["ml_attr"]["num_attrs"]


def sparse_parts(vector_col: str) -> tuple[Column, Column]:
    """Return the ``indices`` and ``values`` arrays of a vector column."""
    fields = F.unwrap_udt(vector_col)
    # Dense vectors store no indices, so generate them.
    indices = F.coalesce(
        fields["indices"], F.sequence(F.lit(0), F.size(fields["values"]) - 1)
    )
    return indices.alias("indices"), fields["values"].alias("values")


def class_label(label_col: str, num_classes: int) -> Column:
    """Set the class count in the label metadata so MLlib includes classes absent from a sample."""
    return F.col(label_col).alias(
        label_col, metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )


def slice_features(df: DataFrame, indices: Sequence[int], output_col: str) -> DataFrame:
    """Add or replace ``output_col`` with the ``features`` vector sliced to ``indices``."""
    slicer = VectorSlicer(
        inputCol="features", outputCol="_sliced", indices=list(indices)
    )
    sliced_df = slicer.transform(df)
    return sliced_df.withColumn(output_col, sized_vector("_sliced", len(indices))).drop(
        "_sliced"
    )


def explode_vector(
    df: DataFrame, vector_col: str, keep_zeros_below: int = 0
) -> DataFrame:
    """Explode a vector to one ``index``/``value`` row per non-zero entry, without densifying it.

    Indices below ``keep_zeros_below`` produce a row even if their value is 0.
    """
    # Dense vectors store no indices, so generate them.
    indices_sql = "coalesce(_parts.indices, sequence(0, size(_parts.values) - 1))"
    leading_sql = f"slice(sequence(0, {keep_zeros_below}), 1, {keep_zeros_below})"
    entries_sql = "arrays_zip(_indices || _zeros, _parts.values || array_repeat(0D, size(_zeros)))"
    return (
        df.withColumn("_parts", F.unwrap_udt(vector_col))
        .selectExpr(
            "*",
            f"{indices_sql} AS _indices",
            f"array_except({leading_sql}, _indices) AS _zeros",
        )
        .selectExpr(
            *df.drop(vector_col).columns, f"inline({entries_sql}) AS (index, value)"
        )
        .filter(f"value != 0 OR index < {keep_zeros_below}")
    )
