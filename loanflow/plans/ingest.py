"""CSV ingestion job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loanflow.sources.delivered import LoadedTable, load_delivered_tables

__all__ = ["load_csv_files"]


def load_csv_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    line_breaks: bool = True,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the eight source CSV files into typed tables and report data quality per column.

    ``null_count`` includes the ``invalid_count`` values that could not be parsed, and
    ``distinct_count`` is exact. Files with malformed rows are rejected, as are files with multiline
    values unless ``line_breaks`` is true. ``file_names`` maps table names to file names.
    """
    tables = load_delivered_tables(
        spark, csv_dir, output_dir, line_breaks=line_breaks, file_names=file_names
    )
    return reduce(DataFrame.unionByName, map(_build_column_report, tables))


def _build_column_report(table: LoadedTable) -> DataFrame:
    columns = table.rows.columns
    invalid_counts_sql = ", ".join(
        f"count_if(array_contains(invalid_columns, '{c}'))" for c in columns
    )
    column_counts_sql = ", ".join(
        f"struct('{c}' AS name, count({c}) AS filled, count(DISTINCT {c}) AS different)"
        for c in columns
    )
    return (
        table.rows.selectExpr(
            "count(*) AS row_count", f"array({column_counts_sql}) AS counts"
        )
        .withColumn(
            "invalid",
            table.quarantine.selectExpr(f"array({invalid_counts_sql})").scalar(),
        )
        .selectExpr("*", "posexplode(counts) AS (place, column)")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "column.name AS column_name",
            "row_count",
            "row_count - column.filled AS null_count",
            "invalid[place] AS invalid_count",
            "column.different AS distinct_count",
        )
    )
