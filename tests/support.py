"""Helpers for comparing Spark results with DuckDB and building small test tables."""

import csv
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from loanflow.session import create_session, create_small_dataframe
from loanflow.sources.schemas import INPUT_TABLES, to_ddl


def local_session() -> SparkSession:
    spark = create_session(
        "loanflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # Disable the C2 JIT compiler: on tiny inputs it costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST and a large UTC offset to catch time zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of input table ``name``."""
    return create_small_dataframe(spark, rows, to_ddl(INPUT_TABLES[name]))


def write_tables(
    spark: SparkSession, data_dir: Path, tables: dict[str, list[tuple]]
) -> str:
    """Write all input tables as Parquet. Any table missing from ``tables`` is written empty."""
    for name in INPUT_TABLES:
        df = table(spark, name, tables.get(name, []))
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_by_key(df: DataFrame, *columns: str) -> dict:
    """Collect a dict keyed by the first column, with scalar values for two columns, else tuples."""
    return {
        r[0]: r[1] if len(r) == 2 else tuple(r[1:])
        for r in df.select(*columns).collect()
    }


def read_csv_folder(csv_dir: Path, encoding: str = "utf-8") -> list[dict]:
    """Read the part files of a CSV output in order, without Spark."""
    rows = []
    for part_file in sorted(csv_dir.glob("part-*")):
        with open(part_file, encoding=encoding, newline="") as file:
            rows += csv.DictReader(file)
    return rows


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir`` and any named ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            assert np.isfinite(actual_col).all(), f"{name} is not finite"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {name}"
