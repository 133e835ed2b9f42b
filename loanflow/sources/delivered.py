"""Load the delivered CSV files into typed tables.

The files are UTF-8 with a header, and their columns may be in any order. ``\\N`` and empty strings
are read as null. A value that cannot be parsed as its declared type also becomes null; its row is
kept, and a copy of the raw row is quarantined.

A row with too many or too few fields, or an unclosed quote, makes it impossible to map values to
columns. Such a file is rejected, and the previously loaded table is left unchanged.
"""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanflow.functions.parsing import parse
from loanflow.session import run_concurrently
from loanflow.sources.csv_files import CSV_DIALECT
from loanflow.sources.schemas import DELIVERED_TABLES
from loanflow.sources.storage import publishing, replace_table

NULL_MARKER = r"\N"


class LoadedTable(NamedTuple):
    """A typed table and the raw rows that failed parsing, annotated with ``invalid_columns``."""

    name: str
    rows: DataFrame
    quarantine: DataFrame


def load_delivered_tables(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    table_names: Iterable[str] = DELIVERED_TABLES,
    line_breaks: bool = True,
    file_names: Mapping[str, str] | None = None,
) -> list[LoadedTable]:
    """Load the files in ``csv_dir`` into ``tables`` and ``quarantine`` under ``output_dir``.

    Each input is a file or a folder of files, named ``<table>.csv`` unless overridden in
    ``file_names``. All headers are validated before any table is replaced. Files are split across
    tasks unless the table actually contains a multiline value. If ``line_breaks`` is false, such a
    value raises an error instead.
    """
    table_names, file_names = list(table_names), file_names or {}
    if unknown_tables := file_names.keys() - DELIVERED_TABLES.keys():
        raise ValueError(
            f"No delivered table is called {', '.join(sorted(unknown_tables))}"
        )
    paths = [f"{csv_dir}/{file_names.get(name, f'{name}.csv')}" for name in table_names]
    read_jobs = [
        partial(read_text, spark, *args, line_breaks)
        for args in zip(paths, table_names)
    ]
    raw_dfs = run_concurrently(spark, read_jobs)
    load_jobs = [
        partial(_load_table, df, name, output_dir)
        for name, df in zip(table_names, raw_dfs)
    ]
    return run_concurrently(spark, load_jobs)


def read_text(
    spark: SparkSession, path: str, name: str, line_breaks: bool = True
) -> DataFrame:
    """Read the table's declared columns as strings, with corrupt records in ``malformed_row``.

    Other columns, such as a leading row index, are dropped.
    """
    schema = DELIVERED_TABLES[name]
    multi_line = "string" in schema.values() and _has_multiline_values(spark, path)
    if multi_line and not line_breaks:
        raise ValueError(f"{path} has a quote that is not closed on its line")
    reader = spark.read.options(
        **CSV_DIALECT,
        nullValue=NULL_MARKER,
        emptyValue=NULL_MARKER,
        multiLine=multi_line,
        unescapedQuoteHandling="RAISE_ERROR",
        enforceSchema=False,
        # Column pruning would prevent the parser from detecting missing or extra fields.
        columnPruning=False,
    )
    header = reader.csv(path).schema
    missing_columns = [column for column in schema if column not in header.names]
    if missing_columns:
        raise ValueError(f"The header of {path} lacks {', '.join(missing_columns)}")
    # Spark generates a name for an unnamed column, but reads it as null when validating the header.
    fields = [
        NULL_MARKER if c == f"_c{index}" else c for index, c in enumerate(header.names)
    ]
    raw_schema = StructType(
        [StructField(field, StringType()) for field in (*fields, "malformed_row")]
    )
    raw_df = reader.csv(path, raw_schema, columnNameOfCorruptRecord="malformed_row")
    return raw_df.select(*schema, "malformed_row")


def _has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted value spans multiple lines.

    Such a value starts and ends on lines with an odd number of quotes. These lines come in pairs,
    so an unpaired one indicates an unclosed quote and raises ``ValueError``.
    """
    odd_quote_lines = spark.read.text(path).filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    counts = odd_quote_lines.groupBy(F.col("_metadata.file_path").alias("file")).count()
    file_count, bad_file = counts.selectExpr(
        "count(*)", "min(IF(count % 2 = 1, file, NULL))"
    ).first()
    if bad_file:
        raise ValueError(f"{bad_file} has a quote that is never closed")
    return file_count > 0


def _load_table(text: DataFrame, name: str, output_dir: str) -> LoadedTable:
    spark = text.sparkSession
    schema = DELIVERED_TABLES[name]
    typed_struct = F.struct(
        *(parse(c, data_type).alias(c) for c, data_type in schema.items())
    )
    parse_failed = {c: f"({c} IS NOT NULL AND typed.{c} IS NULL)" for c in schema}
    is_invalid = " OR ".join([*parse_failed.values(), "malformed_row IS NOT NULL"])
    parsed_df = text.withColumn("typed", typed_struct)

    observation = Observation()
    metrics = f"count_if({is_invalid}) AS failed", "count(malformed_row) AS malformed"
    typed_df = parsed_df.observe(observation, *map(F.expr, metrics)).select("typed.*")
    with publishing(spark, f"{output_dir}/tables", f"{name}.parquet") as path:
        typed_df.write.parquet(path)
        # The file is read a second time only if the first pass found an invalid row.
        invalid_columns = ", ".join(
            f"IF({cond}, '{c}', NULL)" for c, cond in parse_failed.items()
        )
        invalid_df = parsed_df.filter(
            is_invalid if observation.get["failed"] else "false"
        ).selectExpr(
            *schema,
            f"array_compact(array({invalid_columns})) AS invalid_columns",
            "malformed_row",
        )
        quarantine_df = replace_table(invalid_df, f"{output_dir}/quarantine", name)
        if malformed_count := observation.get["malformed"]:
            raise ValueError(
                f"{malformed_count} rows of {name} have too many or too few fields; "
                f"they are listed in {output_dir}/quarantine/{name}.parquet"
            )
    loaded_df = spark.read.schema(typed_df.schema).parquet(
        f"{output_dir}/tables/{name}.parquet"
    )
    return LoadedTable(name, loaded_df, quarantine_df)
