"""Tests for CSV ingestion, the feature file and shared storage. Malformed data is synthetic."""

import csv
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loanflow.plans.cash import baseline_repayment_forecast, repayment_calendar
from loanflow.plans.ingest import load_csv_files
from loanflow.session import temporary_setting
from loanflow.sources import storage
from loanflow.sources.delivered import load_delivered_tables, read_text
from loanflow.sources.schemas import DELIVERED_TABLES, FEATURE_TABLE
from tests.support import collect_by_key, read_csv_folder

TRAINING_FILE = r"""repay_amt,user_id,listing_id,auditing_date,due_date,due_amt,repay_date
10.5,7,9007199254740993,2018-01-01,2018-02-01,10.5,2018-01-30
\N,7,2,2018-01-01,2018-02-01,10.5,
Infinity,seven,3,2018-01-01,2018-02-01,10.5,0000-00-00
"""
BEHAVIOR_FILE = """,user_id,behavior_time,behavior_type
0,7,2018-03-11 02:30:00.000001,1
1,7,2018-03-11 02:30:00.000001,1
"""


def make_blank_features(spark, taglists: list[str]):
    null_columns = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in FEATURE_TABLE.items()
    ]
    df = spark.range(len(taglists), numPartitions=3).select("id", *null_columns)
    overrides = {
        "listing_id": F.col("id") + 2**62,
        "taglist": F.get(F.lit(taglists), F.expr("int(id)")),
    }
    return df.withColumns(overrides).drop("id")


def test_load_casts_types_and_quarantines_unparsable_values(spark, tmp_path):
    (tmp_path / "loan_train.csv").write_text(TRAINING_FILE)
    (tmp_path / "user_behavior_logs.csv").write_text(BEHAVIOR_FILE)
    for _ in range(2):
        loans, events = load_delivered_tables(
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            ["loan_train", "user_behavior_logs"],
        )
    assert loans.rows.count() == 3
    assert collect_by_key(
        loans.rows, "listing_id", "user_id", "repay_date", "repay_amt"
    ) == {
        9007199254740993: (7, date(2018, 1, 30), 10.5),
        2: (7, None, None),
        3: (None, None, None),
    }
    assert collect_by_key(loans.quarantine, "user_id", "invalid_columns") == {
        "seven": ["user_id", "repay_date", "repay_amt"]
    }
    assert events.rows.collect() == [(7, datetime(2018, 3, 11, 2, 30, 0, 1), 1)] * 2
    assert events.quarantine.isEmpty()


def test_load_fails_before_writing_on_missing_column_or_file(spark, tmp_path):
    (tmp_path / "loan_train.csv").write_text(TRAINING_FILE)
    (tmp_path / "forecast_template.csv").write_text("listing_id\n1\n")
    folders = str(tmp_path), str(tmp_path / "out")
    with pytest.raises(ValueError, match="lacks repay_date"):
        load_delivered_tables(spark, *folders, ["loan_train", "forecast_template"])
    with pytest.raises(AnalysisException, match="loan_test.csv"):
        load_delivered_tables(spark, *folders, ["loan_train", "loan_test"])
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "row",
    [
        "1,7,4,2018-01-01,2018-02-01,1,234.50,2018-01-30",
        "1,7,4,2018-01-01",
        '1,7,4,"2018-01-01,,,',
    ],
    ids=["long", "short", "quoted"],
)
def test_malformed_row_is_quarantined_and_previous_load_is_preserved(
    spark, tmp_path, row
):
    csv_path = tmp_path / "loan_train.csv"
    output_dir = tmp_path / "out"
    csv_path.write_text(TRAINING_FILE)
    load_delivered_tables(spark, str(tmp_path), str(output_dir), ["loan_train"])
    csv_path.write_text(f"{TRAINING_FILE}{row}\n")
    with pytest.raises(ValueError, match="1 rows of loan_train"):
        load_delivered_tables(spark, str(tmp_path), str(output_dir), ["loan_train"])
    quarantine = spark.read.parquet(f"{output_dir}/quarantine/loan_train.parquet")
    assert collect_by_key(quarantine, "listing_id", "malformed_row") == {
        "3": None,
        "4": row,
    }
    assert spark.read.parquet(f"{output_dir}/tables/loan_train.parquet").count() == 3


def test_multiline_values_are_parsed_and_unclosed_quotes_are_rejected(spark, tmp_path):
    csv_path = tmp_path / "tags.csv"
    csv_path.write_text(
        'user_id,insertdate,taglist\n1,2018-01-01,"a\nb ""c"""\n2,2018-01-01,d\n'
    )
    raw_df = read_text(spark, str(csv_path), "user_taglist")
    assert collect_by_key(raw_df, "user_id", "taglist") == {"1": 'a\nb "c"', "2": "d"}
    with pytest.raises(ValueError, match="not closed on its line"):
        read_text(spark, str(csv_path), "user_taglist", line_breaks=False)
    csv_path.write_text('user_id,insertdate,taglist\n1,2018-01-01,"a\n2,2018-01-01,d\n')
    with pytest.raises(ValueError, match="never closed"):
        read_text(spark, str(csv_path), "user_taglist")
    csv_path.write_text(
        'user_id,insertdate,taglist\n1,2018-01-01,"a\n2,2018-01-01,"d\n'
    )
    with pytest.raises(Exception, match="[Uu]nescaped quote|fields"):
        load_delivered_tables(
            spark,
            str(tmp_path),
            str(tmp_path),
            ["user_taglist"],
            True,
            {"user_taglist": csv_path.name},
        )


def test_large_csv_with_quoted_text_is_read_in_multiple_partitions(spark, tmp_path):
    csv_path = tmp_path / "tags.csv"
    csv_path.write_text(
        "user_id,taglist,insertdate\n" + '1,"a,b",2018-01-01\n' * 20_000
    )
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "100k"):
        raw_df = read_text(spark, str(csv_path), "user_taglist")
        partition_sizes = collect_by_key(
            raw_df.groupBy(F.spark_partition_id().alias("task")).count(),
            "task",
            "count",
        )
    assert len(partition_sizes) == 4 and sum(partition_sizes.values()) == 20_000


@pytest.fixture
def delivery(tmp_path):
    """Write three training loans and one test loan to custom-named CSVs; other tables are empty."""
    file_names = {"loan_train": "train.csv", "loan_test": "test.csv"}
    for name, schema in DELIVERED_TABLES.items():
        (tmp_path / file_names.get(name, f"{name}.csv")).write_text(
            ",".join(schema) + "\n"
        )
    (tmp_path / "train.csv").write_text(TRAINING_FILE)
    (tmp_path / "test.csv").write_text(
        "listing_id,user_id,auditing_date,due_date,due_amt\n4,7,2019-01-01,2019-02-01,10\n"
    )
    return str(tmp_path), str(tmp_path / "out"), file_names


def test_load_report_matches_expected_counts(spark, delivery):
    *folders, file_names = delivery
    report = load_csv_files(spark, *folders, file_names=file_names)
    counts = collect_by_key(
        report.filter("table_name = 'loan_train'"), *report.columns[1:]
    )
    assert (counts["user_id"], counts["repay_date"]) == ((3, 1, 1, 1), (3, 2, 1, 1))
    assert counts["listing_id"] == (3, 0, 0, 3)


def test_rerun_archives_previous_output_and_preserves_other_files(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    calendar_row_count = repayment_calendar(spark, awkward_dir, str(tmp_path)).count()
    counts = [
        baseline_repayment_forecast(spark, awkward_dir, str(tmp_path), "may").count()
        for _ in "12"
    ]
    forecast = read_csv_folder(tmp_path / "may_sub.csv")
    assert list(forecast[0]) == ["listing_id", "repay_date", "repay_amt"]
    assert counts == [len(forecast)] * 2
    assert (
        len(read_csv_folder(tmp_path / "forecast_template.csv")) == calendar_row_count
    )
    assert (tmp_path / "notes.txt").read_text() == "keep"
    (archived_path,) = tmp_path.glob("_replaced/*/may_sub.csv")
    assert len(read_csv_folder(archived_path)) == len(forecast)


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
