import shutil

import pyarrow.parquet as pq
import pytest

from loanflow import cli
from loanflow.functions.probabilities import amount_error
from loanflow.ml.options import MatrixOptions
from loanflow.plans.cash_sql import REPAYMENT_CALENDAR
from loanflow.plans.features_sql import LATEST_TAGS, LOAN_FEATURE_TABLE
from loanflow.plans.updates import (
    follow_latest_tags,
    follow_model_scores,
    update_feature_table,
)
from loanflow.sources.tables import FeatureInputs
from tests.support import assert_matches_sql, read_csv_folder, run_sql


def test_job_writes_csv_and_parquet_outputs(spark, awkward_dir, tmp_path):
    cli.main(
        ["baseline_repayment_forecast", awkward_dir, str(tmp_path), "--name", "july"]
    )
    result = spark.read.parquet(str(tmp_path / "baseline_repayment_forecast.parquet"))
    assert result.count() == len(read_csv_folder(tmp_path / "july_sub.csv")) > 0


def test_forecasts_from_feature_file_without_template(spark, awkward_dir, tmp_path):
    cli.main(["loan_feature_table", awkward_dir, str(tmp_path)])
    feature_file = str(tmp_path / "features.csv")
    cli.main(
        ["forecast_from_feature_file", feature_file, str(tmp_path), "--model", "forest"]
    )
    forecast = read_csv_folder(tmp_path / "forecast_sub.csv")
    assert len(forecast) == run_sql(REPAYMENT_CALENDAR, awkward_dir).num_rows


def test_streaming_job_picks_up_new_files(spark, awkward_dir, tmp_path):
    rows = pq.read_table(f"{awkward_dir}/user_taglist.parquet")
    source_dir = tmp_path / "user_taglist.parquet"
    source_dir.mkdir()
    job_dirs = str(tmp_path), str(tmp_path / "out")
    pq.write_table(rows[:50], source_dir / "first.parquet")
    cli.main(["follow_latest_tags", *job_dirs])
    pq.write_table(rows[50:], source_dir / "second.parquet")
    assert_matches_sql(follow_latest_tags(spark, *job_dirs), LATEST_TAGS, awkward_dir)


def test_scoring_job_fits_model_only_once(spark, awkward_dir, tmp_path):
    first_count, second_count = (
        follow_model_scores(spark, awkward_dir, str(tmp_path)).count() for _ in "12"
    )
    assert (
        first_count
        == second_count
        == pq.read_metadata(f"{awkward_dir}/loan_test.parquet").num_rows
    )
    assert not (tmp_path / "scorer" / "_replaced").exists()


def test_merges_only_batches_with_success_marker(spark, awkward_dir, tmp_path):
    for batch_index in range(2):
        batch_dir = tmp_path / "in" / f"2019-0{batch_index + 1}"
        batch_dir.mkdir(parents=True)
        for name in FeatureInputs._fields:
            rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
            pq.write_table(rows[batch_index::2], batch_dir / f"{name}.parquet")
        shutil.copytree(batch_dir, batch_dir.with_suffix(".unfinished"))
        (batch_dir / "_SUCCESS").touch()
    merged = update_feature_table(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_matches_sql(merged.drop("is_new"), LOAN_FEATURE_TABLE, awkward_dir)


def test_job_keyword_arguments_are_exposed_as_cli_options():
    command = "forecast_from_csv in out --model forest --overdue-rule --budget thorough"
    options = cli.build_parser().parse_args(command.split())
    assert (options.model, options.overdue_rule, options.budget) == (
        "forest",
        True,
        "thorough",
    )


def test_cli_options_are_converted_to_job_arguments(spark):
    def parse_job_arguments(command: str) -> dict:
        return cli.build_job_arguments(
            spark, vars(cli.build_parser().parse_args(command.split()))
        )

    bagged_args = parse_job_arguments(
        "bagged_repayment_forecast in out --metric amount_error --tags 5 --no-fill"
    )
    assert bagged_args["metric"] is amount_error and bagged_args[
        "options"
    ] == MatrixOptions(False, tags=5)
    assert "budget" not in bagged_args and "weights" not in bagged_args
    csv_args = parse_job_arguments(
        "load_csv_files in out --file-names loan_train=train.csv loan_test=test.csv"
    )
    assert csv_args["file_names"] == {
        "loan_train": "train.csv",
        "loan_test": "test.csv",
    }


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_jobs())
