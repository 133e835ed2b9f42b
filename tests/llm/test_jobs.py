"""Tests for the jobs and the pipeline, run on the sample tables."""

import pandas as pd
import pytest
from loanflow.llm import jobs, jobs_sql
from loanflow.llm.__main__ import main
from loanflow.llm.secret_scan import FINDINGS_SCHEMA
from loanflow.session import create_small_dataframe
from tests.llm.corpus import assert_matches_corpus_sql, make_documents
from tests.support import data_folder


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.license_report, jobs_sql.LICENSE_PHRASES_SQL),
        (jobs.quality_verdicts, jobs_sql.BASE_QUALITY_RULES_SQL),
    ],
    ids=["groups", "licences", "rules"],
)
def test_jobs_match_reference_sql(spark, folder, job, sql):
    assert_matches_corpus_sql(job(spark, folder), sql, folder)


def test_language_accuracy_on_held_out_documents(spark, folder):
    predictions = jobs.document_languages(spark, folder).where("held_out").toPandas()
    joined = predictions.merge(pd.read_parquet(f"{folder}/documents.parquet"))
    assert len(joined) > 200 and (joined.lang == joined.lang_pred).mean() > 0.98


def test_toxicity_error_rates_on_held_out_documents(spark):
    """Recall excludes low-quality documents, as some are labelled toxic without any toxic words."""
    data_dir = data_folder("sf0.1")
    scores = jobs.toxicity_scores(spark, data_dir).where("held_out").toPandas()
    joined = scores.merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    assert joined.query("toxic == 0").predicted.mean() < 0.005
    assert joined.query("toxic == 1 and quality == 1").predicted.mean() > 0.99


def test_cli_writes_job_output(spark, folder, tmp_path):
    main(["benchmark_leaks", folder, str(tmp_path)])
    assert (
        pd.read_parquet(tmp_path / "benchmark_leaks.parquet").containment.min() >= 0.75
    )


def test_cli_applies_source_mix_weights(spark, tmp_path):
    columns = "id AS doc_id", "string(id) AS text", "string(id % 3) AS source"
    spark.range(900).selectExpr(*columns).write.parquet(f"{tmp_path}/documents.parquet")
    options = "--weights", '{"0": 1, "1": 3}', "--epochs", "10"
    main(["source_mix", str(tmp_path), str(tmp_path), *options])
    counts = (
        pd.read_parquet(tmp_path / "source_mix.parquet").source.value_counts().to_dict()
    )
    assert counts == pytest.approx({"0": 2250, "1": 6750}, rel=0.06)


def test_secret_redaction_uses_reviewed_findings(spark, tmp_path):
    # A dummy value that the reviewed findings label as a secret only when it follows "commit".
    value = "9f2c41d07ab35e68c1d4f0b7"
    findings_path = f"{tmp_path}/findings"
    rows = [
        (value, f"{word} ", "", "extra", word == "commit")
        for word in ("commit", "token") * 50
    ]
    create_small_dataframe(spark, rows, FINDINGS_SCHEMA).write.parquet(findings_path)
    docs_df = make_documents(spark, [(1, f"commit {value}"), (2, f"token {value}")])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    redacted = (
        jobs.redacted_secrets(spark, str(tmp_path), findings_path)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == ["commit [SECRET]", f"token {value}"]


def test_weak_labels_match_ground_truth(spark, folder):
    scores = jobs.quality_scores(spark, folder).toPandas()
    joined = scores.merge(pd.read_parquet(f"{folder}/labels.parquet"))
    assert (joined.kept == joined.quality).mean() > 0.98
