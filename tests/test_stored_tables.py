"""Tests for exactly-once upserts to stored tables and incremental feature store updates."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanflow.features.store import FeatureStore
from loanflow.features.table import build_features
from loanflow.operators.lookup import LookupTable
from loanflow.session import create_small_dataframe
from loanflow.sources.stored_table import (
    StoredTable,
    add_up_by,
    append_only,
    replace_by,
)
from loanflow.sources.tables import FeatureInputs
from tests.support import assert_same_rows, collect_by_key, table

SCHEMA = {"key": "string", "amount": "bigint"}


def make_change_batch(spark, **amounts: int):
    return create_small_dataframe(spark, amounts.items(), "key string, amount bigint")


@pytest.mark.parametrize(
    "merge, expected", [(replace_by, {"a": 4, "b": 7}), (add_up_by, {"a": 10, "b": 7})]
)
def test_upserts_are_idempotent_across_compactions(spark, tmp_path, merge, expected):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, merge("key"), max_parts=3)
    assert stored_table.read().isEmpty()
    stored_table.upsert(0, make_change_batch(spark, b=7))
    for batch_id in (1, 2, 2, 3, 1, 4, 4):
        stored_table.upsert(batch_id, make_change_batch(spark, a=batch_id))
    assert collect_by_key(stored_table.read(), "key", "amount") == expected
    assert [
        int(Path(folder).name[:10]) for folder in stored_table.superseded_folders()
    ] == [0, 1, 2]


@pytest.mark.parametrize("merge", [append_only, replace_by("key")])
def test_compaction_skips_large_initial_load(spark, tmp_path, merge):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, merge, max_parts=3)
    stored_table.upsert(
        0, spark.range(20_000).selectExpr("string(id) AS key", "id AS amount")
    )
    for batch_id in range(1, 5):
        stored_table.upsert(
            batch_id, make_change_batch(spark, **{f"new{batch_id}": batch_id})
        )
    superseded_ids = [
        int(Path(folder).name[:10]) for folder in stored_table.superseded_folders()
    ]
    assert superseded_ids == [1, 2] and stored_table.read().count() == 20_004


def test_single_borrower_lookup_scans_small_fraction_of_table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path), {"user_id": "bigint"}, sorted_by="user_id"
    )
    stored_table.upsert(
        0, spark.range(400_000, numPartitions=2).selectExpr("id % 50000 AS user_id")
    )
    df = stored_table.read_around(
        LookupTable.of(create_small_dataframe(spark, [(31_234,)], "user_id bigint"))
    )
    assert df.collect() == [(31_234,)] * 8
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 400_000 / 50


def test_uncommitted_upsert_is_invisible_and_can_be_retried(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, add_up_by("key"))
    stored_table.upsert(0, make_change_batch(spark, a=1))
    stored_table.upsert(1, make_change_batch(spark, a=10))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_by_key(stored_table.read(), "key", "amount") == {"a": 1}
    stored_table.upsert(1, make_change_batch(spark, a=10))
    assert collect_by_key(stored_table.read(), "key", "amount") == {"a": 11}


def feature_inputs(spark, **rows) -> FeatureInputs:
    return FeatureInputs(
        *(table(spark, name, rows.get(name, [])) for name in FeatureInputs._fields)
    )


def test_feature_store_resumes_merge_without_rereading_logs(spark, tmp_path):
    january = date(2018, 1, 5)
    march = date(2018, 3, 5)
    june = date(2018, 6, 5)
    event = (1, datetime(2018, 1, 2, 12), 1)
    initial_inputs = feature_inputs(
        spark,
        loan_test=[(1, 1, march, june, 10.0)],
        user_behavior_logs=[event, event],
        user_repay_logs=[
            (1, 9, instalment, march, 10.0, january, 10.0) for instalment in (1, 2)
        ],
    )
    new_inputs = feature_inputs(
        spark,
        user_behavior_logs=[event],
        user_repay_logs=[(1, 8, 1, january, 30.0, january, 30.0)],
    )
    unreadable_logs = {
        name: getattr(initial_inputs, name).filter(
            F.raise_error("An earlier log was read").isNull()
        )
        for name in ("user_behavior_logs", "user_repay_logs")
    }
    store = FeatureStore(spark, str(tmp_path))
    store.create(initial_inputs)
    store.merge(1, initial_inputs._replace(**unreadable_logs), new_inputs)
    max(tmp_path.glob("features/*/_SUCCESS")).unlink()
    assert store.read().first().behavior_count == 2
    store.merge(1, initial_inputs._replace(**unreadable_logs), new_inputs)

    merged = store.read().drop("is_new").toArrow()
    assert merged["behavior_count"].to_pylist() == [3]
    assert_same_rows(merged, build_features(initial_inputs.union(new_inputs)).toArrow())


def test_feature_store_merge_rewrites_only_affected_loans(spark, tmp_path):
    january = date(2018, 1, 5)
    march = date(2018, 3, 5)
    june = date(2018, 6, 5)
    make_inputs = partial(feature_inputs, spark)
    loan_dates = {1: january, 2: january, 3: march, 4: march}
    initial_inputs = make_inputs(
        loan_test=[
            (n, n, loan_date, june, 10.0) for n, loan_date in loan_dates.items()
        ],
        listing_info=[(n, n, loan_dates[n], 6, 8.0, 100.0) for n in (1, 3, 4)],
    )
    # Loan 2's late-arriving listing changes loan 1's cohort, and borrower 3 has a new repayment.
    # Loan 4 is unaffected.
    new_inputs = make_inputs(
        loan_test=[(5, 5, june, june, 10.0)],
        listing_info=[(2, 77, june, 6, 6.0, 100.0)],
        user_repay_logs=[(3, 3, 1, june, 10.0, march, 10.0)],
    )
    store = FeatureStore(spark, str(tmp_path))
    for _ in range(2):
        store.create(initial_inputs)
        store.merge(1, initial_inputs, new_inputs)

    merged = store.read()
    rebuilt = build_features(initial_inputs.union(new_inputs))
    assert_same_rows(merged.drop("is_new").toArrow(), rebuilt.toArrow())
    assert collect_by_key(merged, "listing_id", "is_new") == {
        n: n == 5 for n in range(1, 6)
    }
    _, merge_dir = sorted((tmp_path / "features").iterdir())
    assert {row.listing_id for row in spark.read.parquet(str(merge_dir)).collect()} == {
        1,
        2,
        3,
        5,
    }
