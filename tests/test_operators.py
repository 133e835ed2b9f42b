"""Check the generic operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanflow.operators import folds, lookup, medians
from loanflow.operators.lookup import LookupTable, salted_join
from loanflow.operators.positions import assign_row_positions
from loanflow.session import create_small_dataframe
from tests.support import collect_by_key

LABEL_SIZES = {0: 1500, 1: 603, 5: 4, 7: 1, 32: 292}


@pytest.fixture
def skewed(spark):
    """Create a skewed DataFrame where half the rows have key 0 and some have a null key."""
    return spark.range(4000).selectExpr(
        "id AS listing_id", "IF(id % 2 = 0, 0, nullif(id % 100, 99)) AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(50).selectExpr("id AS key", "'name-' || id AS name")


@pytest.fixture
def labelled(spark):
    labels = [label for label, size in LABEL_SIZES.items() for _ in range(size)]
    random.Random(3).shuffle(labels)
    return create_small_dataframe(
        spark, enumerate(labels), "listing_id bigint, label int"
    )


def generate_dated_values() -> list[tuple]:
    rng = random.Random(5)
    values = [None, 2.0, 2.0, *(rng.uniform(-50, 50) for _ in range(40))]
    keys = [0] * 20 + [1] * 10 + list(range(2, 32))
    return [
        (rng.choice(keys), rng.randrange(8), rng.choice(values)) for _ in range(400)
    ]


def median_before(rows: list[tuple], key: int, day: int) -> float | None:
    values = [v for k, d, v in rows if k == key and d < day and v is not None]
    return statistics.median(values) if values else None


def test_salted_join_matches_left_join_and_distributes_hot_key(
    skewed, names, as_if_huge
):
    joined_df = salted_join(skewed, names, ["key"], spread_by=["listing_id"])
    expected_df = skewed.join(names, "key", "left")
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id(), "name").collect()
    )
    assert max(partition_sizes.values()) < 4000 / 4


def test_lookup_broadcasts_only_within_size_threshold(skewed, names, monkeypatch):
    small_lookup = LookupTable.of(names)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100)
    large_lookup = LookupTable.of(names)
    assert small_lookup.is_small and not large_lookup.is_small
    expected = Counter(skewed.join(names, "key", "left_semi").collect())
    assert Counter(small_lookup.matching(skewed, ["key"]).collect()) == expected
    assert Counter(large_lookup.matching(skewed, ["key"]).collect()) == expected


def test_rows_are_numbered_in_order_across_partitions(skewed, as_if_huge):
    numbered_df, row_count = assign_row_positions(
        skewed.repartition(5), F.desc("key"), "listing_id"
    )
    expected = skewed.orderBy(F.desc("key"), "listing_id").collect()
    assert row_count == 4000
    assert collect_by_key(numbered_df, "row_position", "listing_id") == {
        position: row.listing_id for position, row in enumerate(expected)
    }
    assert assign_row_positions(skewed.where("false"), "key")[1] == 0


@pytest.mark.parametrize("listed_groups", [100, 1])
def test_medians_of_small_and_large_groups(
    spark, as_if_huge, monkeypatch, listed_groups
):
    monkeypatch.setattr(medians, "LISTED_GROUPS", listed_groups)
    rows = generate_dated_values()
    values_df = create_small_dataframe(spark, rows, "key int, day int, x double")
    group_medians = medians.aggregate_with_medians(values_df, ["key"], ["x"])
    assert collect_by_key(group_medians, "key", "x_median") == {
        k: median_before(rows, k, 99) for k, *_ in rows
    }

    queries = [(key, day) for key in range(33) for day in (0, 1, 4, 9)]
    queries_df = create_small_dataframe(spark, queries, "key int, day int")
    running_medians = medians.running_medians(
        values_df, queries_df, ["key"], ["x"]
    ).collect()
    actual = {(row.key, row.day): row.x_median for row in running_medians}
    assert len(actual) == len(running_medians)
    assert [actual.get(query) for query in queries] == [
        median_before(rows, *query) for query in queries
    ]


def test_holdout_randomly_samples_20_percent_per_label(labelled):
    loans = folds.with_holdout(labelled).toPandas()
    for label, holdout_count in loans.groupby("label").held_out.sum().items():
        assert abs(holdout_count - LABEL_SIZES[label] / 5) < 1
    assert (
        loans.groupby(loans.listing_id < 1200).held_out.mean().between(0.15, 0.25).all()
    )


def test_stratified_folds_are_balanced_and_shuffled(labelled):
    loans = folds.with_stratified_folds(labelled).toPandas()
    sizes = loans.value_counts(["label", "fold"]).unstack(fill_value=0)
    assert list(sizes.columns) == [0, 1, 2, 3, 4]
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert (loans.listing_id < 1200).groupby(loans.fold).mean().between(0.4, 0.6).all()


def test_folds_depend_on_the_seed_but_not_on_partitioning(labelled, request):
    def assign_folds(loans, **options):
        return collect_by_key(
            folds.with_stratified_folds(loans, **options), "listing_id", "fold"
        )

    baseline = assign_folds(labelled)
    assert assign_folds(labelled, seed=1) != baseline
    request.getfixturevalue("as_if_huge")
    assert (
        assign_folds(labelled.repartition(7).sortWithinPartitions(F.desc("listing_id")))
        == baseline
    )


@pytest.mark.parametrize("count, sizes", [(3, [1, 1, 1]), (12, [3, 3, 2, 2, 2])])
def test_contiguous_folds_assign_remainder_to_first_folds(spark, count, sizes):
    loans = folds.with_contiguous_folds(spark.range(count).toDF("listing_id"))
    expected = [fold for fold, size in enumerate(sizes) for _ in range(size)]
    assert collect_by_key(loans, "listing_id", "fold") == dict(enumerate(expected))
