"""Edge-case tests for each feature, with manually computed expected values."""

from datetime import date, datetime

import pytest
from pytest import approx

from loanflow.features import behavior, borrowers, listings, repayments, tags
from loanflow.features.cohorts import with_cohort_rate
from loanflow.features.debts import DEBT_BURDEN_COLUMNS, with_debt_burden
from loanflow.features.loans import prepare_training_loans, with_day_term
from loanflow.features.table import build_features
from loanflow.operators.timeline import attach_histories
from loanflow.session import create_small_dataframe
from loanflow.sources.tables import FeatureInputs
from tests.plan_metrics import count_shuffled_rows
from tests.support import assert_same_rows, collect_by_key, table

NEVER_PAID = date(2200, 1, 1)


def date_in_2018(month: int, day: int) -> date:
    return date(2018, month, day)


def make_loans(spark, *user_ids: int):
    """Create one loan per user, originated on 1 June, with listing_id equal to user_id."""
    return table(
        spark,
        "loan_test",
        [
            (user_id, user_id, date_in_2018(6, 1), date_in_2018(7, 1), 100.0)
            for user_id in user_ids
        ],
    )


def collect_features(spark, history, *user_ids: int) -> dict:
    return collect_by_key(
        attach_histories(make_loans(spark, *user_ids), history),
        "user_id",
        *history.features,
    )


@pytest.fixture
def repay_logs(spark):
    rows = [
        (1, 10, 1, date_in_2018(3, 10), 1.0, date_in_2018(3, 5), 1.0),
        (1, 11, 1, date_in_2018(4, 10), 2.0, date_in_2018(4, 12), 2.0),
        (1, 12, 1, date_in_2018(5, 10), 4.0, NEVER_PAID, None),
        (1, 13, 1, date_in_2018(6, 10), 9.0, date_in_2018(6, 1), 9.0),
        (1, 10, 2, date_in_2018(4, 10), 50.0, date_in_2018(4, 1), 50.0),
    ]
    return table(spark, "user_repay_logs", rows)


def test_labels_and_amounts(spark):
    outcomes = [
        ("2018-04-01", "100"),
        ("2018-03-01", "1e2"),
        ("2018-01-15", "NaN"),
        ("2018-04-02", "7.5"),
        (r"\N", r"\N"),
        ("2018-03-32", "5"),
        ("2018-03-05\n", "5d"),
    ]
    rows = [
        (i, 1, date_in_2018(3, 1), date_in_2018(4, 1), 100.0, *outcome)
        for i, outcome in enumerate(outcomes)
    ]
    loans = prepare_training_loans(table(spark, "loan_train", rows))
    expected = [(0, 100), (31, 100), (31, 0), (32, 7.5), (32, 0), (32, 5), (32, 0)]
    assert collect_by_key(loans, "listing_id", "label", "repay_amt") == dict(
        enumerate(expected)
    )


def test_listing_history_excludes_same_day_and_sixty_day_boundary(spark):
    dated_principals = [
        (date_in_2018(4, 2), 100.0),
        (date_in_2018(4, 3), 200.0),
        (date_in_2018(5, 31), 600.0),
        (date_in_2018(6, 1), 999.0),
    ]
    rows = [
        (i, 1, day, 6, 8.0, principal)
        for i, (day, principal) in enumerate(dated_principals)
    ]
    actual = collect_features(
        spark, listings.listing_history(table(spark, "listing_info", rows)), 1, 2
    )
    assert actual == {
        1: (3, 300, approx(264.575131), 2, date_in_2018(5, 31)),
        2: (0, None, None, 0, None),
    }


def test_stddev_is_numerically_stable_with_large_offset(spark):
    rows = [(i, 1, date_in_2018(5, i), 6, 8.0, 1e12 + i) for i in (1, 2, 3)]
    actual = collect_features(
        spark, listings.listing_history(table(spark, "listing_info", rows)), 1
    )
    assert actual[1][2] == approx(1.0, rel=1e-12)


def test_early_repayment_history_uses_only_payments_before_origination(
    spark, repay_logs
):
    assert collect_features(
        spark, repayments.build_early_repayment_history(repay_logs), 1
    ) == {1: (2, 2, approx(4.242641))}


def test_repayment_profile(repay_logs):
    early_day_stats = (9, 2, 12, 3, 4.898979)
    amount_stats = (9, 1, 3, 4, 16, 3.559026, 1.330938, -1, 8)
    profile = repayments.build_repayment_profiles(repay_logs).first()
    assert tuple(profile) == approx((1, 4, 0.75, *early_day_stats, *amount_stats))


def test_point_in_time_profile_treats_payment_on_origination_date_as_outstanding(spark):
    repay_dates = (
        date_in_2018(5, 31),
        date_in_2018(6, 1),
        NEVER_PAID,
        date_in_2018(4, 21),
    )
    rows = [
        (1, 10, 1, date_in_2018(5, 1), 5.0, repay_date, 5.0)
        for repay_date in repay_dates
    ]
    logs = table(spark, "user_repay_logs", rows)
    history = repayments.build_point_in_time_repayment_history(
        logs, make_loans(spark, 1)
    )
    assert collect_features(spark, history, 1)[1] == approx(
        (4, 0.5, 10, -1, 7, 1.75, 5.5, 5, 5, 5, 5, 20, 0, 0, None, 0)
    )


def test_behavior_counts_cut_off_at_midnight_and_night_ends_at_6am(spark):
    events = [
        ("2018-05-30 00:00:00", 1),
        ("2018-05-30 05:59:59", 2),
        ("2018-05-31 06:00:00", 3),
        ("2018-05-31 23:59:59", 1),
        ("2018-05-31 23:59:59", None),
        ("2018-06-01 00:00:00", 1),
    ]
    rows = [
        (1, datetime.fromisoformat(timestamp), event_type)
        for timestamp, event_type in events
    ] + [(1, None, 1)]
    history = behavior.build_behavior_history(table(spark, "user_behavior_logs", rows))
    assert collect_features(spark, history, 1, 2) == {
        1: (5, 2, 1, 1, 2),
        2: (0, 0, 0, 0, 0),
    }


def test_tag_snapshots(spark):
    snapshots = {
        1: [("10", date_in_2018(5, 31)), ("12", date_in_2018(7, 1))],
        2: [("10", date_in_2018(4, 1)), ("11", date_in_2018(5, 1))],
        3: [("10", date_in_2018(5, 1)), ("11", date_in_2018(7, 1))],
        4: [("10", date_in_2018(6, 1))],
        5: [("10", date_in_2018(5, 1)), (None, date_in_2018(5, 31))],
    }
    tags_df = table(
        spark,
        "user_taglist",
        [(user_id, *row) for user_id, rows in snapshots.items() for row in rows],
    )
    current_tags = collect_features(
        spark, tags.build_current_tag_history(tags_df), *snapshots
    )
    assert current_tags == {
        1: ("10", 1),
        2: ("11", 0),
        3: (None, 0),
        4: (None, 0),
        5: (None, 1),
    }
    asof_tags = collect_features(
        spark, tags.build_point_in_time_tag_history(tags_df), *snapshots
    )
    assert [asof_tags[user_id][0] for user_id in snapshots] == [
        "10",
        "11",
        "10",
        None,
        "10",
    ]


def test_profile_uses_single_row_and_prefers_non_nulls_on_ties(spark):
    rows = [
        (1, None, "女", 20, "a", "a", "c1", date_in_2018(7, 1)),
        (1, date_in_2018(1, 1), "男", 25, None, None, None, date_in_2018(7, 1)),
        (1, date_in_2018(1, 1), "女", 60, "a", "a", "c1", date_in_2018(8, 1)),
    ]
    user_info = table(spark, "user_info", rows)
    earliest_profiles = collect_features(
        spark, borrowers.build_earliest_profile_history(user_info), 1
    )
    assert earliest_profiles == {
        1: (date_in_2018(1, 1), "男", 25, None, None, None, date_in_2018(7, 1), 1, 1)
    }
    asof_profiles = collect_features(
        spark, borrowers.build_point_in_time_profile_history(user_info), 1
    )
    assert asof_profiles == {1: (None,) * 7 + (1, None)}


def test_cohort_rate(spark):
    terms_and_rates = [
        (6, 6.0),
        (6, 7.0),
        (6, 8.0),
        (6, 10.0),
        (6, None),
        (None, 9.0),
        (3, 0.0),
    ]
    rows = [
        (i, i, date_in_2018(6, i + 1), term, rate, 1.0)
        for i, (term, rate) in enumerate(terms_and_rates)
    ]
    loans = with_cohort_rate(table(spark, "listing_info", rows))
    actual = collect_by_key(loans, "listing_id", "cohort_rate", "rate_delta")
    assert actual[0] == (7.5, approx(0.2))
    assert [actual[i] for i in (4, 5, 6)] == [(7.5, None), (None, None), (0, None)]


def test_point_in_time_features_do_not_leak_future_data(spark, awkward_dir):
    cutoff = "DATE '2018-04-01'"
    inputs = FeatureInputs.read(spark, awkward_dir)
    past_inputs = inputs._replace(
        user_repay_logs=inputs.user_repay_logs.filter(
            f"least(due_date, repay_date) < {cutoff}"
        ),
        user_behavior_logs=inputs.user_behavior_logs.filter(
            f"behavior_time < {cutoff}"
        ),
        user_info=inputs.user_info.filter(f"insertdate < {cutoff}"),
        user_taglist=inputs.user_taglist.filter(f"insertdate < {cutoff}"),
    )
    with_future, without_future = (
        build_features(tables, point_in_time=True)
        .filter(f"auditing_date <= {cutoff}")
        .toArrow()
        for tables in (inputs, past_inputs)
    )
    assert without_future.num_rows > 50
    assert_same_rows(with_future, without_future)


def test_debt_burden_shuffles_fewer_rows_than_installment_count(spark, as_if_huge):
    schema = (
        "listing_id long, user_id long, auditing_date date, term int, principal double"
    )
    prior_listings = create_small_dataframe(
        spark, [(9, 1, date_in_2018(1, 15), 120, 1200.0)], schema
    )
    schema = "listing_id long, order_id int, repay_date date"
    payments = [
        (9, 1, date_in_2018(5, 31)),
        (9, 1, NEVER_PAID),
        (9, 2, date_in_2018(6, 1)),
        (9, None, date_in_2018(2, 1)),
        (9, 3, None),
    ]
    loans = with_day_term(make_loans(spark, 1))
    debt_burden = with_debt_burden(
        loans, prior_listings, create_small_dataframe(spark, payments, schema)
    ).select(*DEBT_BURDEN_COLUMNS)
    assert debt_burden.collect() == [(1, 1190.0, 3, 1, 10.0)]
    assert count_shuffled_rows(debt_burden) < 30
