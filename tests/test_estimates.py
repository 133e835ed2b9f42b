"""Tests that sketch-based estimates match the exact results within their error bounds."""

from collections import Counter

import pytest

from loanflow.operators.sketches import find_frequent_values
from loanflow.plans import monitoring
from loanflow.plans.preparation_sql import NUMERIC_VALUES
from tests.support import collect_by_key, data_folder, run_sql


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_folder("sf0.1")


def test_cohort_medians(spark, folder):
    estimates = monitoring.approx_cohort_rates(spark, folder).toArrow()
    sql = """
        SELECT count(rate) = any_value(listings) AND avg((rate <= median_rate)::INT) >= 0.49
               AND avg((rate >= median_rate)::INT) >= 0.49 AS holds
        FROM (SELECT *, date_trunc('month', auditing_date) AS auditing_month FROM listing_info
              WHERE term IS NOT NULL AND rate IS NOT NULL)
        FULL JOIN estimates USING (auditing_month, term)
        GROUP BY auditing_month, term"""
    assert set(run_sql(sql, folder, estimates=estimates)["holds"].to_pylist()) == {True}


def test_feature_quantiles(spark, folder):
    estimates = monitoring.approx_feature_quantiles(spark, folder).toArrow()
    sql = f"""
        SELECT count(value) = value_count AND abs(max(abs(value)) - max_abs) <= 1e-9 * max_abs
               AND 100 * avg((value <= estimate + slack)::INT) >= e.percent - 0.5
               AND 100 * avg((value >= estimate - slack)::INT) >= 99.5 - e.percent AS holds
        FROM ({NUMERIC_VALUES})
        JOIN (SELECT *, 1e-9 * (1 + abs(estimate)) AS slack FROM estimates) e USING (feature)
        GROUP BY feature, e.percent, value_count, max_abs"""
    assert (
        run_sql(sql, folder, estimates=estimates)["holds"].to_pylist()
        == [True] * 41 * 5
    )


def test_frequent_tags(spark, folder):
    estimates = collect_by_key(
        monitoring.approx_frequent_tags(spark, folder), "token", "estimated_count"
    )
    sql = r"SELECT unnest(regexp_extract_all(lower(taglist), '[\pL\pN_]{2,}')) FROM user_taglist"
    counts = Counter(run_sql(sql, folder)[0].to_pylist())
    total = counts.total()
    assert {token for token, count in counts.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for token, estimate in estimates.items():
        assert counts[token] >= 0.0008 * total
        assert abs(estimate - counts[token]) <= 0.0002 * total


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr("IF(id % 10 = 0, -(id % 30), id) AS value")
    frequent_values = find_frequent_values(df, "value", share=0.03, tolerance=0.01)
    assert collect_by_key(frequent_values, "value", "estimated_count") == pytest.approx(
        {0: 6667, -10: 6667, -20: 6666}, abs=2000
    )


def test_active_borrowers(spark, folder):
    estimates = monitoring.approx_active_borrowers(spark, folder).toArrow()
    sql = """
        WITH visits AS (
            SELECT user_id, behavior_time::DATE AS visited, count(*) AS n
            FROM user_behavior_logs WHERE behavior_time IS NOT NULL GROUP BY ALL
        ), exact AS (
            SELECT event_date, sum(n) FILTER (visited = event_date) AS n,
                   count(*) FILTER (visited = event_date) AS today,
                   count(DISTINCT user_id) AS lately
            FROM (SELECT DISTINCT visited AS event_date FROM visits)
            JOIN visits ON visited BETWEEN event_date - 59 AND event_date
            GROUP BY event_date
        )
        SELECT n = events AND abs(active_users - today) <= greatest(0.05 * today, 2)
               AND abs(active_users_60d - lately) <= greatest(0.05 * lately, 2) AS holds
        FROM exact FULL JOIN estimates USING (event_date)"""
    assert set(run_sql(sql, folder, estimates=estimates)["holds"].to_pylist()) == {True}
