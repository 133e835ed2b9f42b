import math
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F
from pytest import approx

from loanflow.llm import mixing
from loanflow.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    replicate_rows,
)
from loanflow.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 400 THEN 'books' WHEN id < 1300 THEN NULL ELSE 'web' END AS source"
    return spark.range(7700).selectExpr(
        "id AS doc_id", "string(id) AS text", source_expr
    )


def test_poisson_quantile_matches_reference_cdf(spark):
    cases = list(product([1e-9, 0.2, 0.5, 0.9, 0.999999], [0.01, 1.0, 3.7, 2000.0]))
    df = create_small_dataframe(spark, [*cases, (0.9, 0.0)], "p double, mean double")
    for p, mean, actual in df.select(
        "*", poisson_quantile(F.col("p"), F.col("mean"))
    ).collect():
        pmf = (
            math.exp(k * math.log(mean or 1) - mean - math.lgamma(k + 1))
            for k in count()
        )
        assert actual == next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > p)


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    shares = collect_by_key(compute_sampling_rates(docs), "source", "target_share")
    assert shares == approx({"books": 2 / 13, None: 3 / 13, "web": 8 / 13})


def test_mix_matches_weights_and_is_shuffled(docs):
    mixed = mix_sources(docs, {"books": 3, None: 1, "absent": 9}, epochs=2).toPandas()
    assert (
        len(mixed) == approx(15_400, rel=0.03)
        and mixed.shuffle_key.is_monotonic_increasing
    )
    for sample in (mixed, mixed[:2000]):
        shares = sample.source.fillna("null").value_counts(normalize=True).to_dict()
        assert shares == approx({"books": 0.75, "null": 0.25}, abs=0.03)
    copies = (
        mixed[mixed.source == "books"].groupby("doc_id").copy_index.agg(["size", "max"])
    )
    assert (copies["max"] == copies["size"] - 1).all()
    assert copies["size"].var() == approx(copies["size"].mean(), rel=0.25)


def test_mix_supports_weighting_by_token_count(docs):
    tokens_expr = "CASE source WHEN 'books' THEN 900 + doc_id % 200 WHEN 'web' THEN doc_id % 100 END"
    docs_with_tokens = docs.withColumn("tokens", F.expr(tokens_expr))
    mixed = mix_sources(
        docs_with_tokens, {"books": 1, "web": 1, None: 5}, epochs=10, size="tokens"
    )
    expected_tokens = 5 * docs_with_tokens.agg(F.sum("tokens")).first()[0]
    totals = dict(mixed.groupBy("source").sum("tokens").collect())
    assert totals == approx(
        {"books": expected_tokens, "web": expected_tokens}, rel=0.05
    )


def test_replication_of_one_document_is_distributed_across_tasks(spark):
    schema = "identity long, rate double, n_copies long"
    df = create_small_dataframe(
        spark, [(1, 20_000.0, 20_011), (2, 1.5, 3), (3, 40.0, 0)], schema
    )
    copies = (
        replicate_rows(df, 20_000.0)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    copy_indices = copies.groupby("identity").copy_index.apply(sorted).to_dict()
    assert copy_indices == {1: list(range(20_011)), 2: [0, 1, 2]}
    assert copies.task.value_counts(normalize=True).max() < 0.2


def test_mix_is_independent_of_fan_out(docs, monkeypatch):
    weights = {"books": 9, "web": 1}
    expected = mix_sources(docs, weights).collect()
    monkeypatch.setattr(mixing, "FAN_OUT", 3)
    assert mix_sources(docs, weights).collect() == expected


def test_mix_depends_on_seed_but_not_partitioning(docs, as_if_huge):
    baseline = mix_sources(docs).collect()
    assert baseline == mix_sources(docs.repartition(5)).collect()
    assert baseline != mix_sources(docs, seed=1).collect()


def test_mix_handles_edge_case_rows_and_empty_input(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    mixed = mix_sources(docs.withColumn("n_copies", F.lit("stale")), epochs=12)
    assert mixed.columns == [*docs.columns, "copy_index", "n_copies", "shuffle_key"]
    assert set(mixed.select("doc_id", "text").distinct().collect()) == set(
        EDGE_CASE_ROWS
    )
    assert mix_sources(docs.limit(0)).isEmpty() and mix_sources(docs, {}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"extra": -1})
