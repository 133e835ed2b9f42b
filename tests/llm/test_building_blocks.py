import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanflow.llm import frames
from loanflow.llm import repeated_keys as keys_module
from loanflow.llm.components import connected_components
from loanflow.llm.frames import sample_per_group, deduplicate_by_id
from loanflow.llm.words import NON_SPACE, Words
from loanflow.session import create_small_dataframe
from tests.llm.corpus import make_documents
from tests.plan_metrics import count_shuffled_rows
from tests.support import collect_by_key

TEXTS = st.lists(st.none() | st.text("abB\x00é \n\x0b", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_shingles_are_equal(texts):
    encoded = [text and text.encode() for text in texts]
    pairs = set()
    for text, hashes in zip(
        encoded, Words(encoded, NON_SPACE).shingles(3), strict=True
    ):
        tokens = re.findall(rb"\S+", (text or b"").lower())
        shingles = [
            tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
        ]
        pairs.update(zip(shingles, hashes.tolist(), strict=True))
    assert (
        len(pairs) == len(dict(pairs)) == len({hash_value for _, hash_value in pairs})
    )


@pytest.mark.parametrize("fan_out", [4096, 4])
def test_repeated_keys_are_found_within_and_across_tasks(spark, monkeypatch, fan_out):
    monkeypatch.setattr(keys_module, "FAN_OUT", fan_out)
    monkeypatch.setattr(keys_module, "SORT_ENTRIES", 50)
    rng = random.Random(1)
    key_pool = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    rows = [
        (key_pool[0] if n % 3 == 0 else rng.choice(key_pool), n) for n in range(1500)
    ]

    def generate_entries(batches):
        for batch in batches:
            yield from np.array_split(
                np.stack([column.to_numpy() for column in batch]), 9, axis=1
            )

    df = create_small_dataframe(spark, rows, "key long, n long")
    duplicates = keys_module.find_repeated_keys(
        df, generate_entries, ["n"], len(rows)
    ).collect()
    key_counts = Counter(key for key, _ in rows)
    assert set(duplicates) == {row for row in rows if key_counts[row[0]] > 1}


def test_connected_components_of_path_and_star_graphs(spark, as_if_huge):
    path = random.Random(2).sample(range(12), 12)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    roots_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    expected = dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert collect_by_key(roots_df, "node", "root") == expected


def test_samples_are_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "id < 7 AS rare")
    first, second = (
        set(sample_per_group(df.repartition(n), 20, "rare").collect()) for n in (1, 5)
    )
    assert first == second and Counter(row.rare for row in first) == {
        False: 20,
        True: 7,
    }


def test_deduplicate_by_id_keeps_max_text(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (None, "c"),
        (None, "c"),
        (3, "d"),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], *rows[4:]]
    )


def test_keys_just_above_fan_out_limit_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(keys_module, "FAN_OUT", spark.sparkContext.defaultParallelism)
    estimated_entries = 3 * keys_module.FAN_OUT * keys_module.SORT_ENTRIES
    duplicates_df = keys_module.find_repeated_keys(
        spark.range(1), lambda batches: (), [], estimated_entries
    )
    assert (
        duplicates_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_id_filter_without_broadcast_does_not_shuffle_unmatched_documents(
    spark, as_if_huge
):
    docs_df = make_documents(spark, [(n, f"text {n}") for n in range(1000)])
    unmatched_df = frames.without_ids(docs_df, spark.range(10).toDF("doc_id"))
    assert sorted(row.doc_id for row in unmatched_df.collect()) == list(range(10, 1000))
    assert count_shuffled_rows(unmatched_df) == 20


def test_saturated_id_filter_returns_exact_results(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_WORDS", 1)
    docs_df = make_documents(spark, [(n, "text") for n in [*range(100), 3, 99, None]])
    ids_df = create_small_dataframe(
        spark, [(n,) for n in [*range(30), 3, None]], "doc_id int"
    )
    matched, unmatched = (
        Counter(row.doc_id for row in filter_fn(docs_df, ids_df).collect())
        for filter_fn in (frames.with_ids, frames.without_ids)
    )
    assert (matched, unmatched) == (
        Counter([*range(30), 3]),
        Counter([*range(30, 100), 99, None]),
    )
