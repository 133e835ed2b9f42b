"""Tests for candidate pruning and disk usage when searching a seed's occurrences (holders)."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from loanflow.llm import holder_search, passages, seed_extension
from loanflow.llm.seed_extension import PassageRule
from tests.llm.corpus import make_documents, words

RULE = PassageRule(50, 0.8)


def find_candidate_pairs(
    rule: PassageRule, sources: np.ndarray, probes: np.ndarray
) -> set[tuple[int, int]]:
    """Return the (probe, source) index pairs in one block that are selected for alignment."""
    contexts = [bytes(row) for row in np.vstack([sources, probes]).tolist()]
    ids = np.arange(len(contexts))
    columns = dict.fromkeys(("key", "block", "start"), 0 * ids)
    columns |= {"probes": ids >= len(sources), "doc_id": ids, "context": contexts}
    batches = holder_search._generate_candidate_pairs(
        rule, 1, iter([pa.record_batch(columns)])
    )
    return {
        (probe_id - len(sources), source_id)
        for batch in batches
        for probe_id, _, source_id, _ in batch.places
    }


def generate_variants(rule: PassageRule, count: int) -> np.ndarray:
    """Generate edited copies of a context with many repeated words. Some copies are truncated."""
    rng = np.random.default_rng(3)
    sides = np.zeros((2, count, rule.margin), np.uint8)
    for side in sides:
        original = rng.integers(1, 256, 90).repeat(rng.choice([1, 1, 1, 2, 9], 90))
        for row in side:
            variant = original.repeat(
                rng.choice(3, len(original), p=[0.03, 0.94, 0.03])
            )
            variant = np.where(
                rng.random(len(variant)) < 0.08,
                rng.integers(1, 256, len(variant)),
                variant,
            )
            end = min(rng.integers(3 * rule.margin), rule.margin)
            row[:end] = variant[:end]
    return np.hstack(
        [sides[0, :, ::-1], np.ones((count, rule.seed_words), np.uint8), sides[1]]
    )


def test_single_word_runs_are_aligned_only_if_both_are_long_enough():
    def make_run(length: int, pad_token: int) -> np.ndarray:
        return np.repeat(
            [pad_token, 7, pad_token], [62 - length // 2, length, 62 - length // 2]
        )

    probes = [make_run(length, pad_token=2) for length in (6, 20, 36, 50)]
    assert find_candidate_pairs(RULE, [make_run(80, pad_token=1)], probes) == {(3, 0)}


@pytest.mark.parametrize("rule", [RULE, PassageRule(23, 0.9), PassageRule(34, 0.7)])
def test_candidate_pruning_has_no_false_negatives(rule):
    sources, probes = np.split(generate_variants(rule, 120), 2)
    pairs = np.argwhere(np.ones((60, 60)))
    matching_pairs = pairs[rule.holds(probes[pairs[:, 0]], sources[pairs[:, 1]])]
    assert 100 < len(matching_pairs) < len(pairs)
    assert set(map(tuple, matching_pairs)) <= find_candidate_pairs(
        rule, sources, probes
    )


def test_skipping_common_prefix_preserves_extension_lengths():
    right_contexts = generate_variants(RULE, 60)[:, -RULE.margin :]
    probes = right_contexts.repeat(60, axis=0)
    sources = np.tile(right_contexts, (60, 1))
    expected = seed_extension._compute_extension_lengths_banded(probes, sources, 12)
    assert (
        seed_extension._compute_extension_lengths(probes, sources, 12) == expected
    ).all()


def test_seed_shard_files_are_deleted_before_next_shard(spark, monkeypatch):
    rng = random.Random(9)
    texts = []
    shard_files = []
    shard_sizes = []
    for _ in range(12):
        original = words(rng, 60)
        texts += [
            original,
            [word + "x" * (n % 7 == 6) for n, word in enumerate(original)],
        ]

    def spy_likely_sources(codes, seeds_df, *args):
        assert not any(file.exists() for file in shard_files)
        shard_files.extend(Path(urlparse(file).path) for file in seeds_df.inputFiles())
        shard_sizes.append(seeds_df.count())
        return holder_search.likely_sources(codes, seeds_df, *args)

    monkeypatch.setattr(passages, "likely_sources", spy_likely_sources)
    monkeypatch.setattr(passages, "SHARE_WORDS", 1)
    monkeypatch.setattr(passages, "MAX_SHARES", 3)
    passages_df = passages.find_repeated_passages(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert sorted(passages_df.collect()) == [
        (n + 1, 0, 60, n, 0, 60, 8) for n in range(0, 24, 2)
    ]
    assert (
        shard_files
        and len(shard_sizes) == 3
        and max(shard_sizes) < sum(shard_sizes) / 2
    )
