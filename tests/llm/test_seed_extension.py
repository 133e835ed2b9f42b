"""Tests for batched seed extension, using randomly generated word codes."""

import numpy as np
import pytest

from loanflow.llm import seed_extension
from loanflow.llm.chaining import edit_distance
from loanflow.llm.seed_extension import PassageRule


def generate_edited_copies(
    rule: PassageRule, n_rows: int, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return contexts and copies with words replaced, deleted or repeated on both sides of the seed."""
    rng = np.random.default_rng(vocab_size)
    target = rng.integers(1, vocab_size, (n_rows, rule.context_words))
    source = target.copy()
    for side in rule._sides(source):
        steps = rng.choice(3, side.shape, p=[0.03, 0.94, 0.03])
        side[:] = np.take_along_axis(
            side, (steps.cumsum(axis=1) - 1).clip(0, rule.margin - 1), 1
        )
        side[rng.random(side.shape) < rng.random((n_rows, 1)) / 3] = vocab_size
        side[
            np.arange(rule.margin) >= rng.integers(2 * rule.margin, size=(n_rows, 1))
        ] = 0
    return target, source


@pytest.mark.parametrize("rule", [PassageRule(50, 0.8), PassageRule(140, 0.85)])
def test_aligns_passages_in_one_batch_with_exact_edit_distances(rule, monkeypatch):
    original_reach = seed_extension._source_reach
    calls = []
    monkeypatch.setattr(
        seed_extension,
        "_source_reach",
        lambda *args: calls.append(1) or original_reach(*args),
    )
    target, source = generate_edited_copies(rule, 300, 20)
    passages = list(rule.passages(target, source))
    assert len(passages) > 50 and len(calls) == 2
    assert {passage[0] for passage in passages} == set(rule.holds(target, source))
    for row, *bounds, edits in passages:
        start, end, source_start, source_end = np.add(bounds, rule.margin)
        source_codes = source[row, source_start:source_end].tolist()
        assert edits == edit_distance(target[row, start:end].tolist(), source_codes)
        assert end - start >= rule.min_words and edits <= rule.allowed_edits(
            end - start
        )
    assert not list(rule.passages(target[:0], source[:0]))
