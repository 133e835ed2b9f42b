"""Check that binned and raw features give the same leaf assignments and node histograms."""

import numpy as np
import pyarrow as pa
import pytest

from loanflow.ml import growing
from loanflow.ml.bins import Bins
from loanflow.ml.growing import Growth
from loanflow.ml.trees import Tree, to_lists

LOANS = 3000
WIDTH = 30
CUTS = [-1.5, -0.5, 0.0, 1.5]
BINS = Bins(np.arange(WIDTH).repeat(len(CUTS)), np.tile(CUTS, WIDTH))


def random_tree(depth: int, seed: int) -> Tree:
    rng = np.random.default_rng(seed)
    nodes = range(2**depth - 1)
    columns = [
        None if n > 2 and rng.random() < 0.1 else int(rng.integers(WIDTH))
        for n in nodes
    ]
    return Tree(
        columns, [None if c is None else float(rng.choice(CUTS)) for c in columns]
    )


def assert_exact_histograms(
    trees: list[Tree], settings: Growth, last_weight: float = 1
) -> None:
    rng = np.random.default_rng(8)
    values = rng.integers(-2, 3, (LOANS, WIDTH)) * (
        rng.random((LOANS, 1)) < 0.9
    ).astype(float)
    labels = rng.integers(3, size=LOANS)
    weights = rng.integers(1, 9, LOANS) / 4
    values[-1], weights[-2] = 0, last_weight
    row_seeds, salts = (
        rng.integers(2**64, size=n, dtype=np.uint64) | 1 for n in (LOANS, len(trees))
    )
    bin_codes = BINS.encode(
        to_lists(np.tile(np.arange(WIDTH), (LOANS, 1))), to_lists(values)
    )
    loans = pa.record_batch(
        {"bins": bin_codes, "label": labels, "draw": row_seeds, "weight": weights}
    )
    num_splits = len(trees[0].columns)
    nodes = [
        (tree_index, num_splits + leaf)
        for tree_index in range(len(trees))
        for leaf in range(num_splits + 1)
    ]
    batches = [loans[:1500], loans[1500:-1], loans[-1:]]
    histograms = growing._node_sums(BINS, 3, settings, trees, salts, nodes, batches)
    in_bin = np.equal.outer(values, [-2, -1, 1, 2]).reshape(LOANS, -1)
    bin_indicators = np.column_stack([in_bin, np.ones(LOANS, int)])
    row_stats = np.vstack(
        [np.equal.outer(range(3), labels) * weights * 2**16, np.ones(LOANS)]
    )
    leaves = [tree.leaves(values) for tree in trees]
    for (tree_index, node), histogram in zip(nodes, histograms, strict=True):
        in_node = leaves[tree_index] == node - num_splits
        sample_counts = settings.times_drawn(
            row_seeds[in_node] * salts[tree_index] / 2.0**64
        )
        assert (
            histogram
            == row_stats[:, in_node].astype(int)
            * sample_counts
            @ bin_indicators[in_node]
        ).all()


@pytest.mark.parametrize("depth", [1, 3, 7, 9])
@pytest.mark.parametrize("bootstrap", [False, True])
def test_histograms_are_exact_at_any_depth(depth, bootstrap):
    trees = [random_tree(depth, seed) for seed in (1, 2, 1, 3)]
    assert_exact_histograms(trees, Growth(depth + 1, 1, 0.8, 1, bootstrap=bootstrap))


def test_trees_with_identical_splits_share_row_visits(monkeypatch):
    original_add = growing._add_loans
    visit_counts = []
    monkeypatch.setattr(
        growing,
        "_add_loans",
        lambda *args: original_add(*args) or visit_counts.append(args[-1]),
    )
    assert_exact_histograms([random_tree(2, 1)] * 5, Growth(3, 1, 0.8, 1))
    assert np.concatenate(visit_counts).sum() == pytest.approx(2 * LOANS, rel=0.05)


def test_large_weight_in_later_block_does_not_overflow(monkeypatch):
    monkeypatch.setattr(growing, "_SUMMED_BYTES", 1)
    assert_exact_histograms(
        [random_tree(2, 1)] * 2, Growth(3, 1, 0.8, 1), last_weight=2.0**40
    )


def test_row_count_exceeding_counter_bit_width_does_not_overflow(monkeypatch):
    monkeypatch.setattr(growing, "_COUNT_BITS", 4)
    assert_exact_histograms([random_tree(1, 1)], Growth(2, 1, 1, 1, bootstrap=True))
