"""Histogram-based tree training on binned loans. Each pass grows one level of all trees.

MLlib stores and scans every feature of every row, including zeros. Here, each task accumulates
class weights only for the bins present in its loans, and Spark merges the partial histograms by
node. Only the smaller of two siblings is aggregated; the other is derived by subtracting it from
the parent. The data collected to the driver scales with the number of bins and nodes, not loans.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.arrays import array_literal
from loanflow.ml.bins import Bins, bin_vector, from_binary, to_binary
from loanflow.ml.blocks import (
    Batches,
    transform_blocks,
    pack_blocks,
    iter_loan_batches,
    coalesce_batches,
)
from loanflow.ml.routing import Routing
from loanflow.ml.trees import Tree, to_lists
from loanflow.sources.storage import checkpoint_dataframe

# Pickle this module's code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds on rows per task. Each task emits a full set of histograms, so tiny tasks are inefficient.
MIN_TASK_ROWS = 100_000
MAX_TASK_ROWS = 500_000
# Trees are batched into shared passes as long as one level's histograms fit within this size.
PASS_BYTES = 48 << 20
# Merging histograms is faster than launching a task, so use one reducer per this many cores.
_CORES_PER_REDUCER = 4
# Number of loans whose bins fit in the CPU cache.
_LOANS_PER_CHUNK = 512
# Blocks are coalesced up to this size so that many consecutive loans update the same cells.
_SUMMED_BYTES = 8 << 20
# While both fit, a cell packs its row count into this many low bits and its weight into the rest.
_COUNT_BITS = 22
# Weights are quantized to multiples of this, so sums are exact regardless of row order.
_WEIGHT_UNIT = 2.0**-16
# Gain per unit of weight below this threshold is treated as rounding error.
_MIN_GAIN = 1e-10
# Maximum times a row is sampled for one tree; the probability of exceeding it is below 1e-18.
_MAX_DRAWS = 20


def entropy(weights: np.ndarray) -> np.ndarray:
    """Return entropy times total weight for each column of integer class weights."""
    totals = weights.sum(axis=0)
    weights = np.maximum(weights, 1, dtype=float)
    weights *= np.log(weights)
    return totals * np.log(totals.clip(1)) - weights.sum(axis=0)


def gini(weights: np.ndarray) -> np.ndarray:
    """Return Gini impurity times total weight for each column of integer class weights."""
    totals = weights.sum(axis=0)
    return totals - np.square(weights, dtype=float).sum(axis=0) / totals.clip(1)


class Growth(NamedTuple):
    """Tree size limits and sampling fractions for rows (per tree) and features (per split).

    With ``bootstrap``, rows are sampled with replacement.
    """

    max_depth: int
    min_leaf_rows: int
    row_sample: float
    column_sample: float
    impurity: Callable[[np.ndarray], np.ndarray] = entropy
    bootstrap: bool = False

    def times_drawn(self, uniform: np.ndarray) -> np.ndarray:
        """Return each row's sample count for a tree, given a uniform value in [0, 1] per row."""
        rate = self.row_sample
        if not self.bootstrap:
            return (uniform <= rate).astype(np.int64)
        poisson_pmf = [
            math.exp(-rate) * rate**k / math.factorial(k) for k in range(_MAX_DRAWS)
        ]
        return np.cumsum(poisson_pmf).searchsorted(uniform)


def grow_trees(
    df: DataFrame, bins: Bins, classes: int, growth: Growth, num_trees: int, seed: int
) -> list[Tree]:
    """Grow ``num_trees`` trees, choosing each split to minimise the weighted impurity of ``label``.

    ``df`` is the output of ``bin_loans``, with a mean ``weight`` of about 1. Each leaf's factors are
    its weighted class proportions.
    """
    blocks = (
        pack_blocks(df.select("bins", "label", "draw", "weight"))
        .drop("fitted")
        .persist()
    )
    try:
        return grow_trees_on_blocks(blocks, bins, classes, growth, num_trees, seed)
    finally:
        blocks.unpersist()


def grow_trees_on_blocks(
    blocks: DataFrame,
    bins: Bins,
    classes: int,
    growth: Growth,
    num_trees: int,
    seed: int,
) -> list[Tree]:
    """Like ``grow_trees``, but for cached blocks of ``bins``, ``label``, ``draw`` and ``weight``."""
    seeds = np.random.SeedSequence(seed % 2**64).spawn(num_trees)
    level_bytes = (
        8 * (classes + 1) * (bins.size + 1) * 2 ** max(growth.max_depth - 2, 0)
    )
    batch_size = max(PASS_BYTES // level_bytes, 1)
    seed_batches = (
        seeds[start : start + batch_size] for start in range(0, num_trees, batch_size)
    )
    return [
        tree
        for batch in seed_batches
        for tree in _grow_tree_batch(blocks, bins, classes, growth, batch)
    ]


def _grow_tree_batch(
    blocks: DataFrame,
    bins: Bins,
    classes: int,
    growth: Growth,
    seeds: list[np.random.SeedSequence],
) -> list[Tree]:
    rngs = list(map(np.random.default_rng, seeds))
    salts = [rng.integers(2**64, dtype=np.uint64) | 1 for rng in rngs]
    num_splits = 2**growth.max_depth - 1
    trees = [Tree([None] * num_splits, [None] * num_splits) for _ in seeds]
    leaf_weights = np.zeros((len(trees), num_splits + 1, classes))
    columns, column_indices = np.unique(bins.columns, return_inverse=True)
    columns_per_split = math.ceil(growth.column_sample * len(columns))
    # Nodes to aggregate in the next pass: (tree index, node index) -> parent histogram.
    pending = {(tree, 0): None for tree in range(len(trees))}
    for depth in range(growth.max_depth):
        if not pending:
            break
        level_start, leaves_per_node = 2**depth - 1, 2 ** (growth.max_depth - depth)
        partial_trees = [
            Tree(tree.columns[:level_start], tree.thresholds[:level_start])
            for tree in trees
        ]
        compute_histograms = partial(
            _node_sums, bins, classes, growth, partial_trees, salts, list(pending)
        )
        level, pending = pending, {}
        for (tree, smaller), flat_histogram in zip(
            list(level), _summed(blocks, compute_histograms, np.int64)
        ):
            siblings = {smaller: flat_histogram.reshape(classes + 1, -1)}
            parent = level.pop((tree, smaller))
            if parent is not None:
                siblings[smaller + 1 if smaller % 2 else smaller - 1] = (
                    parent - siblings[smaller]
                )
            for node, histogram in siblings.items():
                # Until a node is split, all of its rows are routed to its leftmost leaf.
                leaf = (node - level_start) * leaves_per_node
                leaf_weights[tree, leaf] = histogram[:-1, -1]
                eligible = (
                    rngs[tree].permutation(len(columns))[column_indices]
                    < columns_per_split
                )
                if best_split := _find_best_split(bins, histogram, eligible, growth):
                    split, left, right = best_split
                    trees[tree].columns[node] = int(bins.columns[split])
                    trees[tree].thresholds[node] = float(bins.thresholds[split])
                    leaf_weights[tree, [leaf, leaf + leaves_per_node // 2]] = (
                        left[:-1],
                        right[:-1],
                    )
                    if leaves_per_node > 2:
                        pending[tree, 2 * node + 1 + int(right[-1] < left[-1])] = (
                            histogram
                        )
    shares = leaf_weights / leaf_weights.sum(axis=2, keepdims=True).clip(1)
    return [
        tree._replace(factors=leaf_factors.tolist())
        for tree, leaf_factors in zip(trees, shares)
    ]


def bin_loans(loans: DataFrame, bins: Bins) -> DataFrame:
    """Replace ``features`` with ``bins``, and ``listing_id`` with the row sampling hash ``draw``.

    Rows are repartitioned evenly across cores, using more partitions if they would be too large.
    The result is checkpointed to keep the input's query plan out of the many subsequent passes.
    """
    row_count = loans.count()
    cores = loans.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(row_count / (cores * MAX_TASK_ROWS))
    num_partitions = min(tasks_per_core * cores, math.ceil(row_count / MIN_TASK_ROWS))
    key = (
        "listing_id"
        if "listing_id" in loans.columns
        else F.monotonically_increasing_id()
    )
    binned_df = loans.withColumns(
        {"bins": bin_vector("features", bins), "draw": F.xxhash64(key)}
    )
    return checkpoint_dataframe(
        binned_df.drop("features", "listing_id").repartition(num_partitions, "draw")
    )


def compute_leaf_totals(
    blocks: DataFrame, bins: Bins, trees: Sequence[Tree], classes: int
) -> np.ndarray:
    """Sum the observed ``weight`` and the weight expected under ``probs`` by tree, leaf and class."""
    routing = Routing(bins, trees)
    shape = (2, len(trees), len(trees[0].columns) + 1, classes)

    def compute_partition_totals(batches: Batches) -> np.ndarray:
        observed, expected = sums = np.zeros((*shape[:2], shape[2] * classes))
        cell_indices = np.arange(sums.shape[2]).reshape(shape[2:])
        for batch in batches:
            labels = batch["label"].to_numpy()
            weights = batch["weight"].to_numpy()
            probs = from_binary(batch["probs"], np.float64)[0].reshape(
                len(batch), classes
            )
            leaves_by_tree = routing.leaves(batch["bins"])
            for tree_totals, leaves in zip(observed, leaves_by_tree):
                np.add.at(tree_totals, leaves * classes + labels, weights)
            for chunk in _chunk_slices(len(batch)):
                weighted_probs = (probs[chunk] * weights[chunk, None]).ravel()
                for tree_totals, leaves in zip(expected, leaves_by_tree):
                    np.add.at(
                        tree_totals,
                        cell_indices.take(leaves[chunk], axis=0).ravel(),
                        weighted_probs,
                    )
        return sums

    input_blocks = blocks.select("bins", "label", "weight", "probs")
    return np.reshape(
        list(_summed(input_blocks, compute_partition_totals, np.float64)), shape
    )


def with_initial_probabilities(df: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Initialise ``probs`` and ``true_probs`` from the class priors."""
    true_probs = F.array(F.get(array_literal(shares, "double"), "label"))
    return df.withColumns(
        {"probs": F.lit(np.array(shares).tobytes()), "true_probs": true_probs}
    )


def update_probabilities(
    blocks: DataFrame, bins: Bins, trees: Sequence[Tree]
) -> DataFrame:
    """Multiply the binary-encoded ``probs`` by each tree's leaf factors and normalise.

    ``true_probs`` is set to the probability of the loan's ``label`` after each tree.
    """
    routing = Routing(bins, trees)
    factors = np.array([tree.factors for tree in trees])

    def update_batch(loans: pa.RecordBatch) -> dict[str, pa.Array]:
        probs = (
            from_binary(loans["probs"], np.float64)[0].reshape(len(loans), -1).copy()
        )
        end_offsets = np.arange(1, len(loans) + 1) * probs.shape[1]
        label_offsets = end_offsets - probs.shape[1] + loans["label"].to_numpy()
        leaves_by_tree = routing.leaves(loans["bins"])
        true_probs = np.empty((len(loans), len(factors)))
        for chunk in _chunk_slices(len(loans)):
            for tree_index, (leaf_factors, leaves) in enumerate(
                zip(factors, leaves_by_tree)
            ):
                probs[chunk] *= leaf_factors.take(leaves[chunk], axis=0)
                probs[chunk] /= probs[chunk].sum(axis=1, keepdims=True)
                true_probs[chunk, tree_index] = probs.take(label_offsets[chunk])
        return {
            "probs": to_binary(probs, end_offsets),
            "true_probs": to_lists(true_probs),
        }

    return transform_blocks(blocks, update_batch)


def _chunk_slices(loans: int) -> Iterator[slice]:
    return (
        slice(start, start + _LOANS_PER_CHUNK)
        for start in range(0, loans, _LOANS_PER_CHUNK)
    )


def _summed(
    blocks: DataFrame, work: Callable[[Batches], np.ndarray], number_type: type
) -> Iterator[np.ndarray]:
    """Apply ``work`` to each partition's loans and sum the resulting arrays across partitions.

    Each array is shuffled separately. Most cells are zero, so arrays stay compressed until used.
    """

    def serialize(index: int, array: np.ndarray) -> pa.RecordBatch:
        compressed = pa.compress(array.ravel(), "lz4", asbytes=True)
        return pa.record_batch(
            {"number": [index], "size": [array.nbytes], "sums": [compressed]}
        )

    def deserialize(row: dict) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(row["sums"], row["size"], "lz4"), number_type
        )

    def compute_partial_sums(batches: Batches) -> Batches:
        for index, array in enumerate(work(iter_loan_batches(batches))):
            yield serialize(index, array)

    def merge_partial_sums(batches: Batches) -> Batches:
        sums = defaultdict(int)
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["number"]] += deserialize(row)
        for index, array in sums.items():
            yield serialize(index, array)

    schema = "number long, size long, sums binary"
    num_reducers = math.ceil(
        blocks.sparkSession.sparkContext.defaultParallelism / _CORES_PER_REDUCER
    )
    partial_sums_df = blocks.mapInArrow(compute_partial_sums, schema).repartition(
        num_reducers, "number"
    )
    totals_df = partial_sums_df.mapInArrow(merge_partial_sums, schema)
    return map(deserialize, totals_df.toArrow().sort_by("number").to_pylist())


def _node_sums(
    bins: Bins,
    classes: int,
    growth: Growth,
    trees: Sequence[Tree],
    salts: Sequence[np.uint64],
    nodes: Sequence[tuple[int, int]],
    batches: Batches,
) -> np.ndarray:
    """Sum weights by class and bin for each of ``nodes``, which are current leaves of ``trees``.

    An extra class holds the row counts, and an extra bin holds the node totals.
    """
    # Trees often share their top splits. Nodes with the same path and a high sampling rate share one
    # unsampled histogram, from which each subtracts the histogram of its out-of-bag loans.
    slots_by_path = defaultdict(list)
    saving_per_node = 0 if growth.bootstrap else 2 * growth.row_sample - 1
    for slot, (tree, node) in enumerate(nodes):
        slots_by_path[trees[tree].conditions(node)].append(slot)
    groups = [
        group for group in slots_by_path.values() if len(group) * saving_per_node > 1
    ]
    sums = np.zeros((len(nodes) + len(groups), classes + 1, bins.size + 1), np.int64)
    routing = Routing(bins, trees)
    num_splits = len(trees[0].columns)
    slots, shared_slots = np.full((2, len(trees), num_splits + 1), -1)
    for slot, (tree, node) in enumerate(
        [*nodes, *(nodes[group[0]] for group in groups)]
    ):
        (slots if slot < len(nodes) else shared_slots)[tree, node - num_splits] = slot
    use_complement = np.isin(slots, [slot for group in groups for slot in group])
    packed = True
    capacity = np.exp2([_COUNT_BITS, 62 - _COUNT_BITS])
    for batch in coalesce_batches(batches, _SUMMED_BYTES):
        row_hashes = batch["draw"].to_numpy().view(np.uint64)
        sample_counts = [
            growth.times_drawn(row_hashes * salt / 2.0**64) for salt in salts
        ]
        batch_totals = np.array(
            [
                len(batch),
                np.abs(_quantize_weights(batch["weight"].to_numpy())).sum(dtype=float),
            ]
        )
        capacity -= batch_totals * max(
            counts.max(initial=1) for counts in sample_counts
        )
        if packed and capacity.min() <= 0:
            _unpack_counts(sums)
            packed = False
        for tree, (leaves, counts) in enumerate(
            zip(routing.leaves(batch["bins"]), sample_counts)
        ):
            accumulate = partial(_add_loans, sums, packed, bins, batch)
            accumulate(
                slots[tree].take(leaves), counts ^ use_complement[tree].take(leaves)
            )
            if shared_slots[tree].max() >= 0:
                accumulate(shared_slots[tree].take(leaves), np.ones_like(counts))
    if packed:
        _unpack_counts(sums)
    for shared_histogram, group in zip(sums[len(nodes) :], groups):
        for slot in group:
            np.subtract(shared_histogram, sums[slot], out=sums[slot])
    return sums[: len(nodes)]


def _add_loans(
    sums: np.ndarray,
    packed: bool,
    bins: Bins,
    loans: pa.RecordBatch,
    slots: np.ndarray,
    times: np.ndarray,
) -> None:
    """Add each loan to its slot's histogram in ``sums``, scaled by ``times``. Slot -1 is skipped.

    ``packed`` histograms store the row count and weight in the same cell, halving the additions.
    """
    indices, (height, width) = (
        np.flatnonzero((slots >= 0) & (times > 0)),
        sums.shape[1:],
    )
    labels = loans["label"].to_numpy()
    weights = loans["weight"].to_numpy()
    # Sort by slot and label for CPU cache locality: consecutive loans update the same few cells.
    class_rows = slots.take(indices) * height + labels.take(indices)
    order = class_rows.astype(np.min_scalar_type(len(sums) * height)).argsort(
        kind="stable"
    )
    indices = indices.take(order)
    class_rows = class_rows.take(order)
    weights = _quantize_weights(weights.take(indices))
    times = times.take(indices)
    if packed:
        updates = [(class_rows * width, ((weights << _COUNT_BITS) + 1) * times)]
    else:
        count_rows = (slots.take(indices) + 1) * height - 1
        updates = [(class_rows * width, weights * times), (count_rows * width, times)]
    codes, sizes = from_binary(loans["bins"].take(indices), bins.code_type)
    code_offsets = np.append(0, sizes.cumsum())
    flat_sums = sums.ravel()
    for row_offsets, increments in updates:
        np.add.at(flat_sums, row_offsets + bins.size, increments)
        for chunk in _chunk_slices(len(indices)):
            cell_indices = row_offsets[chunk].repeat(sizes[chunk])
            cell_indices += codes[code_offsets[chunk.start] :][: len(cell_indices)]
            np.add.at(flat_sums, cell_indices, increments[chunk].repeat(sizes[chunk]))


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.ceil(weights / _WEIGHT_UNIT).astype(np.int64)


def _unpack_counts(sums: np.ndarray) -> None:
    """Move bit-packed row counts into the last row of each histogram, in place."""
    for histogram in sums:
        histogram[-1] = (histogram[:-1] & (2**_COUNT_BITS - 1)).sum(axis=0)
        histogram[:-1] >>= _COUNT_BITS


def _find_best_split(
    bins: Bins, sums: np.ndarray, eligible: np.ndarray, growth: Growth
) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Return the highest-gain ``eligible`` split with its left and right totals, or ``None``."""
    prefix_sums = np.zeros_like(sums)
    np.cumsum(sums[:, :-1], axis=1, out=prefix_sums[:, 1:])
    (start, end), totals, impurity = bins.beyond(), sums[:, -1:], growth.impurity
    row_counts = prefix_sums[-1, end] - prefix_sums[-1, start]
    candidates = np.flatnonzero(
        eligible
        & (np.minimum(row_counts, totals[-1] - row_counts) >= growth.min_leaf_rows)
    )
    nonzero_side = prefix_sums.take(end[candidates], axis=1) - prefix_sums.take(
        start[candidates], axis=1
    )
    zero_side = totals - nonzero_side
    gains = impurity(totals[:-1]) - (
        impurity(nonzero_side[:-1]) + impurity(zero_side[:-1])
    )
    if gains.max(initial=0) <= _MIN_GAIN * totals[:-1].sum():
        return None
    best = gains.argmax()
    left, right = (
        (nonzero_side, zero_side)
        if bins.thresholds[candidates[best]] < 0
        else (zero_side, nonzero_side)
    )
    return candidates[best], left[:, best], right[:, best]
