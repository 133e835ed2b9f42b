"""Decision trees with per-class leaf factors, evaluated on Arrow batches.

In SQL, the trees would require either much slower interpreted evaluation or code generation for an
expression that grows with every boosting round.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.ml.spooling import held_back_arrays
from loanflow.ml.vectors import sparse_parts, slice_features

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Tree(NamedTuple):
    """An array-backed perfect binary tree where node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A row goes right if its value in the node's column exceeds the threshold. Nodes without a split
    have None for both and route all rows left. ``factors`` holds each leaf's per-class factors.
    """

    columns: Sequence[int | None]
    thresholds: Sequence[float | None]
    factors: Sequence[Sequence[float]] = ()

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``values``."""
        columns = np.array([column or 0 for column in self.columns])
        thresholds = np.array([np.inf if t is None else t for t in self.thresholds])
        offsets = np.arange(len(values)) * values.shape[1]
        nodes = np.zeros(len(values), dtype=int)
        for _ in range(len(columns).bit_length()):
            goes_right = values.take(offsets + columns.take(nodes)) > thresholds.take(
                nodes
            )
            nodes = 2 * nodes + 1 + goes_right
        return nodes - len(columns)

    def conditions(self, node: int) -> frozenset[tuple]:
        """Return (column, threshold, direction) for each split from the root to ``node``."""
        if not node:
            return frozenset()
        parent, direction = divmod(node - 1, 2)
        return self.conditions(parent) | {
            (self.columns[parent], self.thresholds[parent], direction)
        }

    def reachable_leaves(self, node: int = 0) -> Iterator[int]:
        """Yield reachable leaf indices from left to right, matching MLlib's leaf order."""
        if node >= len(self.columns):
            yield node - len(self.columns)
            return
        yield from self.reachable_leaves(2 * node + 1)
        if self.columns[node] is not None:
            yield from self.reachable_leaves(2 * node + 2)


class Ensemble(NamedTuple):
    """Trees whose leaf factors multiply the class priors ``shares``, or are averaged if unset."""

    trees: Sequence[Tree]
    shares: Sequence[float] | None = None

    def probabilities(self, indices: pa.ListArray, values: pa.ListArray) -> np.ndarray:
        """Predict class probabilities for each sparse vector."""
        used_columns, trees = remap_to_used_columns(self.trees)
        matrix = _to_dense_matrix(indices, values, used_columns)
        factors = (np.take(tree.factors, tree.leaves(matrix), axis=0) for tree in trees)
        if self.shares is None:
            return sum(factors) / len(trees)
        probs = np.tile(np.array(self.shares, float), (len(matrix), 1))
        for tree_factors in factors:
            probs *= tree_factors
            probs /= probs.sum(axis=1, keepdims=True)
        return probs


def read_trees(forest: RandomForestClassificationModel, depth: int) -> list[Tree]:
    """Copy a forest's splits through MLlib's ``Node`` interface, which PySpark does not wrap."""

    def copy_splits(java_node, tree: Tree, node: int) -> Tree:
        if java_node.getClass().getSimpleName() == "InternalNode":
            split = java_node.split()
            tree.columns[node], tree.thresholds[node] = (
                split.featureIndex(),
                split.threshold(),
            )
            copy_splits(java_node.leftChild(), tree, 2 * node + 1)
            copy_splits(java_node.rightChild(), tree, 2 * node + 2)
        return tree

    num_splits = 2**depth - 1
    roots = (tree._java_obj.rootNode() for tree in forest.trees)
    return [
        copy_splits(root, Tree([None] * num_splits, [None] * num_splits), 0)
        for root in roots
    ]


def apply_trees(
    rows: DataFrame, trees: Sequence[Tree], trace: bool = False
) -> DataFrame:
    """Multiply ``probs`` by each tree's leaf factors and normalize.

    If ``trace`` is set, also add ``true_probs``, the probability of ``label`` after each tree.
    """
    sliced_df, trees = _with_split_features(rows, trees)

    def update_batch(values: pa.Array, probs: pa.Array, labels: pa.Array) -> pa.Array:
        values = _to_matrix(values)
        probs = _to_matrix(probs)
        true_probs = []
        for tree in trees:
            probs = probs * np.array(tree.factors)[tree.leaves(values)]
            probs /= probs.sum(axis=1, keepdims=True)
            if trace:
                true_probs.append(probs[np.arange(len(probs)), labels.to_numpy()])
        results = probs, np.reshape(true_probs, (len(true_probs), len(probs))).T
        return pa.StructArray.from_arrays(
            list(map(to_lists, results)), ["probs", "true_probs"]
        )

    @F.arrow_udf("probs array<double>, true_probs array<double>")
    def update_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return held_back_arrays(starmap(update_batch, batches))

    result = update_udf("_values", "probs", F.col("label") if trace else F.lit(0))
    output_cols = ["probs", "true_probs"] if trace else ["probs"]
    return sliced_df.withColumn("_result", result).selectExpr(
        *(f"`{name}`" for name in rows.columns if name not in output_cols),
        *(f"_result.{name}" for name in output_cols),
    )


def leaf_totals(
    rows: DataFrame,
    forest: RandomForestClassificationModel,
    trees: Sequence[Tree],
    classes: int,
) -> np.ndarray:
    """Sum the observed ``weight`` and the expected ``weight * probs`` by tree, leaf and class.

    ``trees`` must come from ``forest``, which assigns rows to leaves entirely within the JVM.
    """
    unused_outputs = (
        forest.predictionCol,
        forest.probabilityCol,
        forest.rawPredictionCol,
    )
    leaves_df = forest.transform(
        rows, dict.fromkeys(unused_outputs, "") | {forest.leafCol: "leaves"}
    )
    expected_sql = ", ".join(f"sum(weight * probs[{k}])" for k in range(classes))
    leaf_stats = (
        leaves_df.select(
            "*", F.posexplode(vector_to_array("leaves")).alias("tree", "leaf")
        )
        .groupBy("tree", F.col("leaf").cast("int"), "label")
        .agg(F.sum("weight"), F.expr(f"array({expected_sql})"))
        .toArrow()
    )
    leaf_indices = [list(tree.reachable_leaves()) for tree in trees]
    observed, expected = totals = np.zeros(
        (2, len(trees), len(trees[0].columns) + 1, classes)
    )
    for tree, leaf, label, weight, expectation in zip(
        *(c.to_pylist() for c in leaf_stats.columns)
    ):
        observed[tree, leaf_indices[tree][leaf], label] = weight
        expected[tree, leaf_indices[tree][leaf]] += expectation
    return totals


def with_probabilities(rows: DataFrame, ensembles: Mapping[str, Ensemble]) -> DataFrame:
    """Add a class probability column for each ensemble, named after its key in ``ensembles``.

    ``features`` is sent to Python in sparse form, and only once for all ensembles.
    """
    output_cols = list(ensembles)
    used_columns, _ = remap_to_used_columns(
        [tree for model in ensembles.values() for tree in model.trees]
    )
    min_size = max(used_columns, default=0) + 1

    def score_batch(indices: pa.Array, values: pa.Array, sizes: pa.Array) -> pa.Array:
        if (sizes.fill_null(0).to_numpy() < min_size).any():
            raise ValueError(
                f"Every loan needs a vector of at least {min_size} features"
            )
        probs = [
            to_lists(model.probabilities(indices, values))
            for model in ensembles.values()
        ]
        return pa.StructArray.from_arrays(probs, output_cols)

    @F.arrow_udf(", ".join(f"`{name}` array<double>" for name in output_cols))
    def score_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return held_back_arrays(starmap(score_batch, batches))

    fields = F.unwrap_udt("features")
    result = score_udf(
        *sparse_parts("features"), F.coalesce(fields["size"], F.size(fields["values"]))
    )
    return (
        rows.drop(*output_cols)
        .withColumn("_result", result)
        .select("*", "_result.*")
        .drop("_result")
    )


def remap_to_used_columns(trees: Sequence[Tree]) -> tuple[list[int], list[Tree]]:
    """Return the columns used in splits and the trees reindexed to that column subset."""
    used_columns = sorted(
        {column for tree in trees for column in tree.columns} - {None}
    )
    index_map = {column: index for index, column in enumerate(used_columns)}
    return used_columns, [
        Tree([index_map.get(c) for c in tree.columns], *tree[1:]) for tree in trees
    ]


def _with_split_features(
    rows: DataFrame, trees: Sequence[Tree]
) -> tuple[DataFrame, list[Tree]]:
    """Add ``_values`` with only the ``features`` used in splits, and reindex the trees to match."""
    used_columns, trees = remap_to_used_columns(trees)
    rows = slice_features(rows, used_columns or [0], "_values")
    return rows.withColumn("_values", vector_to_array("_values")), trees


def _to_dense_matrix(
    indices: pa.ListArray, values: pa.ListArray, used_columns: Sequence[int]
) -> np.ndarray:
    """Densify ``used_columns`` of sparse vectors. Other entries go to a trailing scratch column."""
    matrix = np.zeros((len(values), len(used_columns) + 1))
    index_map = np.full(max(used_columns, default=0) + 2, len(used_columns))
    index_map[used_columns] = np.arange(len(used_columns))
    flat_indices = np.arange(0, matrix.size, matrix.shape[1]).repeat(
        values.value_lengths().to_numpy()
    )
    flat_indices += index_map.take(indices.flatten().to_numpy(), mode="clip")
    matrix.ravel()[flat_indices] = values.flatten().to_numpy()
    return matrix


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
