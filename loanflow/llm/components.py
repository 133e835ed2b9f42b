"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.operators.lookup import LookupTable
from loanflow.sources.storage import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges ``(a, b)``.

    Root nodes are omitted. Each iteration links every node to its smallest neighbour, then applies
    path compression and contracts the resulting trees, so the iteration count is logarithmic in the
    number of nodes. High-degree nodes cause no skew, because minima are pre-aggregated and joins
    are salted.
    """
    edges = _orient_edges(edges)
    roots = edges.selectExpr("a AS node", "b AS root").limit(0)
    while not edges.isEmpty():
        forest = _compress_paths(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        roots = (
            _replace_with_parent(roots, "root", forest)
            .drop("moved")
            .unionByName(forest.table)
        )
        edges = _orient_edges(
            _replace_with_parent(_replace_with_parent(edges, "a", forest), "b", forest)
        )
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    return materialize_to_parquet(
        edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    )


def _compress_paths(parents: DataFrame) -> LookupTable:
    """Apply pointer jumping until every node points directly to the root of its tree."""
    while True:
        forest = LookupTable.of(parents)
        grandparents = _replace_with_parent(forest.table, "root", forest)
        if not grandparents.filter("moved").count():
            return forest
        parents = grandparents.drop("moved")


def _replace_with_parent(df: DataFrame, column: str, forest: LookupTable) -> DataFrame:
    """Replace each node in ``column`` with its parent, if any. ``moved`` flags the updated rows."""
    parent_lookup = LookupTable(
        forest.table.selectExpr(f"node AS {column}", "root AS target"), forest.is_small
    )
    joined_df = parent_lookup.attach(df, [column], spread_by=df.columns)
    updates = {
        column: F.coalesce("target", column),
        "moved": F.col("target").isNotNull(),
    }
    return joined_df.withColumns(updates).drop("target")
