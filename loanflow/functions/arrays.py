"""Array literals and statistics over array columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array from one JSON literal to avoid a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def sorted_median(array_col: str) -> Column:
    """Return the median of a sorted array, averaging the middle values; null if it is empty."""
    lower = f"get({array_col}, int((size({array_col}) - 1) DIV 2))"
    upper = f"get({array_col}, int(size({array_col}) DIV 2))"
    return F.expr(f"{lower} / 2 + {upper} / 2")


def elementwise_mean(array_cols: Sequence[str]) -> Column:
    """Return the element-wise mean of equal-length arrays."""
    total = " + ".join(f"{c}[i]" for c in array_cols)
    return F.expr(
        f"transform({array_cols[0]}, (value, i) -> ({total}) / {len(array_cols)})"
    )
