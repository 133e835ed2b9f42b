"""Approximate aggregations using bounded-size sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch tracking k items over n rows has a count error of at most factor * n / k.
_SKETCH_ERROR_FACTOR = 3.5


def find_frequent_values(
    df: DataFrame, column: str, share: float, tolerance: float, num_sketches: int = 16
) -> DataFrame:
    """Return the values making up at least ``share`` of a column, with their ``estimated_count``.

    The count error is at most ``tolerance`` times the number of values, so values with a frequency
    as low as ``share - 2 * tolerance`` may also appear. Values are hashed into ``num_sketches``
    buckets so that no single task merges the partial sketches of the whole table.
    """
    threshold = share - tolerance
    top_k_expr = f"approx_top_k({column}, {ceil(1 / threshold)}, {ceil(_SKETCH_ERROR_FACTOR / tolerance)})"
    return (
        df.groupBy(F.expr(f"pmod(hash({column}), {num_sketches})"))
        .agg(F.expr(f"{top_k_expr} AS top"), F.count(column).alias("total"))
        .agg(F.expr("flatten(collect_list(top)) AS top"), F.expr("sum(total) AS total"))
        .selectExpr(
            f"inline(filter(top, entry -> entry.count >= {threshold}D * total))"
        )
        .toDF(column, "estimated_count")
    )


def with_rolling_distinct(
    df: DataFrame, date_col: str, sketch_col: str, span: int
) -> DataFrame:
    """Add ``rolling_distinct``, a trailing ``span``-day distinct count from daily HLL sketches.

    A sliding window would merge ``span`` sketches for every day. Instead, dates are bucketed into
    blocks of ``span`` days, so each window is a prefix of one block plus a suffix of the previous
    block. Both are cumulative unions that merge each sketch once.
    """
    block_window = "PARTITION BY _block ORDER BY _day"
    prefix_union = (
        f"hll_union_agg(IF(_moved, NULL, {sketch_col})) OVER ({block_window})"
    )
    suffix_union = f"""hll_union_agg(IF(_moved, {sketch_col}, NULL))
              OVER ({block_window} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    # Skip an empty union: it has the default precision and cannot merge with any other precision.
    merged_sketch = "IF(hll_sketch_estimate(_end) > 0, hll_union(_start, _end), _start)"
    return (
        df.selectExpr("*", "explode(array(false, true)) AS _moved")
        .selectExpr("*", f"unix_date({date_col}) + IF(_moved, {span}, 0) AS _day")
        .selectExpr("*", f"floor(_day / {span}) AS _block")
        .selectExpr("*", f"{prefix_union} AS _start", f"{suffix_union} AS _end")
        .filter("NOT _moved")
        .selectExpr(
            *df.columns, f"hll_sketch_estimate({merged_sketch}) AS rolling_distinct"
        )
    )
