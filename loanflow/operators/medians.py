"""Exact medians for groups of any size.

Spark's built-in ``median`` buffers a whole group in one task. This module counts the rows per group
first. Groups within a row limit are sorted in a single task; larger groups are split into sorted
blocks distributed across the cluster, and only the block containing the middle value is scanned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.arrays import sorted_median
from loanflow.operators.lookup import salted_join
from loanflow.operators.positions import SEQUENCE_COLUMN, with_sequence_id

# Maximum rows per group to sort in a single task, for overall and running medians respectively.
GROUP_ROWS = 100_000
RUNNING_GROUP_ROWS = 4_096
BLOCK_ROWS = 1_024
# Maximum number of large groups in an IN predicate. Above this, all groups are treated as large.
LISTED_GROUPS = 10_000


def aggregate_with_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys``, computing ``aggregates`` and ``<column>_median`` for all ``columns``."""
    is_large = _build_large_group_predicate(df, keys, GROUP_ROWS)
    sorted_value_aggs = [
        F.expr(
            f"sort_array(collect_list(IF({is_large or 'false'}, NULL, {c}))) AS {c}_median"
        )
        for c in columns
    ]
    aggregated_df = (
        df.groupBy(*keys)
        .agg(*aggregates, *sorted_value_aggs)
        .withColumns({f"{c}_median": sorted_median(f"{c}_median") for c in columns})
    )
    if is_large is None:
        return aggregated_df
    counts_df = _count_values(df.filter(is_large), keys, columns)
    large_df = _pivot_measures(
        blockwise_medians(counts_df, [*keys, "measure"]), keys, columns, "_large"
    )
    return (
        aggregated_df.join(large_df, list(keys), "left")
        .withColumns(
            {f"{c}_median": F.coalesce(f"{c}_median", f"{c}_large") for c in columns}
        )
        .drop(*(f"{c}_large" for c in columns))
    )


def running_medians(
    df: DataFrame, days: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute medians over earlier days of ``df`` for each distinct group and ``day`` in ``days``.

    Returns ``keys``, ``day`` and a ``<column>_median`` for each of ``columns``. If there are no
    earlier values, the median is null or the row is omitted.
    """
    is_large = _build_large_group_predicate(df, keys, RUNNING_GROUP_ROWS)
    if is_large is None:
        return _running_medians_in_task(df, days, keys, columns)
    small_df = _running_medians_in_task(
        df.filter(f"NOT ({is_large})"), days, keys, columns
    )
    counts_df = _count_values(df.filter(is_large), [*keys, "day"], columns)
    as_of_days = days.filter(is_large).withColumn(
        "measure", F.explode(F.lit(list(columns)))
    )
    large_df = _blockwise_running_medians(counts_df, as_of_days, [*keys, "measure"])
    return small_df.unionByName(
        _pivot_measures(large_df, [*keys, "day"], columns, "_median")
    )


def blockwise_medians(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``median`` from its distinct ``value``s and their counts ``n``."""
    as_of_days = counts_df.select(*keys).distinct().withColumn("day", F.lit(1))
    return _blockwise_running_medians(
        counts_df.withColumn("day", F.lit(0)), as_of_days, keys
    ).drop("day")


def _build_large_group_predicate(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> str | None:
    """Return a SQL predicate matching all groups over ``max_rows``, or None if there are none."""
    key_hash = f"xxhash64({', '.join(keys)})"
    group_sizes = df.groupBy(F.expr(key_hash)).count()
    large_groups = group_sizes.filter(f"count > {max_rows}").take(LISTED_GROUPS + 1)
    if len(large_groups) > LISTED_GROUPS:
        return "true"
    return (
        f"{key_hash} IN ({', '.join(f'{row[0]}L' for row in large_groups)})"
        if large_groups
        else None
    )


def _running_medians_in_task(
    df: DataFrame, days: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    struct_exprs = [
        f"IF({c} IS NULL, NULL, struct({c} AS value, day))" for c in columns
    ]
    sorted_value_aggs = [
        F.expr(f"sort_array(collect_list({e})) AS {c}")
        for e, c in zip(struct_exprs, columns)
    ]
    prior_value_exprs = [
        f"filter({c}, entry -> entry.day < day).value AS {c}" for c in columns
    ]
    return (
        days.join(df.groupBy(*keys).agg(*sorted_value_aggs), list(keys))
        .selectExpr(*keys, "day", *prior_value_exprs)
        .select(*keys, "day", *(sorted_median(c).alias(f"{c}_median") for c in columns))
    )


def _count_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the rows per group, column (``measure``) and non-null ``value``."""
    return (
        df.selectExpr(*keys, *(f"double({c}) AS {c}" for c in columns))
        .unpivot(list(keys), list(columns), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*keys, "measure", "value")
        .agg(F.count("*").alias("n"))
    )


def _pivot_measures(
    medians: DataFrame, keys: Sequence[str], columns: Sequence[str], suffix: str
) -> DataFrame:
    """Pivot the medians from one row per ``measure`` to one column per measure."""
    pivot_aggs = [
        F.expr(f"max(IF(measure = '{c}', median, NULL)) AS {c}{suffix}")
        for c in columns
    ]
    return medians.groupBy(*keys).agg(*pivot_aggs)


def _blockwise_running_medians(
    counts_df: DataFrame, days: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Average each day's two middle values, scanning one block of ``BLOCK_ROWS`` rows for each."""
    counts_df = with_sequence_id(counts_df, *keys, "value", "day").withColumn(
        "block", F.expr(f"{SEQUENCE_COLUMN} DIV {BLOCK_ROWS}")
    )
    blocks = counts_df.groupBy(*keys, "block").agg(
        F.expr("sort_array(collect_list(struct(value, day, n))) AS cells")
    )
    value_at_rank = """
        aggregate(
            filter(cells, cell -> cell.day < day),
            struct(0L AS passed, double(NULL) AS value),
            (walk, cell) -> IF(
                walk.passed > rank,
                walk,
                struct(walk.passed + cell.n AS passed, cell.value AS value)
            )
        ).value"""
    return (
        _middle_ranks(counts_df, days, keys)
        .join(blocks, [*keys, "block"])
        .groupBy(*keys, "day")
        .agg(F.expr(f"sum({value_at_rank} / 2) AS median"))
    )


def _middle_ranks(
    counts_df: DataFrame, days: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return two rows per group and day: each middle value's ``block`` and ``rank`` within it."""
    keys_sql = ", ".join(keys)
    days_by_group = days.groupBy(*keys).agg(F.collect_list("day").alias("days"))
    days_by_block = salted_join(
        counts_df.select(*keys, "block").distinct(), days_by_group, keys, ["block"]
    )
    return (
        days_by_block.selectExpr(*keys, "block", "explode(days) AS day")
        .unionByName(
            counts_df.select(*keys, "block", "day", "n"), allowMissingColumns=True
        )
        .selectExpr(
            "*",
            f"""sum(n) OVER (PARTITION BY {keys_sql}, block ORDER BY day
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held""",
        )
        .filter("n IS NULL AND held > 0")
        .selectExpr(
            "*",
            f"sum(held) OVER (PARTITION BY {keys_sql}, day ORDER BY block) - held AS below",
            f"sum(held) OVER (PARTITION BY {keys_sql}, day) AS size",
        )
        .withColumn(
            "rank",
            F.expr("explode(array((size - 1) DIV 2 - below, size DIV 2 - below))"),
        )
        .filter("rank >= 0 AND rank < held")
        .select(*keys, "day", "block", "rank")
    )
