"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.llm.frames import passthrough_columns, uniform
from loanflow.operators.lookup import LookupTable
from loanflow.session import create_small_dataframe
from loanflow.sources.storage import materialize_to_parquet

# Approximate limit on the rows a task generates per input row. Larger fan-outs take several stages.
FAN_OUT = 32


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    temperature: float = 2.0,
    size: str | None = None,
) -> DataFrame:
    """Compute the ``target_share`` of each ``source`` and the sampling ``rate`` to achieve it.

    Shares are measured by document count, or by the integer column ``size`` (e.g. a token count),
    where null and negative values count as 0. The mix is ``epochs`` times the size of ``docs``.

    ``weights`` are normalised over sources with a positive size, and unlisted sources get weight 0.
    By default each source is weighted by its size to the power ``1 / temperature``, which upsamples
    small sources. Null is treated as a regular source.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative; temperature positive"
        )
    row_size = (
        F.lit(1) if size is None else F.greatest(F.col(size).cast("long"), F.lit(0))
    )
    sizes = materialize_to_parquet(
        docs.groupBy("source").agg(F.sum(row_size).alias("size"))
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        target_weights = create_small_dataframe(
            docs.sparkSession, weights.items(), "name string, weight double"
        )
        weighted = sizes.join(target_weights, F.expr("source <=> name"), "left").fillna(
            0.0, "weight"
        )
    weighted = weighted.withColumn("weight", F.expr("if(size > 0, weight, 0D)"))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.greatest("size", F.lit(1))
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Terms are computed in log space to avoid underflow when the mean is in the thousands.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc.total + F.exp(acc.log_term)
        return F.struct(
            (acc.log_term + F.log(mean / count)).alias("log_term"),
            cdf.alias("total"),
            F.when(cdf <= probability, count).otherwise(acc.quantile).alias("quantile"),
        )

    initial_state = F.struct(
        (-mean).alias("log_term"),
        F.lit(0.0).alias("total"),
        F.lit(0).cast("long").alias("quantile"),
    )
    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 9))
    return F.aggregate(counts, initial_state, add_term, lambda acc: acc.quantile)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    temperature: float = 2.0,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Poisson-resample rows at the rates from ``compute_sampling_rates`` and shuffle their order.

    Keeps all input columns and adds a zero-based ``copy_index``, ``n_copies`` and ``shuffle_key``,
    replacing any columns with those names. The result is sorted by ``shuffle_key``. Copy counts and
    order depend on ``seed`` and each row's id, source and text (including nulls), never on the
    partitioning. Duplicate rows each count towards their source and get the same number of copies.
    """
    # Wrap the join key in a struct, which is never null, so a null source matches in an equi-join.
    join_key = F.struct("source").alias("origin")
    rates = compute_sampling_rates(docs, weights, epochs, temperature, size).select(
        join_key, "rate"
    )
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("identity")
    df = docs.select(join_key, row_hash, F.struct("*").alias("row"))
    df = LookupTable.of(rates).attach(df, ["origin"], spread_by=["identity"])
    df = df.withColumn("n_copies", poisson_quantile(uniform("identity"), F.col("rate")))
    df = replicate_rows(df, top_rate=rates.agg(F.max("rate")).first()[0] or 0.0)
    df = df.withColumn("shuffle_key", F.xxhash64("identity", "copy_index"))
    added_columns = ("copy_index", "n_copies", "shuffle_key")
    return df.orderBy("shuffle_key", "identity").select(
        *passthrough_columns(docs, *added_columns), *added_columns
    )


def replicate_rows(df: DataFrame, top_rate: float) -> DataFrame:
    """Replicate each row ``n_copies`` times, numbering the copies with ``copy_index``.

    A small, heavily weighted source can cause skew: it may fit in one file yet make up much of the
    output. Rows with a ``rate`` above ``FAN_OUT`` are therefore exploded into progressively smaller
    ranges of copies, and repartitioned by ``identity`` and range start between splits.
    """
    ranges = df.withColumns(
        {"copy_index": F.lit(0), "last_copy": F.col("n_copies") - 1}
    )
    if top_rate > FAN_OUT:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_skewed = F.col("rate") > FAN_OUT
        skewed = ranges.filter(is_skewed)
        for power in range(int(math.log(top_rate, FAN_OUT)), 0, -1):
            skewed = _split_copy_ranges(skewed, FAN_OUT**power).repartition(
                n_partitions, "identity", "copy_index"
            )
        ranges = ranges.filter(~is_skewed).unionByName(skewed)
    return _split_copy_ranges(ranges, 1).drop("last_copy")


def _split_copy_ranges(ranges: DataFrame, length: int) -> DataFrame:
    first = F.col("copy_index")
    last = F.col("last_copy")
    range_starts = F.when(first <= last, F.sequence(first, last, F.lit(length)))
    subranges = ranges.withColumn("copy_index", F.explode(range_starts))
    return subranges.withColumn("last_copy", F.least(last, first + (length - 1)))
