"""Compare each loan's interest rate with its cohort (same origination month and term)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.operators.lookup import LookupTable
from loanflow.operators.medians import blockwise_medians

_COHORT_KEYS = ("cohort_month", "term")


def with_cohort_rate(loans: DataFrame, mean: bool = False) -> DataFrame:
    """Add ``cohort_rate`` (exact median, or mean) and ``rate_delta`` (positive if below it).

    Cohorts are computed from ``loans`` only. Loans with a null term have no cohort.
    """
    loans = loans.withColumn("cohort_month", F.trunc("auditing_date", "month"))
    rate_lookup = (
        _build_mean_rate_lookup(loans) if mean else _build_median_rate_lookup(loans)
    )
    return (
        rate_lookup.attach(loans.drop("cohort_rate"), _COHORT_KEYS)
        .withColumnRenamed("median", "cohort_rate")
        .withColumn("rate_delta", F.expr("try_divide(cohort_rate - rate, cohort_rate)"))
        .drop("cohort_month")
    )


def _build_median_rate_lookup(loans: DataFrame) -> LookupTable:
    """Compute medians from rate frequencies, as cohorts are large but have few distinct rates."""
    rate_counts = LookupTable.of(
        loans.filter("term IS NOT NULL AND rate IS NOT NULL")
        .groupBy(*_COHORT_KEYS, F.expr("rate AS value"))
        .agg(F.expr("count(*) AS n"))
    )
    if not rate_counts.is_small:
        return LookupTable.of(blockwise_medians(rate_counts.table, _COHORT_KEYS))
    median = F.expr("percentile(value, 0.5, n) AS median")
    return rate_counts.reduced(lambda df: df.groupBy(*_COHORT_KEYS).agg(median))


def _build_mean_rate_lookup(loans: DataFrame) -> LookupTable:
    return LookupTable.of(
        loans.groupBy(*_COHORT_KEYS).agg(F.avg("rate").alias("cohort_rate"))
    )
