"""Mergeable statistics: aggregate per day, then combine over any range of days.

A *summary* is a struct holding the count ``n``, sum ``total``, minimum ``low`` and maximum ``high``
of the non-null values, plus the power sums ``s1`` to ``s4`` of their deviations from a centre.
Keeping the centre within the range of the data avoids the catastrophic cancellation of raw sums of
squares. ``shape=True`` adds the third and fourth power sums, needed only for skewness and kurtosis.
"""

from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDING_TOLERANCE = 1e-9


def summarize(column: str, shape: bool = False) -> Column:
    """Aggregate a column into a summary struct centred on its mean."""
    n = f"count({column})"
    variance = f"var_pop({column})"
    power_sums = ["0D", f"{n} * {variance}"]
    if shape:
        power_sums.append(f"nanvl({n} * skewness({column}) * pow({variance}, 1.5), 0D)")
        power_sums.append(
            f"nanvl({n} * (kurtosis({column}) + 3) * pow({variance}, 2), 0D)"
        )
    return _summary_struct(
        n, f"sum({column})", f"min({column})", f"max({column})", power_sums
    )


def first_mean(summary: str, window: str) -> Column:
    """Return the mean of the window's first non-empty summary, a suitable centre for ``merge``."""
    return F.expr(f"first({_mean(summary)}, true) OVER ({window})")


def merge(summary: str, centre: str, window: str, shape: bool = False) -> Column:
    """Merge ``summarize`` results over a window. All its rows must have the same ``centre``."""
    shift = f"({_mean(summary)} - {centre})"
    power_sums = {
        0: f"{summary}.n",
        2: f"{summary}.s2",
        3: f"{summary}.s3",
        4: f"{summary}.s4",
    }

    def over_window(aggregate: str) -> str:
        return f"{aggregate} OVER ({window})"

    def shifted_sum(power: int) -> str:
        binomial_terms = (
            " * ".join([str(comb(power, k)), power_sum] + [shift] * (power - k))
            for k, power_sum in power_sums.items()
            if k <= power
        )
        return over_window(f"sum({' + '.join(binomial_terms)})")

    return _summary_struct(
        f"coalesce({over_window(f'sum({summary}.n)')}, 0L)",
        over_window(f"sum({summary}.total)"),
        over_window(f"min({summary}.low)"),
        over_window(f"max({summary}.high)"),
        [shifted_sum(power) for power in range(1, 5 if shape else 3)],
    )


def mean(summary: str) -> Column:
    return F.expr(_mean(summary))


def sample_std(summary: str) -> Column:
    """Return the sample standard deviation: null if n < 2, exactly 0 if all values are equal."""
    n = f"{summary}.n"
    return F.expr(
        f"""
        CASE WHEN {n} < 2 THEN NULL
             WHEN {summary}.low = {summary}.high THEN 0D
             ELSE sqrt(greatest({_central_moment(summary, 2)}, 0D) * {n} / ({n} - 1)) END"""
    )


def skewness(summary: str) -> Column:
    """Return the bias-corrected skewness: null if n < 3, 0 if all values are equal."""
    n = f"{summary}.n"
    corrected = f"""try_divide({_central_moment(summary, 3)} * sqrt({n} * ({n} - 1D)),
                               pow({_central_moment(summary, 2)}, 1.5) * ({n} - 2))"""
    return F.expr(f"""
        CASE WHEN {n} < 3 THEN NULL
             WHEN {summary}.low = {summary}.high THEN 0D
             ELSE {_sanitize_ratio(corrected)} END""")


def excess_kurtosis(summary: str) -> Column:
    """Return the excess kurtosis without bias correction, or null if all values are equal."""
    excess = f"try_divide({_central_moment(summary, 4)}, pow({_central_moment(summary, 2)}, 2)) - 3"
    return F.expr(
        f"CASE WHEN {summary}.low < {summary}.high THEN {_sanitize_ratio(excess)} END"
    )


def _sanitize_ratio(ratio: str) -> str:
    """Map a ratio within rounding tolerance of 0 to 0, and NaN caused by overflow to null."""
    return (
        f"IF(abs({ratio}) <= {_ROUNDING_TOLERANCE}, 0D, nanvl({ratio}, double(NULL)))"
    )


def _summary_struct(n: str, total: str, low: str, high: str, sums: list[str]) -> Column:
    fields = ", ".join(
        f"coalesce({value}, 0D) AS s{k}" for k, value in enumerate(sums, start=1)
    )
    return F.expr(
        f"struct({n} AS n, {total} AS total, {low} AS low, {high} AS high, {fields})"
    )


def _mean(summary: str) -> str:
    return f"try_divide({summary}.total, {summary}.n)"


def _central_moment(summary: str, power: int) -> str:
    """Build the SQL for the population central moment (divisor n) by binomial expansion."""
    shift = f"try_divide(-{summary}.s1, {summary}.n)"
    terms = " + ".join(
        f"{comb(power, k)} * {summary}.s{k} * pow({shift}, {power - k})"
        for k in range(2, power + 1)
    )
    return f"(try_divide({terms}, {summary}.n) - {power - 1} * pow({shift}, {power}))"
