"""Values derived from a borrower's profile."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bound of each age band after the first.
AGE_BAND_STARTS = (25, 30, 35, 40, 50)


def age_band(age_col: str, lower_bounds: Sequence[int] = AGE_BAND_STARTS) -> Column:
    """Return the zero-based age band index; null for a null age."""
    return F.expr(" + ".join(f"int({age_col} >= {bound})" for bound in lower_bounds))


def province_mismatch(left_col: str, right_col: str) -> Column:
    """Return 0 if two province codes match exactly, or 1 if they differ or either is null."""
    return F.expr(f"IF({left_col} = {right_col}, 0, 1)")
