"""Strict string parsing that returns null where a plain cast would coerce bad input or fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_INTEGER_PATTERN = r"\s*[+-]?\d+\s*"

# The regex that a string must match to be parsed as each type.
_PATTERNS_BY_TYPE = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(\.\d{1,9})?",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*",
}


def parse(column: str, data_type: str) -> Column:
    """Parse a column as ``data_type``. Dates must be valid and doubles must be finite.

    A column that already has the target type passes through unchanged.
    """
    if data_type == "string":
        return F.col(column)
    cast_expr = f"try_cast({column} AS {data_type})"
    is_valid = rf"string({column}) RLIKE r'\A{_PATTERNS_BY_TYPE[data_type]}\z'"
    if data_type == "double":
        is_valid += f" AND abs({cast_expr}) < double('inf')"
    return F.expr(f"CASE WHEN {is_valid} THEN {cast_expr} END")
