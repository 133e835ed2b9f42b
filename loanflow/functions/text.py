"""Tokenization of tag lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a sequence of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[0-9\p{L}\p{N}_]{2,}"
# Placeholder token for loans without a tag list.
NO_TAGS_TOKEN = "nan"


def tag_tokens(taglist: str, if_null: str = NO_TAGS_TOKEN) -> Column:
    """Lowercase and tokenize a tag list, keeping duplicates. Null is treated as ``if_null``."""
    text = f"lower(coalesce({taglist}, '{if_null}'))"
    return F.expr(f"regexp_extract_all({text}, r'{TOKEN_PATTERN}', 0)")
