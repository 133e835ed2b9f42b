"""Per-document text statistics used by quality rules and heuristic labellers."""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.llm.arrays import GOLDEN_GAMMA, is_duplicated
from loanflow.llm.frames import Columns, Texts, map_texts
from loanflow.llm.words import NON_SPACE, Words

_LEAD_BYTES = bytes(range(0xC0, 0x100))
# Byte values included in each count. Non-ASCII characters are counted by their UTF-8 lead byte.
_COUNTED_BYTES = {
    "word_chars": bytes(b for b in range(0x80) if not bytes([b]).isspace())
    + _LEAD_BYTES,
    "n_letters": string.ascii_letters.encode() + _LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_sentence_ends": b".!?",
}
_COUNT_COLUMNS = (
    "n_words",
    "n_unique_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTES,
)
# Each ratio's numerator and denominator.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "unique_word_share": ("n_unique_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute word, line and character counts over each row's full text; null texts get zeros.

    Words are case-sensitive runs of non-space characters. ``n_unique_words`` counts words that
    occur exactly once. ``n_repeat_words`` counts words in a repeated trigram, including its first
    occurrence. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. Any non-ASCII character counts as a letter.
    """
    return map_texts(
        docs, _compute_counts, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )


def ratio(name: str) -> Column:
    """Return the named ratio from ``RATIOS`` as a column, which is 0 where the denominator is 0."""
    numerator, denominator = RATIOS[name]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def in_repeated_window(words: Words, ngram_size: int) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs more than once in the same text."""
    starts, hashes = words.windows(ngram_size)
    repeat_starts = starts[
        is_duplicated(hashes + words.owners[starts].view(np.uint64) * GOLDEN_GAMMA)
    ]
    mask = np.zeros(len(words.starts), bool)
    for offset in range(ngram_size):
        mask[repeat_starts + offset] = True
    return mask


def _compute_counts(texts: Texts) -> Columns:
    texts = [text or b"" for text in texts]
    words = Words(texts, NON_SPACE, lower_case=False)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[mask], minlength=len(texts))

    return {
        "n_words": words.counts,
        "n_unique_words": count_per_text(~in_repeated_window(words, 1)),
        "n_repeat_words": count_per_text(in_repeated_window(words, 3)),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    } | {
        name: [len(text) - len(text.translate(None, byte_values)) for text in texts]
        for name, byte_values in _COUNTED_BYTES.items()
    }
