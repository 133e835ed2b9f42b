"""Vectorised tokenisation of a batch of UTF-8 texts into hashed words and shingles.

Words, lines and shingles are compared by 64-bit hashes. The collision probability for any two
distinct values is about 5e-20.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from loanflow.llm.arrays import GOLDEN_GAMMA, distinct, enumerate_runs, mix64


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Translation tables that flag word bytes. All non-ASCII characters count as word characters.
NON_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A tokenised batch of texts, with words in document order. Null texts have no words.

    ``data`` holds all texts with a line feed around each, and text ``i`` begins at ``offsets[i]``.
    Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(
        self, texts: Sequence[bytes | None], byte_mask: bytes, lower_case: bool = True
    ):
        texts = [text or b"" for text in texts]
        data = b"\n".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower_case else data
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        is_word_byte = np.frombuffer(data.translate(byte_mask), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def of_text(self, text_index: int) -> slice:
        return slice(self.bounds[text_index], self.bounds[text_index + 1])

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash variable-length spans of ``data`` in 8-byte chunks."""
        lengths = ends - starts
        hashes = (
            mix64(self._eight_bytes(starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        span_indices, chunk_indices = enumerate_runs((lengths[long_spans] - 1) // 8)
        span_indices = long_spans[span_indices]
        offsets = 8 * (chunk_indices + 1)
        tail_hashes = mix64(
            self._eight_bytes(
                starts[span_indices] + offsets, lengths[span_indices] - offsets
            )
        )
        tail_hashes = mix64(tail_hashes + offsets.view(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, np.flatnonzero(chunk_indices == 0)
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def stems(self, lengths: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text indices, prefix hashes) per length (max 8 bytes), skipping shorter words."""
        word_lengths = self.ends - self.starts
        prefixes = self._eight_bytes(self.starts, word_lengths)
        for length in lengths:
            word_indices = np.flatnonzero(word_lengths >= length)
            yield self.owners[word_indices], mix64(
                prefixes[word_indices] & _LOW_BYTE_MASKS[length]
            )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each ``width``-word window within a single text."""
        hashes = hash_windows(self.hashes, width)
        starts = np.flatnonzero(self.owners[: len(hashes)] == self.owners[width - 1 :])
        return starts, hashes[starts]

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return each text's shingle hashes in order.

        A text with fewer than ``width`` words produces one shingle, or none if it has no words.
        """
        hashes = hash_windows(self.hashes, width)
        return [
            (
                hashes[start : start + count - width + 1]
                if count >= width
                else hash_windows(self.hashes[start : start + count], max(count, 1))
            )
            for start, count in zip(self.bounds.tolist(), self.counts.tolist())
        ]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes, sorted."""
        return [distinct(shingles) for shingles in self.shingles(width)]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
