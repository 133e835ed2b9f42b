"""NumPy helpers for hashed keys and for contiguous runs of values in a flat array."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(mark_run_starts(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def is_duplicated(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking all duplicated hashes, including their first occurrences."""
    values, counts = count_values(hashes)
    mask = np.zeros(len(hashes), bool)
    mask[KeyIndex(values[counts > 1]).matches(hashes)[0]] = True
    return mask


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset in its run, given consecutive run lengths."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )


def count_overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values of ``left`` that occur in ``right``, which must be sorted and non-empty."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


class KeyIndex:
    """A static index of hashed keys. A bitmap filters out most misses before the binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        slot_bits = min(len(keys).bit_length() + 6, 24)
        self._shift = 64 - slot_bits
        self._occupied = np.zeros(1 << slot_bits, bool)
        self._occupied[self._slots(keys)] = True

    @property
    def keys(self) -> np.ndarray:
        """The keys in their original order."""
        return self._keys[np.argsort(self._order)]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``(i, j)`` with ``hashes[i] == keys[j]``, as two arrays sorted by ``i``."""
        candidates = np.flatnonzero(self._occupied[self._slots(hashes)])
        starts = np.searchsorted(self._keys, hashes[candidates])
        hits, offsets = enumerate_runs(
            np.searchsorted(self._keys, hashes[candidates], "right") - starts
        )
        return candidates[hits], self._order[starts[hits] + offsets]
