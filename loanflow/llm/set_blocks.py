"""Exact comparison of shingle sets within a single task of the Jaccard join."""

from collections.abc import Sequence

import numpy as np

from loanflow.llm.partenum import PartEnum


class SetBlock:
    """A bounded number of non-empty sets, indexed by their PartEnum signatures."""

    def __init__(self, sets: Sequence[np.ndarray], scheme: PartEnum):
        self._scheme = scheme
        self._sizes = np.array([len(shingles) for shingles in sets])
        offsets = np.cumsum(self._sizes) - self._sizes
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._coded = np.split(codes, offsets[1:])
        self._shared = np.add.reduceat(counts[codes] > 1, offsets)
        self._last_probe = np.full(len(counts), -1)

        self._signed = [
            np.concatenate([s for s, _ in scheme.signatures(shingles)])
            for shingles in sets
        ]
        signatures = np.concatenate(self._signed)
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._holders = np.repeat(
            np.arange(len(sets)), [len(sigs) for sigs in self._signed]
        )[order]

    def connect(self, labels: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Merge the connected components of each probe and its matches under the smallest label."""
        labels = labels.copy()
        for probe in probes:
            matches = self.partners(probe, labels != labels[probe])
            if len(matches):
                component_labels = labels[np.append(matches, probe)]
                labels[np.isin(labels, component_labels)] = component_labels.min()
        return labels

    def count_links(self, weights: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """For each set, sum the ``weights`` of its matches with a different value in ``sides``."""
        totals = np.zeros(len(weights), np.int64)
        for probe, side in enumerate(sides):
            matches = self.partners(probe, sides > side)
            totals[matches] += weights[probe]
            totals[probe] += weights[matches].sum()
        return totals

    def partners(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return the indices of the ``eligible`` sets that match set ``probe``.

        A match shares a signature with the probe and meets the similarity threshold.
        """
        sizes = self._sizes
        meets_threshold = self._scheme.links
        max_overlap = np.minimum(self._shared, self._shared[probe])
        is_candidate = eligible & meets_threshold(max_overlap, sizes, sizes[probe])
        if is_candidate.any():
            is_candidate &= self._signed_alike(probe)
        candidates = np.flatnonzero(is_candidate)
        if not len(candidates):
            return candidates
        return candidates[
            meets_threshold(
                self._overlaps(probe, candidates), sizes[candidates], sizes[probe]
            )
        ]

    def _signed_alike(self, probe: int) -> np.ndarray:
        probe_signatures = self._signed[probe]
        lows, highs = (
            self._signatures.searchsorted(probe_signatures, side)
            for side in ("left", "right")
        )
        matched = np.zeros(len(self._sizes), bool)
        matched[
            np.concatenate([self._holders[low:high] for low, high in zip(lows, highs)])
        ] = True
        return matched

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        self._last_probe[self._coded[probe]] = probe
        codes = np.concatenate(
            [self._coded[candidate] for candidate in candidates.tolist()]
        )
        sizes = self._sizes[candidates]
        return np.add.reduceat(
            self._last_probe[codes] == probe, np.cumsum(sizes) - sizes
        )
