"""Word-level chaining and alignment of seed matches between a document and a source."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise, product, starmap
from typing import NamedTuple

import numpy as np

# Gap penalty per word skipped in either text. Each matched word adds 1 to the chain score.
GAP_COST = 0.1
# Chains are split at gaps longer than this, and their ends are extended by at most this many words.
MAX_GAP = 80
# Alignments are split where a gap's edit distance exceeds this, so that novel text is preserved.
MAX_GAP_EDITS = 10
# An alignment extends past its seeds if three words match after skipping by one of these offsets.
_SKIP_OFFSETS = sorted(product(range(4), repeat=2), key=max)[1:]
_RESYNC_WORDS = 3


class Match(NamedTuple):
    """``length`` matching words at ``start`` in the document and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    matches: list[Match]
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for O(log n) prefix-maximum queries. Updates can only increase a value."""

    def __init__(self, size: int, min_value):
        self._lowest = min_value
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def best_before(self, index: int):
        prefix_max = self._lowest
        while index:
            prefix_max = max(prefix_max, self._tree[index])
            index &= index - 1
        return prefix_max


def merge_seeds(
    starts: np.ndarray, source_starts: np.ndarray, seed_length: int
) -> list[Match]:
    """Merge overlapping or adjacent seeds of ``seed_length`` words on the same diagonal."""
    order = np.lexsort((starts, starts - source_starts))
    starts = starts[order]
    source_starts = source_starts[order]
    is_boundary = (np.diff(starts - source_starts) != 0) | (
        np.diff(starts) > seed_length
    )
    run_starts = np.flatnonzero(np.append(True, is_boundary))
    lengths = starts[np.append(is_boundary, True)] + seed_length - starts[run_starts]
    columns = (starts[run_starts], source_starts[run_starts], lengths)
    return sorted(map(Match, *(column.tolist() for column in columns)))


def compute_chain_scores(
    matches: Sequence[Match], slack: int
) -> tuple[list[float], list[int]]:
    """Return the best score and predecessor index for a chain ending at each match.

    ``matches`` must be sorted. A match may overlap its predecessor by at most ``slack`` words, and
    ``slack`` must be less than every match length. Gap costs are linear, so the best predecessor is
    a prefix maximum over source positions.
    """
    source_ends = sorted({match.source_end - slack for match in matches})
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = MaxFenwickTree(len(source_ends), (-np.inf, -1))
    scores, predecessors = [], []
    for match in matches:
        while pending and matches[pending[-1]].end - slack <= match.start:
            index = pending.pop()
            candidate = matches[index]
            value = scores[index] + GAP_COST * (candidate.end + candidate.source_end)
            tree.offer(
                bisect_left(source_ends, candidate.source_end - slack), (value, index)
            )
        value, index = tree.best_before(bisect_right(source_ends, match.source_start))
        gain = value - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def extract_chains(matches: Sequence[Match], slack: int) -> Iterator[list[Match]]:
    """Partition ``matches`` into collinear chains, yielding the highest-scoring first."""
    scores, predecessors = compute_chain_scores(matches, slack)
    visited = set()
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index >= 0 and index not in visited:
            if chain and _gap_length(matches[index], chain[-1]) > MAX_GAP:
                break
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _gap_length(prev: Match, match: Match) -> int:
    return max(match.start - prev.end, match.source_start - prev.source_end)


def align(
    words: list[int], source: list[int], chain: Sequence[Match]
) -> Iterator[Alignment]:
    """Align a chain's gaps, split where the texts diverge, and extend each segment at both ends."""

    def count_gap_edits(prev: Match, match: Match) -> int:
        source_gap = source[prev.source_end : match.source_start]
        return edit_distance(words[prev.end : match.start], source_gap)

    segments = []
    for match in _trim_and_merge_matches(chain):
        if not segments or count_gap_edits(segments[-1][-1], match) > MAX_GAP_EDITS:
            segments.append([])
        segments[-1].append(match)
    for segment in segments:
        (start, source_start, _), last = segment[0], segment[-1]
        backward = _extend_alignment(
            words[:start][::-1], source[:source_start][::-1], 0, 0
        )
        prefix = [
            Match(start - m.end, source_start - m.source_end, m.length)
            for m in backward[::-1]
        ]
        suffix = _extend_alignment(words, source, last.end, last.source_end)
        matches = _trim_and_merge_matches([*prefix, *segment, *suffix])
        yield Alignment(matches, sum(starmap(count_gap_edits, pairwise(matches))))


def _trim_and_merge_matches(matches: Sequence[Match]) -> list[Match]:
    """Trim each match's overlap with the previous one, and merge contiguous matches."""
    merged = [matches[0]]
    for match in matches[1:]:
        prev = merged[-1]
        overlap = max(prev.end - match.start, prev.source_end - match.source_start, 0)
        trimmed = Match(
            match.start + overlap, match.source_start + overlap, match.length - overlap
        )
        if trimmed.length <= 0:
            continue
        if _gap_length(prev, trimmed):
            merged.append(trimmed)
        else:
            merged[-1] = prev._replace(length=prev.length + trimmed.length)
    return merged


def _extend_alignment(
    words: list[int], source: list[int], pos: int, source_pos: int
) -> list[Match]:
    """Extend an alignment forward while the texts match, skipping short mismatches."""
    matches = []
    while True:
        length = 0
        max_length = min(len(words) - pos, len(source) - source_pos)
        while (
            length < max_length and words[pos + length] == source[source_pos + length]
        ):
            length += 1
        if length:
            matches.append(Match(pos, source_pos, length))
        pos = pos + length
        source_pos = source_pos + length
        for skip, source_skip in _SKIP_OFFSETS:
            lookahead = words[pos + skip : pos + skip + _RESYNC_WORDS]
            resync_pos = source_pos + source_skip
            if (
                len(lookahead) == _RESYNC_WORDS
                and lookahead == source[resync_pos : resync_pos + _RESYNC_WORDS]
            ):
                pos, source_pos = pos + skip, resync_pos
                break
        else:
            return matches


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with Myers's bit-parallel algorithm."""
    match_masks = {}
    for position, item in enumerate(left):
        match_masks[item] = match_masks.get(item, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    v_plus, v_minus = column_mask, 0
    for item in right:
        x_v = match_masks.get(item, 0) | v_minus
        diag_zero = (((x_v & v_plus) + v_plus) ^ v_plus) | x_v
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & column_mask
        v_minus = h_plus & diag_zero & column_mask
    return len(right) + v_plus.bit_count() - v_minus.bit_count()
