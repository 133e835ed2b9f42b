"""Benchmark decontamination: find short items in long documents with size-partitioned MinHash LSH.

MinHash estimates Jaccard similarity, which is tiny between an item and a long document even if the
document contains the whole item. As in LSH Ensemble (Zhu et al., VLDB 2016), the items are
therefore partitioned by size. For each partition, documents are split into overlapping windows of
twice its maximum item size. This converts the containment threshold into a Jaccard threshold, to
which the partition's LSH bands are tuned. A window and an item that share a band form a candidate
pair, which is verified by the exact containment of the item's shingles in the whole document.

The index is shipped to the executors, so the documents are never shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    distinct,
    enumerate_runs,
    mix64,
    count_overlap,
    mark_run_starts,
)
from loanflow.llm.frames import (
    Columns,
    Texts,
    rows_to_columns,
    map_texts,
    map_text_column,
)
from loanflow.llm.words import ALPHANUMERIC, Words
from loanflow.sources.storage import materialize_to_parquet

NUM_PERMUTATIONS = 128
# Probability of missing an item whose containment in a single window is exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6
# Approximate size limit per index. Each item counts as its text plus ``_BAND_BYTES`` for its bands.
INDEX_BYTES = 64 << 20
_BAND_BYTES = 16 * NUM_PERMUTATIONS
_MIN_PARTITION_SIZE = 8
_MULTIPLIERS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for pairs at or above ``threshold``.

    ``benchmark`` has columns ``item_id`` and ``text``. Containment is the fraction of an item's
    distinct shingles of ``shingle_size`` words that occur in the document, ignoring ASCII
    punctuation and case. Items shorter than one shingle are no evidence of leakage and never match,
    nor do null or empty texts on either side. Results are deduplicated and null ids are preserved.

    A benchmark larger than ``INDEX_BYTES`` is sharded, with one pass over the documents per shard.
    """
    match_dfs = (
        materialize_to_parquet(
            map_texts(docs, index.search, "item_id long, containment double")
        )
        for index in _build_indexes(benchmark, shingle_size, threshold)
    )
    return reduce(DataFrame.union, match_dfs).distinct()


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Drop the rows that ``find_benchmark_items`` would match, preserving all columns."""
    for shard, index in enumerate(_build_indexes(benchmark, shingle_size, threshold)):
        # Materialize between shards so that a task never holds more than one index.
        docs = materialize_to_parquet(docs) if shard else docs
        docs = docs.filter(map_text_column(docs, index.is_clean, "boolean"))
    return docs


def _build_indexes(
    benchmark: DataFrame, shingle_size: int, threshold: float
) -> Iterator["ContainmentIndex"]:
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("binary")
    )
    items = items.filter("text IS NOT NULL").distinct()
    total_bytes = items.agg(F.sum(F.length("text") + _BAND_BYTES)).first()[0] or 0
    num_shards = total_bytes // INDEX_BYTES + 1
    for shard in range(num_shards):
        shard_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        ids, texts = (column.to_pylist() for column in shard_df.toArrow().columns)
        yield ContainmentIndex(ids, texts, shingle_size, threshold)


def choose_lsh_params(similarity: float) -> tuple[int, int]:
    """Return the band count and most rows per band that reliably detect this Jaccard similarity."""
    for rows_per_band in range(4, 0, -1):
        bands = math.ceil(
            math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-(similarity**rows_per_band))
        )
        if bands * rows_per_band <= NUM_PERMUTATIONS:
            return bands, rows_per_band
    return NUM_PERMUTATIONS, 1


class _Partition(NamedTuple):
    items: np.ndarray
    bands: int
    rows: int
    index: KeyIndex


class ContainmentIndex:
    """A MinHash LSH index of benchmark items, partitioned by item size in powers of two."""

    def __init__(
        self, ids: list[int | None], texts: Texts, shingle_size: int, threshold: float
    ):
        words = Words(texts, ALPHANUMERIC)
        self._ids = ids
        self._width = shingle_size
        self._threshold = threshold
        self._sets = words.shingle_sets(shingle_size)
        items_by_span: dict[int, list[int]] = {}
        for item in np.flatnonzero(words.counts >= shingle_size):
            span = 1 << int(words.counts[item] - shingle_size).bit_length()
            items_by_span.setdefault(max(span, _MIN_PARTITION_SIZE), []).append(item)
        self._partitions = {
            span: self._partition(span, items) for span, items in items_by_span.items()
        }

    def _partition(self, span: int, items: list[int]) -> _Partition:
        min_size = min(len(self._sets[item]) for item in items)
        min_overlap = self._threshold * min_size
        bands, rows_per_band = choose_lsh_params(
            min_overlap / (min_size + 2 * span - min_overlap)
        )
        signatures = [
            np.outer(_MULTIPLIERS, _to_odd_uint32(self._sets[item])).min(axis=1)
            for item in items
        ]
        band_keys = _hash_bands(np.stack(signatures, axis=1), bands, rows_per_band)
        return _Partition(np.array(items), bands, rows_per_band, KeyIndex(band_keys))

    def search(self, texts: Texts) -> Columns:
        shingles = Words(texts, ALPHANUMERIC).shingles(self._width)
        rows, items = np.divmod(self._candidates(shingles), max(len(self._ids), 1))
        shingle_sets = {row: distinct(shingles[row]) for row in distinct(rows)}
        matches = []
        for row, item in zip(rows, items):
            containment = count_overlap(self._sets[item], shingle_sets[row]) / len(
                self._sets[item]
            )
            if containment >= self._threshold:
                matches.append((row, self._ids[item], containment))
        return rows_to_columns(("row", "item_id", "containment"), matches)

    def is_clean(self, texts: Texts) -> np.ndarray:
        return ~np.isin(np.arange(len(texts)), self.search(texts)["row"])

    def _candidates(self, shingles: list[np.ndarray]) -> np.ndarray:
        """Return the pairs that share a band, encoded as text index * item count + item index."""
        text_idx, block_idx, signatures = _compute_block_minhashes(shingles)
        pairs = [np.empty(0, np.int64)]
        span = _MIN_PARTITION_SIZE
        while len(text_idx) and span <= max(self._partitions, default=0):
            # A window covers two adjacent blocks of a text. Even windows become next-level blocks.
            next_block = np.arange(len(text_idx)) + np.append(
                ~mark_run_starts(text_idx)[1:], False
            )
            signatures = np.minimum(signatures, signatures.take(next_block, axis=1))
            if partition := self._partitions.get(span):
                band_keys = _hash_bands(signatures, partition.bands, partition.rows)
                window_hits, item_hits = partition.index.matches(band_keys)
                items = partition.items[item_hits % len(partition.items)]
                pairs.append(
                    text_idx[window_hits % len(text_idx)] * len(self._ids) + items
                )
            even = np.flatnonzero(block_idx % 2 == 0)
            text_idx = text_idx[even]
            block_idx = block_idx[even] // 2
            signatures = signatures.take(even, axis=1)
            span *= 2
        return distinct(np.concatenate(pairs))


def _to_odd_uint32(shingles: np.ndarray) -> np.ndarray:
    return shingles.astype(np.uint32) | 1


def _compute_block_minhashes(
    shingles: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into minimum-size blocks and compute their MinHash signatures.

    Return each block's text index, its index within that text, and its signature as a column.
    """
    sizes = np.array([len(text_shingles) for text_shingles in shingles])
    text_idx, block_idx = enumerate_runs(-(-sizes // _MIN_PARTITION_SIZE))
    offsets = block_idx * _MIN_PARTITION_SIZE + np.arange(_MIN_PARTITION_SIZE)[:, None]
    shingle_idx = (np.cumsum(sizes) - sizes)[text_idx] + np.minimum(
        offsets, sizes[text_idx] - 1
    )
    blocks = _to_odd_uint32(np.concatenate(shingles))[shingle_idx]
    return (
        text_idx,
        block_idx,
        np.stack([(blocks * factor).min(axis=0) for factor in _MULTIPLIERS]),
    )


def _hash_bands(signatures: np.ndarray, bands: int, rows_per_band: int) -> np.ndarray:
    """Hash each band of each column of ``signatures`` into a flat array in band-major order."""
    band_keys = np.arange(bands, dtype=np.uint64)[:, None] << 32
    for row in range(rows_per_band):
        band_keys = (
            band_keys + signatures[row * bands : (row + 1) * bands]
        ) * GOLDEN_GAMMA
    return band_keys.reshape(-1)
