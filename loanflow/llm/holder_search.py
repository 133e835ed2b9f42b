"""Match each seed against all its earlier occurrences without materializing the pairs.

A *probe* is a seed occurrence whose source is being looked up; a *holder* is an occurrence of the
same seed in an earlier document. Their contexts are compared with each word encoded as one byte.
Equal words have equal codes, so this prefilter has no false negatives. The few holders that pass
are aligned on their actual words afterwards.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.arrays import distinct, mark_run_starts
from loanflow.llm.frames import Columns, Texts, rows_to_columns, map_batches, map_texts
from loanflow.llm.seed_extension import PassageRule
from loanflow.llm.words import NON_SPACE, Words
from loanflow.sources.storage import (
    release_shuffles,
    materialize_to_parquet,
    temporary_tables,
)

# A frequent seed's holders are hashed into blocks of about this size; probes go to every block.
BLOCK_HOLDERS = 4096
_PROBE_BATCH_SIZE = 128
_HOLDER_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192
_CANDIDATE_COLUMNS = ("doc_id", "start", "source_id", "source_start")


class _CandidatePairs(NamedTuple):
    """Probe-holder pairs. ``passed``, indexed by ``probes``, counts the matches emitted so far."""

    places: np.ndarray
    own: np.ndarray
    source: np.ndarray
    probes: np.ndarray
    passed: np.ndarray


def encode_texts(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each ``doc_id`` with the one-byte word ``codes`` that contexts are sliced from."""
    return map_texts(docs, partial(_encode_padded_words, rule.margin), "codes binary")


def likely_sources(
    codes: DataFrame,
    seeds: DataFrame,
    probes: DataFrame,
    rule: PassageRule,
    wanted: int,
) -> DataFrame:
    """Find, per probe and block, the first ``wanted`` holders likely to share a passage.

    ``codes`` comes from ``encode_texts``. ``seeds`` and ``probes`` have ``key``, ``doc_id`` and
    ``start`` columns. Returns a materialized table of the probe's ``doc_id`` and ``start``, with
    ``source_id`` and ``source_start``. A probe with fewer than ``wanted`` rows has been compared
    with every earlier holder.
    """
    with temporary_tables(codes.sparkSession) as materialize:
        last_probes = materialize(
            probes.groupBy("key").agg(F.max("doc_id").alias("last"))
        )
        holders = materialize(
            seeds.join(last_probes, "key").filter("doc_id < last").drop("last")
        )
        block_count = F.ceil(F.count("*") / BLOCK_HOLDERS).alias("blocks")
        layout = materialize(
            holders.groupBy("key").agg(F.min("doc_id").alias("first"), block_count)
        )
        release_shuffles(codes.sparkSession)
        block_rows = _build_block_rows(codes, holders, probes, layout, rule)
        schema = ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
        return materialize_to_parquet(
            map_batches(block_rows, partial(_search_partition, rule, wanted), schema)
        )


def _build_block_rows(
    codes: DataFrame,
    holders: DataFrame,
    probes: DataFrame,
    layout: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Attach contexts, partition by block, and sort each block's holders before its probes."""
    rows = holders.withColumn("probes", F.lit(False))
    rows = rows.unionByName(probes.withColumn("probes", F.lit(True))).join(
        layout, "key"
    )
    rows = (
        rows.filter("NOT probes OR doc_id > first")
        .drop("first")
        .repartition("doc_id")
        .distinct()
    )
    block_rows = rows.join(codes.hint("merge"), "doc_id").selectExpr(
        "key",
        "explode(if(probes, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id, start), blocks))))"
        " AS block",
        "probes",
        "doc_id",
        "start",
        f"substring(codes, int(start) + 1, {rule.context_words}) AS context",
    )
    # A small partition can produce many pairs, so Spark must not coalesce partitions by size.
    num_partitions = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return block_rows.repartition(num_partitions, "key", "block").sortWithinPartitions(
        *block_rows.columns[:-1]
    )


def _encode_padded_words(margin: int, texts: Texts) -> Columns:
    words = Words(texts, NON_SPACE)
    padding = bytes(margin)
    codes = (words.hashes % 255 + 1).astype(np.uint8).tobytes()
    return {
        "codes": [
            padding + codes[words.of_text(i)] + padding for i in range(len(texts))
        ]
    }


def _search_partition(
    rule: PassageRule, wanted: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunks in _batch_pairs(_generate_candidate_pairs(rule, wanted, batches)):
        positions, probe_contexts, source_contexts, probe_indices = map(
            np.concatenate, list(zip(*chunks))[:-1]
        )
        chunk_indices = np.repeat(
            np.arange(len(chunks)), [len(chunk.probes) for chunk in chunks]
        )
        rows = []
        for pair in rule.holds(probe_contexts, source_contexts):
            match_counts = chunks[chunk_indices[pair]].passed
            if match_counts[probe_indices[pair]] < wanted:
                match_counts[probe_indices[pair]] += 1
                rows.append(positions[pair].tolist())
        yield rows_to_columns(_CANDIDATE_COLUMNS, rows)


def _batch_pairs(chunks: Iterable[_CandidatePairs]) -> Iterator[list[_CandidatePairs]]:
    buffer, pair_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        pair_count += len(chunk.probes)
        if pair_count >= _PAIR_BATCH_SIZE:
            yield buffer
            buffer, pair_count = [], 0
    if buffer:
        yield buffer


def _hash_gram_occurrences(grams: np.ndarray, margin: int) -> np.ndarray:
    """Hash each n-gram with its side of the seed and its occurrence index there; 0 stays 0.

    A repeated word then counts only as often as it occurs on the same side of both contexts.
    """
    tokens = []
    for side, side_grams in enumerate((grams[:, :margin], grams[:, margin:])):
        side_grams, positions = np.sort(side_grams.astype(np.uint32)), np.arange(
            side_grams.shape[1], dtype=np.uint32
        )
        run_starts = np.maximum.accumulate(
            mark_run_starts(side_grams.ravel()).reshape(side_grams.shape) * positions,
            axis=1,
        )
        hashes = (
            side_grams + (2 * (positions - run_starts) + side) * 40503
        ) % 65535 + 1
        tokens.append(hashes.astype(np.uint16) * (side_grams != 0))
    return np.hstack(tokens)


def _iter_probe_holder_batches(
    margin: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[list, list]]:
    """Yield each batch of probes with the holders of its block.

    Both are lists of arrays: positions, contexts, bigram hashes and word hashes.
    """
    current_block, holder_columns = None, []
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        blocks = batch["block"].to_numpy()
        is_probe = batch["probes"].to_numpy(zero_copy_only=False)
        positions = np.column_stack(
            [batch["doc_id"].to_numpy(), batch["start"].to_numpy()]
        )
        contexts = np.frombuffer(b"".join(batch["context"].to_numpy(False)), np.uint8)
        contexts = contexts.reshape(len(batch), -1)
        bigrams = contexts[:, :-1].astype(np.uint16) << 8 | contexts[:, 1:]
        columns = (
            positions,
            contexts,
            _hash_gram_occurrences(bigrams, margin),
            _hash_gram_occurrences(contexts, margin),
        )
        run_starts = np.flatnonzero(
            mark_run_starts(keys) | mark_run_starts(blocks) | mark_run_starts(is_probe)
        )
        for start, end in pairwise([*run_starts.tolist(), len(batch)]):
            if current_block != (keys[start], blocks[start]):
                current_block = (keys[start], blocks[start])
                holder_columns = []
            if not is_probe[start]:
                run_columns = [column[start:end] for column in columns]
                holder_columns = (
                    list(map(np.concatenate, zip(holder_columns, run_columns)))
                    if holder_columns
                    else run_columns
                )
            elif holder_columns:
                for probe_start in range(start, end, _PROBE_BATCH_SIZE):
                    probe_end = min(probe_start + _PROBE_BATCH_SIZE, end)
                    yield [
                        column[probe_start:probe_end] for column in columns
                    ], holder_columns


def _make_overlap_counter(
    probe_tokens: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that counts the shared tokens of every holder-probe pair."""
    token_index = np.zeros(1 << 16, np.uint16)
    tokens = distinct(np.append(probe_tokens, np.uint32(0)))
    token_index[tokens] = np.arange(len(tokens))
    has_token = np.zeros((len(tokens), len(probe_tokens)), np.uint8)
    count_dtype = np.min_scalar_type(probe_tokens.shape[1])
    has_token[token_index.take(probe_tokens.T), np.arange(len(probe_tokens))] = (
        probe_tokens.T != 0
    )
    return lambda source_tokens: has_token.take(
        token_index.take(source_tokens.T), axis=0
    ).sum(0, dtype=count_dtype)


def _generate_candidate_pairs(
    rule: PassageRule, wanted: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_CandidatePairs]:
    """Pair probes, in order, with earlier holders that share enough bigrams and words."""
    for (
        probe_positions,
        probe_contexts,
        probe_bigrams,
        probe_words,
    ), holder_columns in _iter_probe_holder_batches(rule.margin, batches):
        source_positions, source_contexts, source_bigrams, source_words = holder_columns
        count_shared_bigrams = _make_overlap_counter(probe_bigrams)
        count_shared_words = None
        match_counts = np.zeros(len(probe_positions), int)
        for offset in range(
            0,
            source_positions[:, 0].searchsorted(probe_positions[-1, 0]),
            _HOLDER_BATCH_SIZE,
        ):
            holder_slice = slice(offset, offset + _HOLDER_BATCH_SIZE)
            is_similar = (
                count_shared_bigrams(source_bigrams[holder_slice]) >= rule.common_pairs
            )
            if not is_similar.any():
                continue
            count_shared_words = count_shared_words or _make_overlap_counter(
                probe_words
            )
            is_similar &= (
                count_shared_words(source_words[holder_slice]) >= rule.common_words
            )
            holders, probes = is_similar.nonzero()
            is_eligible = (
                source_positions[offset + holders, 0] < probe_positions[probes, 0]
            ) & (match_counts[probes] < wanted)
            holders = offset + holders[is_eligible]
            probes = probes[is_eligible]
            if len(holders):
                pair_positions = np.hstack(
                    [probe_positions[probes], source_positions[holders]]
                )
                yield _CandidatePairs(
                    pair_positions,
                    probe_contexts[probes],
                    source_contexts[holders],
                    probes,
                    match_counts,
                )
            if match_counts.min() >= wanted:
                break
