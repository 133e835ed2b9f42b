"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Seeds are the winnowed ``SEED_WORDS``-grams of each text. A shared seed is matched only to its first
occurrence, so a passage in a million documents produces a million matches rather than all pairs.
Matches between a document and a source are chained, and each chain is aligned word by word.

A passage's seeds can match short fragments in even earlier documents instead of its true source.
Densely seeded spans without an exact match are therefore reseeded with every window of
``min_words`` words, which guarantees that all exact duplicates are found.

These two passes handle most duplicates cheaply. The remaining words are split into seeds short
enough that at least one survives the allowed edits. Each seed is extended against the earlier
documents containing it until a passage is found or the candidates are exhausted. Passage length is
checked only after alignment. This pass is quadratic in a phrase's document frequency and runs in
bounded blocks. The seeds and their contexts are many times larger than the texts, so they are
processed one shard at a time, with cleanup between shards.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.llm.arrays import distinct, mark_run_starts
from loanflow.llm.chaining import MAX_GAP, Match, align, extract_chains, merge_seeds
from loanflow.llm.frames import (
    Columns,
    Texts,
    rows_to_columns,
    select_ids_and_bytes,
    broadcast_if_small,
    map_batches,
    map_texts,
    deduplicate_by_id,
    iter_text_chunks,
)
from loanflow.llm.holder_search import encode_texts, likely_sources
from loanflow.llm.repeated_keys import find_repeated_keys
from loanflow.llm.seed_extension import PassageRule
from loanflow.llm.words import NON_SPACE, Words
from loanflow.sources.storage import (
    release_shuffles,
    materialize_to_parquet,
    temporary_tables,
)

SEED_WORDS = 8
# Winnowing selects a seed from every window of this many consecutive k-mers.
WINNOW_WINDOW_SIZE = 8
# Approximate words per shard of short seeds. Each shard scans all texts, so the count is capped.
SHARE_WORDS = 20_000_000
MAX_SHARES = 12
_BYTES_PER_SEED = 28
_BYTES_PER_WORD = 6
# A passage is often followed by one edit and one matching word purely by chance.
_CHANCE_MATCH_WORDS = 2
_PASSAGE_COLUMNS = (
    "doc_id",
    "start_word",
    "end_word",
    "source_id",
    "source_start",
    "source_end",
    "edits",
)
_PASSAGE_SCHEMA = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, identity: float = 0.8
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in a document with a lower id.

    In each row, words ``start_word:end_word`` of ``doc_id`` match ``source_start:source_end`` of
    ``source_id`` with ``edits`` substitutions, insertions or deletions, at most ``1 - identity`` of
    the length. Passages may overlap. Words are runs of non-space characters, with A-Z lowercased.

    Repeats within a document are ignored. Null or empty texts and rows with a null id produce no
    passages. Rows are deduplicated by id, keeping the lexicographically greatest text.
    """
    return _find_passages(
        deduplicate_by_id(select_ids_and_bytes(docs)), min_words, identity
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, identity: float = 0.8
) -> DataFrame:
    """Remove the passages reported by ``find_repeated_passages``, keeping the first occurrence.

    Returns ``doc_id``, ``n_words`` before removal, ``n_removed_words``, ``removed_spans`` as pairs
    of word positions, their ``source_ids``, and the remaining ``text``. Texts without repeated
    passages are unchanged.
    """
    docs = deduplicate_by_id(select_ids_and_bytes(docs))
    removals = (
        _find_passages(docs, min_words, identity)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.array("start_word", "end_word")).alias("spans"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
    )
    schema = (
        "doc_id long, n_words long, n_removed_words long, removed_spans array<array<long>>,"
        " source_ids array<long>, text binary"
    )
    cleaned = map_batches(
        docs.join(broadcast_if_small(removals), "doc_id", "left"), _remove_spans, schema
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _find_passages(docs: DataFrame, min_words: int, identity: float) -> DataFrame:
    if min_words < SEED_WORDS + WINNOW_WINDOW_SIZE - 1:
        raise ValueError(
            f"Passages need at least {SEED_WORDS + WINNOW_WINDOW_SIZE - 1} words to hold a seed"
        )
    docs = docs.filter("doc_id IS NOT NULL")
    rule = PassageRule(min_words, identity)
    text_bytes = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    seeds = find_repeated_keys(
        docs, _extract_short_seeds, ["doc_id", "start"], text_bytes // _BYTES_PER_SEED
    )
    schema = (
        "doc_id long, seeded array<array<long>>,"
        " chains array<struct<source_id: long, matches: array<array<long>>>>"
    )
    chained = materialize_to_parquet(
        map_batches(
            _find_seed_matches(seeds), partial(_chain_matches, min_words), schema
        )
    )
    candidates = chained.select("doc_id", F.inline("chains"))
    ids = chained.select("doc_id").union(candidates.select("source_id")).distinct()
    candidate_docs = materialize_to_parquet(
        docs.join(broadcast_if_small(ids), "doc_id", "left_semi")
    )

    schema = f"{_PASSAGE_SCHEMA}, verbatim array<array<long>>"
    aligner = partial(_align_chains, rule)
    aligned = materialize_to_parquet(
        map_batches(_with_segments(candidates, candidate_docs), aligner, schema)
    )
    verbatim = materialize_to_parquet(
        _find_remaining_verbatim_passages(candidate_docs, chained, aligned, min_words)
    )
    passages = aligned.drop("verbatim").union(verbatim)
    return _add_uncovered_passages(docs, passages, rule, text_bytes // _BYTES_PER_WORD)


def _extract_short_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(batches):
        words = Words(chunk["text"].to_pylist(), NON_SPACE)
        starts, hashes = words.windows(SEED_WORDS)
        is_seed = _winnow_hashes(hashes, words.owners[starts])
        yield _build_seed_entries(chunk, words, starts[is_seed], hashes[is_seed])


def _winnow_hashes(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Mark the minimum of every ``WINNOW_WINDOW_SIZE`` consecutive hashes within a text."""
    n_windows = max(len(hashes) - WINNOW_WINDOW_SIZE + 1, 0)
    shifted = [
        hashes[offset : offset + n_windows] for offset in range(WINNOW_WINDOW_SIZE)
    ]
    window_min = np.minimum.reduce(shifted)
    in_same_text = text_indices[:n_windows] == text_indices[WINNOW_WINDOW_SIZE - 1 :]
    is_seed = np.zeros(len(hashes), bool)
    for offset, values in enumerate(shifted):
        is_seed[offset : offset + n_windows] |= (values == window_min) & in_same_text
    return is_seed


def _build_seed_entries(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    text_indices = words.owners[starts]
    ids = chunk["doc_id"].to_numpy()[text_indices]
    return np.stack([keys.view(np.int64), ids, starts - words.bounds[text_indices]])


def _find_seed_matches(seeds: DataFrame) -> DataFrame:
    """Join each shared seed to its first occurrence and group the matches by document.

    Both sides of the join are plain shuffles, so Spark can split partitions skewed by a hot seed.
    """
    seeds = materialize_to_parquet(seeds)
    occurrence = F.struct(
        F.col("doc_id").alias("source_id"), F.col("start").alias("source_start")
    )
    first_occurrences = seeds.groupBy("key").agg(
        F.min(occurrence).alias("first"), F.max("doc_id").alias("last")
    )
    first_occurrences = materialize_to_parquet(
        first_occurrences.filter("first.source_id < last").select("key", "first.*")
    )
    match = F.struct("source_id", "start", "source_start")
    return (
        seeds.join(first_occurrences, "key")
        .groupBy("doc_id")
        .agg(F.collect_list(match).alias("matches"))
    )


def _iter_document_matches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, list[np.ndarray]]]:
    for doc_id, matches in zip(batch["doc_id"].to_pylist(), batch["matches"]):
        yield doc_id, [field.to_numpy() for field in matches.values.flatten()]


def _group_matches_by_source(
    doc_id: int, matches: list[np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    order = np.lexsort((matches[1], matches[0]))
    source_ids, starts, source_starts = (field[order] for field in matches)
    for first, end in pairwise(
        [*np.flatnonzero(mark_run_starts(source_ids)), len(source_ids)]
    ):
        if source_ids[first] != doc_id:
            yield source_ids[first], starts[first:end], source_starts[first:end]


def _chain_matches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each document's long chains and the contiguous spans covered by shared seeds.

    Words in shorter chains are aligned later by ``_add_uncovered_passages``.
    """
    for batch in batches:
        rows = []
        for doc_id, matches in _iter_document_matches(batch):
            chains = []
            for source_id, starts, source_starts in _group_matches_by_source(
                doc_id, matches
            ):
                if 2 * (starts[-1] + SEED_WORDS - starts[0]) < min_words:
                    continue
                # Deduplicate consecutive matches to one source position, caused by a repeated word.
                is_run_start = mark_run_starts(source_starts)
                merged = merge_seeds(
                    starts[is_run_start], source_starts[is_run_start], SEED_WORDS
                )
                chains += [
                    {"source_id": source_id, "matches": chain}
                    for chain in extract_chains(merged, slack=SEED_WORDS - 1)
                    if 2 * (chain[-1].end - chain[0].start) >= min_words
                ]
            starts = distinct(matches[1])
            seeded_spans = [
                (
                    max(run.start - WINNOW_WINDOW_SIZE + 1, 0),
                    run.end + WINNOW_WINDOW_SIZE - 1,
                )
                for run in merge_seeds(starts, starts, SEED_WORDS)
                if run.length + 2 * (WINNOW_WINDOW_SIZE - 1) >= min_words
            ]
            if chains or seeded_spans:
                rows.append((doc_id, seeded_spans, chains))
        yield rows_to_columns(("doc_id", "seeded", "chains"), rows)


def _with_segments(
    candidates: DataFrame, docs: DataFrame, margin: int = MAX_GAP
) -> DataFrame:
    """Add the source and document segments around each chain, encoded as four bytes per word."""
    for join_key, side, name in (("source_id", 1, "source"), ("doc_id", 0, "own")):
        candidate_docs = docs.join(
            broadcast_if_small(
                candidates.selectExpr(f"{join_key} AS doc_id").distinct()
            ),
            "doc_id",
        )
        encoded_docs = map_texts(
            candidate_docs, _encode_words, "codes binary"
        ).withColumnRenamed("doc_id", join_key)
        first = F.col("matches")[0]
        last = F.element_at("matches", -1)
        start = F.greatest(first[side] - margin, F.lit(0))
        length = last[side] + last[2] + margin - start
        segment = F.substring(
            "codes", (4 * start + 1).cast("int"), (4 * length).cast("int")
        )
        candidates = candidates.join(encoded_docs, join_key).withColumns(
            {name: segment, f"{name}_offset": start}
        )
        candidates = materialize_to_parquet(candidates.drop("codes"))
    return candidates


def _encode_words(texts: Texts) -> Columns:
    words = Words(texts, NON_SPACE)
    codes = words.hashes.astype(np.uint32)
    return {
        "codes": [
            codes[words.of_text(text_idx)].tobytes() for text_idx in range(len(texts))
        ]
    }


def _align_chains(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    min_words = rule.min_words
    seed_words = rule.seed_words
    for batch in batches:
        rows, boundary_seeds, bounds = [], [], []
        for candidate in batch.to_pylist():
            doc_offset, source_offset = (
                candidate["own_offset"],
                candidate["source_offset"],
            )
            doc_codes, source_codes = (
                np.frombuffer(candidate[s], np.uint32).tolist()
                for s in ("own", "source")
            )
            chain = [
                Match(a - doc_offset, b - source_offset, length)
                for a, b, length in candidate["matches"]
            ]
            for matches, edits in align(doc_codes, source_codes, chain):
                start = doc_offset + matches[0].start
                end = doc_offset + matches[-1].end
                if end - start < min_words or edits > rule.allowed_edits(end - start):
                    continue
                source_span = (
                    source_offset + matches[0].source_start,
                    source_offset + matches[-1].source_end,
                )
                verbatim_spans = [
                    (doc_offset + m.start, doc_offset + m.end)
                    for m in matches
                    if m.length >= min_words
                ]
                rows.append(
                    (
                        candidate["doc_id"],
                        start,
                        end,
                        candidate["source_id"],
                        *source_span,
                        edits,
                        verbatim_spans,
                    )
                )
                seeds = [match for match in matches if match.length >= seed_words]
                if seeds and end - start < len(doc_codes):
                    first, last = seeds[0], seeds[-1]
                    boundary_seeds.append(
                        (
                            candidate,
                            doc_offset + first.start,
                            source_offset + first.source_start,
                        )
                    )
                    boundary_seeds.append(
                        (
                            candidate,
                            doc_offset + last.end - seed_words,
                            source_offset + last.source_end - seed_words,
                        )
                    )
                    bounds += [
                        (start - _CHANCE_MATCH_WORDS, end + _CHANCE_MATCH_WORDS)
                    ] * 2
        # A cluster of edits ends a chain, but the duplicate passage may continue past it.
        for seed_idx, passage in _find_passages_around_seeds(rule, boundary_seeds):
            if passage[1] < bounds[seed_idx][0] or passage[2] > bounds[seed_idx][1]:
                rows.append((*passage, []))
        yield rows_to_columns((*_PASSAGE_COLUMNS, "verbatim"), rows)


def _find_remaining_verbatim_passages(
    docs: DataFrame, chained: DataFrame, aligned: DataFrame, window_size: int
) -> DataFrame:
    """Find exact duplicates in seeded windows that no verbatim match covers yet."""
    verbatim = F.flatten(F.collect_list("verbatim")).alias("verbatim")
    verbatim_spans = aligned.groupBy("doc_id").agg(verbatim)
    seeded_spans = chained.filter("size(seeded) > 0").select("doc_id", "seeded")
    total_length = seeded_spans.selectExpr("explode(seeded) AS span").selectExpr(
        "sum(span[1] - span[0])"
    )
    docs = docs.join(
        broadcast_if_small(seeded_spans.join(verbatim_spans, "doc_id", "left")),
        "doc_id",
    )

    def extract_long_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            words = Words(chunk["text"].to_pylist(), NON_SPACE)
            is_uncovered = np.zeros(len(words.starts), bool)
            for column, value in (("seeded", True), ("verbatim", False)):
                for text_idx, spans in enumerate(chunk[column].to_pylist()):
                    for start, end in spans or ():
                        is_uncovered[words.of_text(text_idx)][
                            start : max(end - window_size + 1, 0)
                        ] = value
            starts, hashes = words.windows(window_size)
            yield _build_seed_entries(
                chunk, words, starts[is_uncovered[starts]], hashes[is_uncovered[starts]]
            )

    def build_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = [
                (
                    doc_id,
                    run.start,
                    run.end,
                    source_id,
                    run.source_start,
                    run.source_end,
                    0,
                )
                for doc_id, matches in _iter_document_matches(batch)
                for source_id, starts, source_starts in _group_matches_by_source(
                    doc_id, matches
                )
                for run in merge_seeds(starts, source_starts, window_size)
            ]
            yield rows_to_columns(_PASSAGE_COLUMNS, rows)

    seeds = find_repeated_keys(
        docs, extract_long_seeds, ["doc_id", "start"], total_length.first()[0] or 0
    )
    return map_batches(_find_seed_matches(seeds), build_passages, _PASSAGE_SCHEMA)


def _add_uncovered_passages(
    docs: DataFrame, passages: DataFrame, rule: PassageRule, n_words: int
) -> DataFrame:
    """Add to ``passages`` by extending uncovered seeds against any earlier document with them."""
    spark, seed_words, max_candidates = docs.sparkSession, rule.seed_words, 2
    n_shards = min(n_words // SHARE_WORDS + 1, MAX_SHARES)

    def with_spans(df: DataFrame, known_passages: DataFrame) -> DataFrame:
        spans = F.collect_set(F.array("start_word", "end_word")).alias("spans")
        return df.join(
            broadcast_if_small(known_passages.groupBy("doc_id").agg(spans)),
            "doc_id",
            "left",
        )

    def extract_shard_seeds(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            words = Words(chunk["text"].to_pylist(), NON_SPACE)
            is_uncovered = np.ones(len(words.starts), bool)
            for text_idx, spans in enumerate(chunk["spans"].to_pylist()):
                for start, end in _merge_spans(spans or ()):
                    is_uncovered[words.of_text(text_idx)][
                        start : end - seed_words + 1
                    ] = False
            starts, hashes = words.windows(seed_words)
            in_shard = hashes % n_shards == shard
            starts = starts[in_shard]
            hashes = hashes[in_shard]
            entries = _build_seed_entries(chunk, words, starts, hashes)
            yield np.vstack(
                [entries, is_uncovered[starts] & (entries[2] % seed_words == 0)]
            )

    def search_shard(shard: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return a shard's candidate sources, its unfinished probes, and those probes' seeds."""
        release_shuffles(spark)
        extract_seeds = partial(extract_shard_seeds, shard)
        fields = ["doc_id", "start", "probes"]
        with temporary_tables(spark) as materialize:
            seeds = materialize(
                find_repeated_keys(
                    docs_with_spans, extract_seeds, fields, n_words // n_shards
                )
            )
            seeds, probes = seeds.drop("probes"), seeds.filter("probes = 1").drop(
                "probes"
            )
            candidates = likely_sources(
                encoded_docs, seeds, probes, rule, max_candidates
            )
            probes = materialize_to_parquet(
                _semi_join(probes, _find_unfinished_probes(candidates, max_candidates))
            )
            return (
                candidates,
                probes,
                materialize_to_parquet(
                    _semi_join(seeds, probes.select("key").distinct())
                ),
            )

    docs_with_spans = with_spans(docs, passages)
    encoded_docs = materialize_to_parquet(encode_texts(docs, rule))
    shard_results = [search_shard(shard) for shard in range(n_shards)]
    candidates, probes, seeds = (
        reduce(DataFrame.unionByName, parts) for parts in zip(*shard_results)
    )
    matches_expr = f"array(array(start, source_start, {seed_words})) AS matches"
    is_covered = (
        f"exists(spans, span -> span[0] <= start AND start + {seed_words} <= span[1])"
    )
    while not candidates.isEmpty():
        release_shuffles(spark)
        segments = _with_segments(
            candidates.selectExpr("doc_id", "source_id", matches_expr),
            docs,
            rule.margin,
        )
        extended = map_batches(
            segments, partial(_extend_candidates, rule), f"seed long, {_PASSAGE_SCHEMA}"
        )
        source_rank = F.rank().over(
            Window.partitionBy("doc_id", "seed").orderBy("source_id")
        )
        extended = extended.withColumn("rank", source_rank).filter("rank = 1")
        extended = materialize_to_parquet(extended.select(*_PASSAGE_COLUMNS).distinct())
        passages = passages.union(extended)
        unfinished = with_spans(
            _find_unfinished_probes(candidates, max_candidates), extended
        )
        unfinished = unfinished.filter(f"{is_covered} IS NOT TRUE").drop("spans")
        probes, max_candidates = _semi_join(probes, unfinished), 16 * max_candidates
        if probes.isEmpty():
            break
        candidates = likely_sources(encoded_docs, seeds, probes, rule, max_candidates)
    return passages.distinct()


def _find_unfinished_probes(candidates: DataFrame, max_candidates: int) -> DataFrame:
    """Return probes that hit the candidate limit and may have earlier documents left to check."""
    return (
        candidates.groupBy("doc_id", "start")
        .count()
        .filter(F.col("count") >= max_candidates)
        .drop("count")
    )


def _semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def _extend_candidates(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        seeds = [
            (candidate, *candidate["matches"][0][:2]) for candidate in batch.to_pylist()
        ]
        rows = [
            (seeds[seed_idx][1], *passage)
            for seed_idx, passage in _find_passages_around_seeds(rule, seeds)
        ]
        yield rows_to_columns(("seed", *_PASSAGE_COLUMNS), rows)


def _find_passages_around_seeds(
    rule: PassageRule, seeds: list[tuple[dict, int, int]]
) -> Iterator[tuple[int, tuple]]:
    """Yield (seed index, passage) for seeds given as (candidate, doc position, source position)."""
    contexts = np.zeros((2, len(seeds), rule.context_words), np.int64)
    for seed_idx, (candidate, *positions) in enumerate(seeds):
        for context, name, position in zip(
            contexts[:, seed_idx], ("own", "source"), positions
        ):
            context_start = position - candidate[f"{name}_offset"] - rule.margin
            codes = np.frombuffer(candidate[name], np.uint32)[
                max(context_start, 0) : context_start + len(context)
            ]
            context[max(-context_start, 0) :][: len(codes)] = codes.astype(np.int64) + 1
    for seed_idx, start, end, source_start, source_end, edits in rule.passages(
        *contexts
    ):
        candidate, doc_position, source_position = seeds[seed_idx]
        source_span = (
            candidate["source_id"],
            source_position + source_start,
            source_position + source_end,
        )
        yield seed_idx, (
            candidate["doc_id"],
            doc_position + start,
            doc_position + end,
            *source_span,
            edits,
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"].to_pylist()
        words = Words(texts, NON_SPACE, lower_case=False)
        spans = [
            _merge_spans(doc_spans or ()) for doc_spans in chunk["spans"].to_pylist()
        ]
        for text_idx, doc_spans in enumerate(spans):
            if doc_spans:
                text = texts[text_idx]
                byte_offsets = np.append(
                    words.starts[words.of_text(text_idx)] - words.offsets[text_idx],
                    len(text),
                )
                boundaries = [0, *byte_offsets[np.ravel(doc_spans)], len(text)]
                texts[text_idx] = b"".join(
                    text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
                )
        yield {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed_words": [
                sum(end - start for start, end in doc_spans) for doc_spans in spans
            ],
            "removed_spans": spans,
            "source_ids": [ids or [] for ids in chunk["source_ids"].to_pylist()],
            "text": texts,
        }


def _merge_spans(spans: Sequence[list[int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
