"""An exact Jaccard self-join on word shingles, returned as connected components of documents.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. PartEnum signatures of the remaining documents are matched across the corpus. A document can only
   have a match if a quorum of its signatures occurs elsewhere; these are the candidates.
3. Candidates are partitioned into *families* that no link can cross, and families into blocks of
   bounded size.
4. Within a block, documents that share signatures are compared exactly, unless they are already
   connected. A group of near-duplicates therefore costs about one comparison per document, and
   pairs are never materialized.
5. A large family's most typical document, its *centre*, is replicated to all its blocks. Documents
   that do not connect to it, and are not ruled out by their own unique shingles, are compared
   against all other blocks.

Only step 5 can scale superlinearly. It does so when a very large family has many documents whose
similarity to each other is close to the threshold but which do not join the main component.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow.llm.components import connected_components
from loanflow.llm.frames import (
    Columns,
    Texts,
    select_ids_and_bytes,
    broadcast_if_small,
    map_texts,
    deduplicate_by_id,
    iter_text_chunks,
    with_ids,
    without_ids,
)
from loanflow.llm.partenum import PartEnum
from loanflow.llm.repeated_keys import find_repeated_keys
from loanflow.llm.set_blocks import SetBlock
from loanflow.llm.words import NON_SPACE, Words
from loanflow.operators.lookup import LookupTable
from loanflow.sources.storage import release_shuffles, materialize_to_parquet

# Average shingles per block. Each document counts as its size plus ``_DOCUMENT_OVERHEAD``.
BLOCK_SHINGLES = 250_000
_DOCUMENT_OVERHEAD = 100


def find_similarity_groups(
    docs: DataFrame, width: int = 5, threshold_pct: int = 75, count_links: bool = False
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, its component's smallest id.

    Words are runs of non-space characters, with A-Z lowercased. A document's set holds its distinct
    shingles of ``width`` words, or all its words as one shingle if there are fewer. Two documents
    are linked if their Jaccard similarity is at least ``threshold_pct`` percent.

    ``count_links`` adds ``n_links``, the exact number of other documents each one is linked to.
    Pairs are not materialized, but comparisons are quadratic in a family's number of distinct sets.

    A null or wordless text has an empty set and no links. The same holds for a row with a null id,
    whose component is null. Rows that share an id are deduplicated, keeping the greatest text.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return _compute_groups(docs, width, PartEnum(threshold_pct), count_links)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep the lowest-id document of each ``find_similarity_groups`` group, with all columns."""
    docs = deduplicate_by_id(docs)
    groups = _compute_groups(
        docs.select("doc_id", "text"), width, PartEnum(threshold_pct)
    )
    return without_ids(docs, groups.filter("component_id != doc_id"))


def _compute_groups(
    docs: DataFrame, width: int, scheme: PartEnum, count_links: bool = False
) -> DataFrame:
    digests = materialize_to_parquet(
        map_texts(
            docs, partial(_compute_set_digests, width), "n_shingles long, digest binary"
        )
    )
    linkable = digests.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicate_edges = materialize_to_parquet(_find_exact_duplicate_edges(linkable))
    unique_docs = without_ids(
        docs.filter("doc_id IS NOT NULL"), duplicate_edges.selectExpr("a AS doc_id")
    )
    shingle_count = linkable.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = with_ids(docs, _candidates(unique_docs, width, scheme, shingle_count))
    release_shuffles(docs.sparkSession)
    sets = materialize_to_parquet(
        map_texts(candidates, partial(_sets, width), "size long, shingles array<long>")
    )
    members = _assign_blocks(materialize_to_parquet(_families(sets, scheme)))
    release_shuffles(docs.sparkSession)
    roots = connected_components(
        duplicate_edges.unionByName(_find_similarity_edges(members, sets, scheme))
    )
    groups = digests.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    if not count_links:
        return groups
    link_counts = _count_links(members, sets, duplicate_edges, scheme)
    return groups.join(link_counts, "doc_id", "left").fillna(0, "n_links")


def _compute_set_digests(width: int, texts: Texts) -> Columns:
    sets = Words(texts, NON_SPACE).shingle_sets(width)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [blake2b(shingles, digest_size=16).digest() for shingles in sets],
    }


def _sets(width: int, texts: Texts) -> Columns:
    sets = [
        shingles.view(np.int64)
        for shingles in Words(texts, NON_SPACE).shingle_sets(width)
    ]
    return {"size": [len(shingles) for shingles in sets], "shingles": sets}


def _find_exact_duplicate_edges(digests: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the lowest-id document with the same shingle set."""
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("b"), F.count("*").alias("copies")
    )
    duplicate_lookup = LookupTable.of(digest_groups.filter("copies > 1").drop("copies"))
    matched = duplicate_lookup.attach(digests, ["digest"], spread_by=["doc_id"])
    return matched.filter("doc_id > b").selectExpr("doc_id AS a", "b")


def _candidates(
    docs: DataFrame, width: int, scheme: PartEnum, shingle_count: int
) -> DataFrame:
    """Return the ids of documents that share a quorum of signatures with other documents."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            sets = Words(chunk["text"].to_pylist(), NON_SPACE).shingle_sets(width)
            for doc_id, shingles in zip(chunk["doc_id"].to_pylist(), sets):
                for signatures, quorum in scheme.signatures(shingles):
                    matrix = np.empty((3, len(signatures)), np.int64)
                    matrix[0], matrix[1], matrix[2] = (
                        signatures.view(np.int64),
                        doc_id,
                        quorum,
                    )
                    yield matrix

    shared_signatures = find_repeated_keys(
        select_ids_and_bytes(docs), emit_signatures, ["doc_id", "quorum"], shingle_count
    )
    candidates = (
        shared_signatures.groupBy("doc_id", "quorum").count().filter("count >= quorum")
    )
    return materialize_to_parquet(candidates.select("doc_id"))


def _families(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``family``, ``size``, ``shared`` and ``typicality`` for each set that can still link.

    Linked sets share one of their rarest shingles, so families are built from those (prefix
    filtering). Shared signatures would not work: boilerplate would merge unrelated documents into
    one family. The join has a plain shuffle on both sides, which lets Spark split the skewed
    partition of a frequent shingle.
    """
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first_holder")
    )
    shared_postings = postings.join(
        materialize_to_parquet(doc_frequencies.filter("holders > 1")), "shingle"
    ).drop("shingle")
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "first_holder"
    )
    ranked = shared_postings.withColumn(
        "rank", F.row_number().over(frequency_window).cast("long")
    )
    is_rare = 100 * F.col("rank") >= scheme.percent * F.col("size")
    profiles = materialize_to_parquet(
        ranked.groupBy("doc_id", "size")
        .agg(
            F.count("*").alias("shared"),
            (F.sum("holders") / F.col("size")).alias("typicality"),
            F.collect_set(F.when(is_rare, F.col("first_holder"))).alias("relatives"),
        )
        .filter(F.size("relatives") > 0)
    )
    roots = connected_components(
        profiles.selectExpr("doc_id AS a", "explode(relatives) AS b")
    )
    return profiles.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        F.coalesce("root", "doc_id").alias("family"),
        "size",
        "shared",
        "typicality",
    )


def _required_block_count() -> Column:
    return F.ceil(F.sum(F.col("size") + _DOCUMENT_OVERHEAD) / BLOCK_SHINGLES)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Add each set's ``block``, and its family's ``blocks``, ``centre`` and ``smallest`` size."""
    layout = members.groupBy("family").agg(
        _required_block_count().alias("blocks"),
        F.max(F.struct("typicality", "doc_id")).doc_id.alias("centre"),
        F.min("size").alias("smallest"),
    )
    members = LookupTable.of(layout).attach(members, ["family"], spread_by=["doc_id"])
    return members.withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))


def _find_similarity_edges(
    members: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph."""
    assignments = members.selectExpr(
        "doc_id",
        "family",
        "explode(if(doc_id = centre, sequence(0, blocks - 1), array(block))) AS block",
        "0 AS visit",
        "doc_id AS label",
        "true AS probes",
    )
    intra_block_edges = materialize_to_parquet(_compare(assignments, sets, scheme))

    multi_block = members.filter("blocks > 1").join(
        intra_block_edges, F.col("doc_id") == F.col("a")
    )
    # The centre has one label per block, and all of them identify the family's main component.
    centre_labels = (
        multi_block.filter("doc_id = centre")
        .groupBy("family")
        .agg(F.collect_set("b").alias("own"))
    )
    main_lookup = LookupTable.of(
        centre_labels.selectExpr(
            "family", "explode(own) AS b", "array_min(own) AS main"
        )
    )
    if main_lookup.table.isEmpty():
        return intra_block_edges
    may_link = scheme.links(F.col("shared"), F.col("size"), F.col("smallest"))
    multi_block = main_lookup.attach(
        multi_block, ["family", "b"], spread_by=["doc_id"]
    ).withColumns(
        {"label": F.coalesce("main", "b"), "is_open": F.col("main").isNull() & may_link}
    )
    multi_block = materialize_to_parquet(multi_block.drop("a", "b", "main").distinct())
    probe_block_counts = (
        multi_block.filter("is_open")
        .groupBy("family")
        .agg(_required_block_count().alias("visits"))
    )
    multi_block = (
        LookupTable.of(probe_block_counts)
        .attach(multi_block, ["family"], spread_by=["doc_id"])
        .filter("visits > 0")
    )
    build_side = multi_block.selectExpr(
        "doc_id",
        "family",
        "block",
        "explode(sequence(0, visits - 1)) AS visit",
        "label",
        "false AS probes",
    )
    probe_side = multi_block.filter("is_open").selectExpr(
        "doc_id",
        "family",
        "explode(sequence(0, blocks - 1)) AS block",
        "pmod(xxhash64(doc_id), visits) AS visit",
        "label",
        "true AS probes",
    )
    return intra_block_edges.unionByName(
        _compare(build_side.unionByName(probe_side), sets, scheme)
    )


def _compare(seats: DataFrame, sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return each document ``a`` in ``seats`` with its component label ``b`` within its block."""

    def label_components(block: SetBlock, block_rows: pa.Table) -> Columns:
        probes = np.flatnonzero(block_rows["probes"].to_numpy())
        return {
            "a": block_rows["doc_id"],
            "b": block.connect(block_rows["label"].to_numpy(), probes),
        }

    return _map_blocks(seats, sets, scheme, label_components, "a long, b long")


def _count_links(
    members: DataFrame, sets: DataFrame, duplicate_edges: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return ``n_links`` per document. Documents without links may be omitted.

    Each pair of blocks in a family is compared in one task. A set is weighted by the number of
    documents that have it, and the task emits only a total per set.
    """

    def count_block_links(block: SetBlock, block_rows: pa.Table) -> Columns:
        totals = block.count_links(
            block_rows["weight"].to_numpy(), block_rows["side"].to_numpy()
        )
        return {"doc_id": block_rows["doc_id"], "n_links": totals}

    duplicate_counts = duplicate_edges.groupBy(F.col("b").alias("doc_id")).agg(
        F.count("*").alias("n_links")
    )
    block_pairs = members.join(duplicate_counts, "doc_id", "left").withColumn(
        "other", F.expr("explode(sequence(0, blocks - 1))")
    )
    assignments = block_pairs.selectExpr(
        "doc_id",
        "family",
        "least(block, other) AS block",
        "greatest(block, other) AS visit",
        "if(block = other, doc_id, block) AS side",
        "coalesce(n_links, 0) + 1 AS weight",
    )
    partial_counts = _map_blocks(
        assignments, sets, scheme, count_block_links, "doc_id long, n_links long"
    ).union(duplicate_counts)
    totals = partial_counts.groupBy(F.col("doc_id").alias("b")).agg(
        F.sum("n_links").alias("n_links")
    )
    totals = LookupTable.of(totals)
    duplicate_totals = totals.attach(duplicate_edges, ["b"], spread_by=["a"]).select(
        "a", "n_links"
    )
    return totals.table.union(duplicate_totals).toDF("doc_id", "n_links")


def _map_blocks(
    seats: DataFrame,
    sets: DataFrame,
    scheme: PartEnum,
    block_fn: Callable[[SetBlock, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``block_fn`` to the sets and rows of each ``family``, ``block`` and ``visit`` group.

    ``seats`` assigns documents to these groups.
    """

    def process_block(block_rows: pa.Table) -> pa.Table:
        shingles = [
            row.values.to_numpy().view(np.uint64) for row in block_rows["shingles"]
        ]
        return pa.table(block_fn(SetBlock(shingles, scheme), block_rows))

    rows = sets.select("doc_id", "shingles").join(broadcast_if_small(seats), "doc_id")
    return rows.groupBy("family", "block", "visit").applyInArrow(process_block, schema)
