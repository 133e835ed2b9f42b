"""DataFrame helpers shared by the text operators."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanflow.llm.arrays import mark_run_starts
from loanflow.operators.lookup import LookupTable
from loanflow.session import limit_arrow_batch_size
from loanflow.sources.storage import materialize_to_parquet

# Texts are processed in chunks of about this size to bound Python worker memory.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, which limits the row count in chunks of tiny texts.
_ROW_BYTES = 500
# Size, in 64-bit words, of the Bloom filter used when there are too many ids to broadcast.
FILTER_WORDS = 1 << 19

Texts = Sequence[bytes | None]
Columns = Mapping[str, Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns keyed by name."""
    _prepare_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame, func: Callable[[Texts], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of UTF-8 texts and return its columns along with ``doc_id``.

    ``func`` must either return one value per text, or include a ``row`` column with the index of
    the input text for each output row.
    """

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            columns = func(chunk["text"].to_pylist())
            ids = chunk["doc_id"]
            if "row" in columns:
                ids = ids.take(pa.array(columns["row"], pa.int64()))
            yield {"doc_id": ids, **columns}

    return map_batches(
        select_ids_and_bytes(docs), process_chunks, f"doc_id long, {schema}"
    )


def map_text_column(
    docs: DataFrame,
    func: Callable[..., Sequence],
    return_type: str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` to chunks of UTF-8 texts and ``extra_cols`` as a UDF of ``return_type``."""
    _prepare_workers(docs.sparkSession)
    arrow_type = ddl_to_arrow_schema(f"value {return_type}").types[0]

    @F.arrow_udf(return_type)
    def process_batch(rows: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.RecordBatch.from_struct_array(rows)])
        results = (
            func(*(column.to_pylist() for column in chunk.columns)) for chunk in chunks
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return process_batch(
        F.struct(F.col("text").cast("binary").alias("text"), *extra_cols)
    )


def select_ids_and_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary"), *extra_cols
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of at most ``CHUNK_BYTES`` plus one text."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        chunk_starts = np.flatnonzero(
            mark_run_starts(np.cumsum(row_sizes) // CHUNK_BYTES)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_to_columns(names: Sequence[str], rows: Sequence[tuple]) -> Columns:
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small. Larger tables are shuffled."""
    lookup = LookupTable.of(df)
    return F.broadcast(lookup.table) if lookup.is_small else lookup.table


def without_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or not in ``rejected`` (anti join)."""
    return _filter_by_ids(docs, rejected, "left_anti")


def with_ids(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``chosen`` (semi join)."""
    return _filter_by_ids(docs, chosen, "left_semi")


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Run an exact semi or anti join, shuffling only rows that pass a Bloom filter of the ids."""
    ids = LookupTable.of(ids_df.select("doc_id"))
    packed_df = docs.select("doc_id", F.struct("*").alias("row"))
    if ids.is_small:
        return packed_df.join(F.broadcast(ids.table), "doc_id", how).select("row.*")
    id_hash = "xxhash64(try_cast(doc_id AS long))"
    word_idx = F.expr(f"shiftrightunsigned({id_hash}, 18) % {FILTER_WORDS}").alias(
        "word"
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({id_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = materialize_to_parquet(
        ids.table.groupBy(word_idx).agg(F.expr(f"bit_or({mask}) AS bits"))
    )
    probe_df = packed_df.select("*", word_idx).join(
        F.broadcast(bloom_df), "word", "left"
    )
    might_contain = F.expr(f"(coalesce(bits, 0L) & ({mask})) = ({mask})")
    joined_df = (
        probe_df.where(might_contain)
        .join(ids.table.hint("merge"), "doc_id", how)
        .select("row")
    )
    if how == "left_anti":
        joined_df = probe_df.where(~might_contain).select("row").union(joined_df)
    return joined_df.select("row.*")


def passthrough_columns(docs: DataFrame, *excluded: str) -> list[Column]:
    """Unpack the columns of ``docs`` from the ``row`` struct, except those in ``excluded``."""
    return [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in excluded
    ]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping a row with the lexicographically greatest text.

    Rows with a null id are all kept. Only the ids are shuffled unless there are duplicates.
    """
    id_counts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = broadcast_if_small(id_counts.where("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    packed_df = docs.select("doc_id", F.struct("*").alias("row"))
    max_text_row = F.max_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
    deduped_df = (
        packed_df.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return (
        packed_df.join(duplicate_ids, "doc_id", "left_anti")
        .union(materialize_to_parquet(deduped_df))
        .select("row.*")
    )


def with_label(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join a 0/1 ``label`` from ``labels``, dropping rows without one. Conflicts resolve to 1."""
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = (
        int_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return df.join(broadcast_if_small(valid_labels), "doc_id")


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def sample_per_group(
    df: DataFrame, size: int, per: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Sample the ``size`` distinct rows with the lowest hash of ``keys`` for each non-null ``per``.

    Groups are counted and downsampled to about twice ``size`` before sorting, so even a heavily
    skewed group sends few rows to its task.
    """
    sample_key = uniform(*keys)
    counts = df.groupBy(per).agg(F.count("*").alias("group_rows"))
    sampled_df = df.join(broadcast_if_small(counts), per).where(
        sample_key * F.col("group_rows") < 2 * size + 50
    )
    rank = F.row_number().over(Window.partitionBy(per).orderBy(sample_key, *df.columns))
    ranked_df = sampled_df.select(*df.columns).distinct().withColumn("rank", rank)
    return ranked_df.where(F.col("rank") <= size).drop("rank")


def get_sampled_texts(docs: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return the lexicographically greatest text for each ``doc_id`` in a bounded ``sample_df``."""
    sample_ids = broadcast_if_small(sample_df.select("doc_id"))
    sampled_docs = docs.select("doc_id", "text").join(sample_ids, "doc_id", "left_semi")
    return sampled_docs.groupBy("doc_id").agg(F.max("text").alias("text"))


def _prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and add this package to the workers' ``PYTHONPATH``."""
    limit_arrow_batch_size(spark)
    worker_env = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, root])
