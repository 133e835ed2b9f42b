"""A merge-on-read Parquet table that applies each numbered change exactly once.

Each change is written to its own folder and is committed once Spark marks the write complete. A
change therefore writes only its own rows, interrupted writes are never visible, and replays of a
change number are skipped. Readers merge the folders by key. To limit the folder count, a write
periodically compacts the small folders before it; large, older folders are not rewritten.

Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanflow.operators.lookup import LookupTable
from loanflow.sources.schemas import Schema, to_ddl
from loanflow.sources.storage import list_complete_subfolders, get_folder_size_bytes

CHANGE_NO_COLUMN = "_change_no"
# Maximum number of keys to push down to the scan, which then skips pages with no matching key.
MAX_PUSHDOWN_KEYS = 10_000
PAGE_ROWS = 2000

MergeFunction = Callable[[DataFrame], DataFrame]


def append_only(rows: DataFrame) -> DataFrame:
    return rows


def replace_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the latest row for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(CHANGE_NO_COLUMN))
        )
        return rows.withColumn("_age", recency_rank).filter("_age = 1")

    return merge


def add_up_by(*keys: str) -> MergeFunction:
    """Return a merge function that sums the value columns for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [c for c in rows.columns if c not in (*keys, CHANGE_NO_COLUMN)]
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in value_columns))

    return merge


class _Part(NamedTuple):
    """A folder that holds the changes from ``first`` through ``number``."""

    number: int
    first: int
    name: str


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read Parquet table.

    ``sorted_by`` is an integer column that each file is sorted by, so ``read_around`` can skip pages.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    merge: MergeFunction = append_only
    sorted_by: str | None = None
    max_parts: int = 20

    def read(self) -> DataFrame:
        """Read the table as of its last committed change. The result is empty if there is none."""
        active_parts = _get_active_parts(self._parts())
        rows = self._rows(active_parts)
        return (
            self._merged(rows) if len(active_parts) > 1 else rows.drop(CHANGE_NO_COLUMN)
        )

    def read_around(self, keys: LookupTable) -> DataFrame:
        """Read a superset of the rows whose ``sorted_by`` value is in ``keys``.

        Small key sets are pushed down as a filter; larger ones fall back to a full scan.
        """
        key_values = (
            keys.table.select(self.sorted_by)
            .dropna()
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .toArrow()[0]
        )
        if len(key_values) > MAX_PUSHDOWN_KEYS:
            return self.read()
        key_literals = ", ".join(f"{key}L" for key in key_values.to_pylist())
        return self.read().filter(f"{self.sorted_by} IN ({key_literals or 'NULL'})")

    def last_change(self) -> int | None:
        return max((part.number for part in self._parts()), default=None)

    def has(self, change_no: int) -> bool:
        """Return whether the last committed change is ``change_no`` or later."""
        last_change_no = self.last_change()
        return last_change_no is not None and last_change_no >= change_no

    def upsert(self, change_no: int, rows: DataFrame) -> None:
        """Upsert ``rows`` (one per key) as ``change_no``, unless it or a later change is committed."""
        active_parts = _get_active_parts(self._parts())
        if active_parts and change_no <= active_parts[-1].number:
            return
        first_no = change_no
        rows = rows.selectExpr(*self.schema, f"{change_no}L AS {CHANGE_NO_COLUMN}")
        if len(active_parts) >= self.max_parts and (
            to_compact := self._worth_merging(active_parts)
        ):
            compacted = self._merged(self._rows(to_compact).unionByName(rows))
            first_no = to_compact[0].first
            rows = compacted.selectExpr("*", f"{change_no}L AS {CHANGE_NO_COLUMN}")
        if self.sorted_by:
            writer = rows.sortWithinPartitions(self.sorted_by).write
            writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        else:
            writer = rows.write
        writer.parquet(
            f"{self.folder}/{change_no:010}-{first_no:010}-{uuid.uuid4().hex}"
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by compaction. A retention job may delete them."""
        parts = self._parts()
        return [
            f"{self.folder}/{part.name}"
            for part in sorted(set(parts) - set(_get_active_parts(parts)))
        ]

    def _worth_merging(self, active_parts: list[_Part]) -> list[_Part]:
        """Select the most recent parts for compaction.

        Selection stops before a part more than twice the combined size of all newer parts, so each
        row is rewritten a logarithmic number of times. The initial load of an append-only table is
        never rewritten, since later changes never replace its rows.
        """
        candidates = active_parts[1:] if self.merge is append_only else active_parts
        to_compact, total_bytes = [], 0
        for part in reversed(candidates):
            part_bytes = get_folder_size_bytes(self.spark, f"{self.folder}/{part.name}")
            if to_compact and part_bytes > 2 * total_bytes:
                break
            to_compact.insert(0, part)
            total_bytes += part_bytes
        return to_compact if len(to_compact) > 1 else []

    def _parts(self) -> list[_Part]:
        parts_by_change_no = {}
        for name in list_complete_subfolders(self.spark, self.folder):
            change_no, first_no, _ = name.split("-")
            parts_by_change_no.setdefault(
                change_no, _Part(int(change_no), int(first_no), name)
            )
        return sorted(parts_by_change_no.values())

    def _rows(self, parts: list[_Part]) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**self.schema, CHANGE_NO_COLUMN: "bigint"})
        )
        return reader.parquet(*(f"{self.folder}/{part.name}" for part in parts))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows).selectExpr(*self.schema)


def _get_active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the parts that have not been superseded by compaction."""
    active_parts = []
    for part in reversed(parts):
        if not active_parts or part.number < active_parts[0].first:
            active_parts.insert(0, part)
    return active_parts
