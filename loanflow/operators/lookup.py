"""Many-to-one joins that handle key skew on the many side."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.sources.storage import checkpoint_dataframe

SALT_COLUMN = "_salt"
NUM_SALTS = 256
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20


def with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a salt in ``[0, NUM_SALTS)``, hashed from ``spread_by`` to be stable on task retries."""
    return df.withColumn(
        SALT_COLUMN, F.expr(f"pmod(xxhash64({', '.join(spread_by)}), {NUM_SALTS})")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on salted keys to spread skewed keys across tasks.

    ``lookup_df`` must have one row per key. Each lookup row is replicated only for the salts that
    occur with its key, so rare keys need just one copy.
    """
    salted_df = with_salt(df, spread_by)
    replicated_df = (
        salted_df.select(*keys, SALT_COLUMN).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table whose measured size determines the join strategy."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Checkpoint ``df`` and check its row count and size as text against broadcast limits."""
        df = checkpoint_dataframe(df)
        num_rows, num_bytes = df.selectExpr(
            "count(*)", "sum(octet_length(string(struct(*))))"
        ).first()
        return cls(
            df,
            is_small=num_rows <= BROADCAST_ROWS and (num_bytes or 0) <= BROADCAST_BYTES,
        )

    def reduced(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``transform``, which must not enlarge the table. Small tables avoid a shuffle."""
        df = self.table.coalesce(1) if self.is_small else self.table
        return type(self)(transform(df), self.is_small)

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str] = ("listing_id",),
    ) -> DataFrame:
        """Left join ``df`` to the lookup table, which must have one row per key."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(keys), "left")
        if df.isStreaming:
            # Skip salting: finding the salts in use would require a stream-stream self-join.
            return df.join(self.table, list(keys), "left")
        return salted_join(df, self.table, keys, spread_by)

    def prefilter(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Drop unmatched rows if the table can be broadcast; else keep all to avoid a shuffle."""
        if self.is_small:
            return df.join(
                F.broadcast(self.table.select(*keys)), list(keys), "left_semi"
            )
        return df

    def matching(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str] = ("listing_id",),
    ) -> DataFrame:
        """Return only the rows of ``df`` whose join key is in the lookup table."""
        if self.is_small:
            return self.prefilter(df, keys)
        return salted_join(df, self.table.select(*keys), keys, spread_by, "left_semi")
