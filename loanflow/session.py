"""Helpers for creating a SparkSession and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column more than doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature and model plans generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
ARROW_BATCH_BYTES = 4 << 20


def create_session(
    app_name: str = "loanflow", settings: dict | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. Set the master and resources via ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless it is already configured.

    Each task holds several copies of a batch outside the JVM heap, at 64 MB each by default.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 10
) -> list[T]:
    """Run independent jobs concurrently to use cores that would otherwise be idle.

    Results are returned in the order of ``jobs``. The jobs inherit the caller's job group and tags,
    so cancelling by group or tag cancels them all.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
