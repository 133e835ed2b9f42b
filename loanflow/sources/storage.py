"""Access to the file system that all executors share."""

import gc
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which lies under ``spark.checkpoint.dir``.

    Only a local session may do without the setting, because it alone can share a temporary folder
    with its executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="loanflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that partitioning and row order survive executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage so that the result survives executor loss.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    return _write_and_reload(
        rows, f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_to_parquet`` whose tables are deleted on context exit."""
    folder = create_scratch_folder(spark, "tables")
    try:
        yield lambda rows: _write_and_reload(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up unreferenced shuffle files.

    Spark detects them only after a driver GC, which may otherwise not run for 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def publishing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path that is moved to ``<folder>/<name>`` if the block succeeds.

    The previous output stays in place until then. It is then archived in ``<folder>/_replaced``,
    so running against the wrong folder causes no data loss.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{folder}/_staging-{run_id}"
    target = f"{folder}/{name}"
    file_system, target_path = _resolve_hadoop_path(spark, target)
    try:
        yield f"{staging_dir}/{name}"
        if file_system.exists(target_path):
            _move(spark, target, f"{folder}/_replaced/{run_id}/{name}")
        _move(spark, f"{staging_dir}/{name}", target)
    finally:
        file_system.delete(_resolve_hadoop_path(spark, staging_dir)[1], True)


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or replace ``<folder>/<name>.parquet`` with ``rows`` and read it back."""
    with publishing(rows.sparkSession, folder, f"{name}.parquet") as path:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/{name}.parquet"
    )


def write_json_document(
    spark: SparkSession, folder: str, name: str, document: dict
) -> None:
    """Publish a small document, such as fitted parameters, as ``<folder>/<name>.json``."""
    with publishing(spark, folder, f"{name}.json") as path:
        spark.range(1, numPartitions=1).select(F.lit(json.dumps(document))).write.text(
            path
        )


def read_json_document(spark: SparkSession, folder: str, name: str) -> dict:
    return json.loads(spark.read.text(f"{folder}/{name}.json").first().value)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders of ``folder`` that have a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    markers = file_system.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    (file_system, src), (_, dst) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not (file_system.mkdirs(dst.getParent()) and file_system.rename(src, dst)):
        raise OSError(f"Could not move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
