"""Buffering of a Python task's output until all its input has been consumed.

The Python worker and the JVM share one socket. If the worker writes output while tens of megabytes
of input are still pending, the buffers fill up in both directions and the connection can deadlock.
"""

import sys
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Buffered output spills to a temporary file once it exceeds this size.
MEMORY_BYTES = 32 << 20


def held_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all batches, then yield them unchanged."""
    with tempfile.SpooledTemporaryFile(MEMORY_BYTES) as file:
        batch_metadata = [
            (batch.schema, file.write(batch.serialize())) for batch in batches
        ]
        file.seek(0)
        for schema, num_bytes in batch_metadata:
            yield pa.ipc.read_record_batch(pa.py_buffer(file.read(num_bytes)), schema)


def held_back_arrays(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Buffer a UDF's output arrays using ``held_back``."""
    return (
        batch[0]
        for batch in held_back(pa.record_batch({"value": array}) for array in arrays)
    )
