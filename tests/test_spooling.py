"""Tests that Python tasks buffer their output until all input has been consumed."""

import numpy as np
import pyarrow as pa
import pytest

from loanflow.ml import spooling
from loanflow.ml.blocks import transform_blocks, pack_blocks
from loanflow.ml.spooling import held_back, held_back_arrays


@pytest.mark.parametrize("memory_bytes", [1, 1 << 20])
def test_yields_results_unchanged_after_consuming_input(memory_bytes, monkeypatch):
    monkeypatch.setattr(spooling, "MEMORY_BYTES", memory_bytes)
    values = pa.array([[b"a", None], None, [], [b"bc"]])
    arrays = [values, values[:0], values[2:]]
    results = held_back_arrays(source := iter(arrays))
    assert next(results) == values and not list(source)
    assert list(results) == arrays[1:]
    assert not list(held_back([]))


def test_pack_and_transform_blocks_consume_input_before_yielding(spark, monkeypatch):
    loans, tasks = spark.range(1), []
    monkeypatch.setattr(
        type(loans), "mapInArrow", lambda df, task, _: tasks.append(task) or df
    )
    transform_blocks(
        pack_blocks(loans), lambda block: {"id": pa.array(-block["id"].to_numpy())}
    )
    batches = [
        pa.record_batch({"id": np.arange(n), "fitted": [True] * n}) for n in (1, 2, 3)
    ]
    for task in tasks:
        results = task(source := iter(batches))
        first_batch = next(results)
        assert not list(source)
        batches = [first_batch, *results]
    assert [batch["id"][0].as_py() for batch in batches] == [[0], [0, -1], [0, -1, -2]]
