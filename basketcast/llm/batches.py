"""Running NumPy and Arrow code inside tasks, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_text_udf(
    function: Callable[[bytes], object], text: Column, result_type: str
) -> Column:
    """``function`` of each text's UTF-8 bytes, moved in Arrow batches; a tuple gives a struct."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def over_batch(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py() or b"") for value in texts], arrow_type)

    return F.arrow_udf(over_batch, result_type)(text.cast("binary"))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches sorted by ``key`` anew: each has ``rows`` rows and the rest of its last group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        start = 0
        while start + rows < len(keys):
            end = int(np.searchsorted(keys, keys[start + rows - 1], side="right"))
            if end == len(keys):
                break
            yield pending.slice(start, end - start)
            start = end
        pending = pending.slice(start)
    if pending is not None and len(pending):
        yield pending


def changes(values: np.ndarray) -> np.ndarray:
    """True at the first value, and wherever a value differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def get_run_start_indices(begins: np.ndarray) -> np.ndarray:
    """For each place, the latest place up to it where ``begins`` is true."""
    return np.maximum.accumulate(np.arange(len(begins)) * begins)
