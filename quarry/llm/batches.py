"""Small parts of Arrow batches, for work that takes far more room than the texts themselves."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXT_AT_ONCE = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """All rows in runs with about a megabyte of text in ``column``, one row at least.
    The runs are copies, so that none of them keeps its whole batch in memory.  After the
    last one, the room that was kept for more goes back to the system."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64)) // TEXT_AT_ONCE
        bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
        for low, high in zip(bounds, bounds[1:]):
            if high > low:
                yield batch.take(pa.array(np.arange(low, high)))
    batch = None
    give_back_memory()


def give_back_memory() -> None:
    """Return freed memory, which Arrow and the C library keep for later, to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
