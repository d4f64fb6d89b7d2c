"""Split Arrow batches into small blocks. Spark sizes batches by row count, regardless of the work per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def split_batch(
    batch: pa.RecordBatch, row_sizes: pa.Array, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of ``batch`` whose total size exceeds ``block_size`` by less than one row."""
    _, offsets, lengths = np.unique(
        np.cumsum(row_sizes.to_numpy()) // block_size,
        return_index=True,
        return_counts=True,
    )
    for offset, length in zip(offsets, lengths):
        yield batch.slice(offset, length)
        # Otherwise Arrow's memory pool would retain the block's working memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
