"""Arrow batch sizing to limit memory usage when Python workers process text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from landlattice.kernels.batches import counts_to_offsets, run_starts

BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` unless a limit is already set. Only jobs call this.

    Spark's default is eight times larger, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``size_bytes`` of ``column`` each, to bound intermediate array sizes.

    Unused memory is released to the OS after the last batch. Arrow and NumPy use separate allocators, so a reused
    worker would otherwise retain the peak allocation of both.
    """
    for batch in batches:
        offsets = counts_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        chunk_ids = offsets[:-1] * round(offsets[-1] / size_bytes) // (offsets[-1] + 1)
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(chunk_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size_bytes: int = 1 << 20
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of about ``size_bytes``. Individual texts are never split."""

    def apply(texts):
        batches = split_batches_by_size(
            [pa.record_batch([texts], ["text"])], "text", size_bytes
        )
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return F.arrow_udf(apply, return_type)
