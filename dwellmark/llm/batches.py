"""Helpers for applying NumPy and Arrow kernels to a column in size-limited chunks."""

import ctypes
import gc
import sys
from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellmark.functions.sql import quote

# A task's working memory is a small multiple of this size, or of its largest single value.
CHUNK_BYTES = 3 * 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return expr(f"make_valid_utf8(coalesce({quote(name)}, ''))")


def columns_except(rows: DataFrame, names: Collection[str]) -> list[Column]:
    """Return the columns not in ``names`` (case-insensitive), bound to ``rows`` to avoid ambiguity after a join."""
    excluded = {name.lower() for name in names}
    return [rows[quote(name)] for name in rows.columns if name.lower() not in excluded]


def add_columns(
    rows: DataFrame, source: Column, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to chunks of ``source`` and add its outputs as columns, one value per input row.

    Only ``source`` is serialized to Python. Each task has its own copy of the kernel, so it can keep
    state between chunks. If the session has no explicit Arrow batch size limit, this sets one below
    ``CHUNK_BYTES``, because every task would otherwise hold several times Spark's 64 MB default.
    """
    if rows.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES * 2 // 3)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                results = zip(kernel(chunk), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pc.cast(values, f.type) for values, f in results], fields=fields
                )
        release_memory()

    # Wrap the UDF in a generator so a downstream filter on its result cannot make Spark evaluate it twice.
    result_df = rows.select(
        *columns_except(rows, output_schema.names), inline(array(apply_kernel(source)))
    )
    release_memory()
    return result_df


def release_memory() -> None:
    """Release freed memory to the OS. Python processes outlive a job and would otherwise stay at peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``CHUNK_BYTES``. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > CHUNK_BYTES:
        step = -(-len(values) // (values.nbytes * 5 // (4 * CHUNK_BYTES) + 1))
        for start in range(0, len(values), step):
            yield from iter_chunks(values.slice(start, step))
    elif len(values):
        yield values


def unpack(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null string or binary values into a flat ``dtype`` array and their offsets within it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    flat = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return flat, (byte_offsets - byte_offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment between consecutive offsets into a binary value. Inverse of ``unpack``."""
    byte_offsets = offsets.astype(np.int64) * flat.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into a binary value."""
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )
