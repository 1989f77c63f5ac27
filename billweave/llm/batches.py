"""Run NumPy code over Arrow batches of text in slices of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from billweave.llm.arrays import run_offsets

SLICE_BYTES = 1 << 20
"""Target slice size. Working arrays are tens of times larger. A single text is never split."""


def bytes_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` in ``column``."""
    for batch in batches:
        _, offsets = bytes_of(batch[column])
        for start, stop in pairwise(run_offsets(offsets[:-1] // SLICE_BYTES)):
            yield batch.slice(start, stop - start)


def text_function(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` slice by slice, producing one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [func(batch["text"]) for batch in batches] or [func(texts)]
        )

    return arrow_udf(apply, return_type)
