"""Run NumPy and Arrow kernels over a DataFrame in size-limited slices to bound Python worker memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugewell.llm.arrays import lengths_to_offsets

SLICE_BYTES = 512 * 1024
# Number of bits needed for a row index within a slice.
SLICE_ROW_BITS = 12

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already configures a size.

    Spark's default is 64 MB, and every task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4000k")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of at most ``max_bytes``. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + (1 << SLICE_ROW_BITS))
        yield slice(start, stop)
        start = stop


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` between consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def apply_to_slices(
    values: Column, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to each slice of a string or binary column, which must not contain nulls."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch[row_slice]) for row_slice in iter_slices(batch)]
        )

    return arrow_udf(apply, result_type)(values)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields columns by name, converting them to the types in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused, so release pooled memory that later stages may need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_kernel, schema)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df``, sizing slices by the bytes in the ``text`` column."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            kernel(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"], max_bytes)
        )

    return map_batches(df, process_slices, schema)
