"""Column helpers and utilities for running vectorised Python over text columns in bounded memory."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are many times larger than the input text. This chunk size keeps them near the CPU cache size.
CHUNK_BYTES = 1 << 20
# Slightly under two chunks, so the last row of a full batch does not end up in a chunk of its own.
MAX_BATCH_BYTES = 2_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def valid_text(text: Column | str) -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), body)[0]


def null_safe_key(value: Column) -> Column:
    """Build a non-null join key that keeps null distinct from all values and sorts in string order, nulls first."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `MAX_BATCH_BYTES` plus one row, unless the session already sets a limit.

    Spark's default is 64 MB. Each batch is copied several times off-heap, and the executor retains that memory long
    after the task ends. The setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def release_memory() -> None:
    """Return unused Arrow and NumPy memory to the OS. A reused Python worker would otherwise hold it indefinitely."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_chunks(
    *texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Split parallel arrays into chunks of at most `limit` bytes plus one row. Individual texts are never split."""
    row_sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) + 1 for column in texts
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // limit)) + 1
    for start, stop in pairwise([0, *boundaries, len(row_sizes)]):
        yield [column[start:stop] for column in texts]


def map_text_chunks(
    func: Callable[..., Mapping],
    result_type: pa.StructType,
    *texts: Column | str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Build a struct column using `func`, which takes a chunk of each text column and returns values by field name."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for chunk in _iter_batch_chunks(batches, limit):
            values = func(*chunk)
            fields = [pa.array(values[field.name], field.type) for field in result_type]
            yield pa.StructArray.from_arrays(fields, type=result_type)
        release_memory()

    # Mark the UDF nondeterministic so the optimiser does not copy it into each filter and projection that uses a field.
    return F.arrow_udf(
        process_batches, from_arrow_type(result_type)
    ).asNondeterministic()(*map(valid_text, texts))


def _iter_batch_chunks(
    batches: Iterator[pa.Array | tuple[pa.Array, ...]], limit: int
) -> Iterator[list[pa.Array]]:
    """Apply `iter_text_chunks` to a task's batches, concatenating them when `limit` exceeds the size of one batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch if isinstance(batch, tuple) else (batch,))
        # Count a batch of short texts as a full chunk to bound the number of buffered rows.
        buffered_bytes += max(sum(column.nbytes for column in buffer[-1]), CHUNK_BYTES)
        if buffered_bytes >= limit:
            yield from iter_text_chunks(
                *map(pa.concat_arrays, zip(*buffer)), limit=limit
            )
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from iter_text_chunks(*map(pa.concat_arrays, zip(*buffer)), limit=limit)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Group consecutive `values` into lists of the given `sizes`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)
