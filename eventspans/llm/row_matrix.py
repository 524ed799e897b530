"""A distributed tall-and-skinny matrix. Only sums over rows, bounded in size by the width, reach the driver."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.scratch import materialize

_VALUES_PER_BLOCK = 1 << 13


def finite_rows(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `vectors` that consist of `width` finite values, and a matrix of those vectors."""
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == width
    values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(float, copy=False).reshape(is_valid.sum(), width)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


@dataclass(frozen=True)
class RowMatrix:
    """Consecutive rows packed into `blocks` of raw doubles in shared storage, to avoid decoding on each pass."""

    blocks: DataFrame
    rows: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame, column: str) -> Self:
        """Build a matrix from the finite, non-empty vectors of the most common length. Ties go to the longest."""
        blocks = materialize(
            vectors.select(column).mapInArrow(
                _pack_blocks, "width int, rows long, numbers binary"
            )
        )
        shapes = blocks.groupBy("width").agg(F.sum("rows").alias("rows"))
        rows, width = shapes.selectExpr("max(struct(rows, width))").first()[0] or (0, 0)
        return cls(
            blocks.filter(F.col("width") == width).select("numbers"), rows, width
        )

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum the matrix `block_fn(block)` over all blocks, merging per-partition partial sums in a shuffle."""
        width = self.width

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                np.frombuffer(blob.as_buffer()).reshape(-1, width)
                for batch in batches
                for blob in batch[0]
            )
            partial_sum = sum(map(block_fn, blocks))
            if isinstance(partial_sum, np.ndarray):
                row_indices, col_indices = np.indices(
                    partial_sum.shape, np.int32
                ).reshape(2, -1)
                yield pa.record_batch(
                    {
                        "down": row_indices,
                        "across": col_indices,
                        "value": partial_sum.ravel(),
                    }
                )

        partial_sums = self.blocks.mapInArrow(
            sum_partition, "down int, across int, value double"
        )
        sums = partial_sums.groupBy("down", "across").sum("value").toArrow()
        row_indices, col_indices, values = (
            column.to_numpy() for column in sums.columns
        )
        return values[np.lexsort([col_indices, row_indices])].reshape(
            row_indices.max() + 1, -1
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"width": pa.int32(), "rows": pa.int64(), "numbers": pa.binary()}
    )
    for batch in batches:
        for width in filter(
            None, pc.unique(pc.list_value_length(batch[0])).to_pylist()
        ):
            matrix, rows_per_block = finite_rows(batch[0], width)[1], max(
                _VALUES_PER_BLOCK // width, 1
            )
            blocks = (
                matrix[start : start + rows_per_block]
                for start in range(0, len(matrix), rows_per_block)
            )
            packed = [
                {"width": width, "rows": len(block), "numbers": block.tobytes()}
                for block in blocks
            ]
            yield pa.RecordBatch.from_pylist(packed, schema)
