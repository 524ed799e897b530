"""Per-document token counts for flat token files that have no index.

A token file contains only token ids, with a separator id after each document. Files are split into blocks that are
scanned independently. A prefix scan over one summary row per block then gives each block the number of preceding
documents and the start offset of the document that continues into it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventspans.llm.storage import open_file
from eventspans.operators.keys import lookup
from eventspans.scratch import materialize
from eventspans.session import get_shuffle_partitions

_BLOCKS_PER_RUN = 1024


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Count the tokens of each document in `files` (`path`, `length` in bytes), as listed by `storage.list_files`.

    Returns one row per document: `path`, its `ordinal` in the file, its `start` token offset, `n_tokens` excluding the
    separator, and whether it is `terminated`. Consecutive separators delimit an empty document. Tokens after a file's
    last separator form an unterminated document, and a trailing partial token is ignored. Empty files have no
    documents, paths are deduplicated, and rows with a null path or length are skipped.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"tokens of type {token_dtype} cannot be {separator}")
    blocks = (
        files.filter(f"path IS NOT NULL AND length >= {token_dtype.itemsize}")
        .groupBy("path")
        .agg(F.expr(f"max(length) DIV {token_dtype.itemsize} AS file_tokens"))
        .selectExpr(
            "*", f"explode(sequence(0L, (file_tokens - 1) DIV {block_tokens})) AS block"
        )
        .repartition(get_shuffle_partitions(files.sparkSession), "path", "block")
    )
    scan = partial(
        _find_document_ends,
        separator=separator,
        token=token_dtype,
        block_tokens=block_tokens,
    )
    block_ends = materialize(
        blocks.mapInArrow(
            scan, "path string, file_tokens long, block long, ends array<long>"
        )
    )

    start_sql = "if(place = 0, coalesce(previous_end, -1), ends[place - 1]) + 1"
    spans_sql = f"inline(transform(ends, (stop, place) -> (earlier + place, {start_sql}, stop))) AS (ordinal, start, stop)"
    return (
        block_ends.join(_carried(block_ends), ["path", "block"])
        .selectExpr("path", "file_tokens", spans_sql)
        .selectExpr(
            "path",
            "ordinal",
            "start",
            "stop - start AS n_tokens",
            "stop < file_tokens AS terminated",
        )
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    token: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Add each block's document end offsets: its separators, plus end of file if there is no trailing separator."""
    for batch in batches:
        for row_index, row in enumerate(batch.to_pylist()):
            offset = row["block"] * block_tokens
            size = min(block_tokens, row["file_tokens"] - offset)
            with open_file(row["path"]) as file:
                tokens = np.frombuffer(
                    file.read_at(size * token.itemsize, offset * token.itemsize),
                    token,
                    size,
                )
            ends = offset + np.flatnonzero(tokens == separator)
            if offset + size == row["file_tokens"] and tokens[-1] != separator:
                ends = np.append(ends, offset + size)
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )


def _carried(block_ends: DataFrame) -> DataFrame:
    """Return the count (`earlier`) and last offset (`previous_end`) of document ends before each block in its file.

    The prefix scan has two levels, within and across runs of blocks, so no single task processes all of a large file.
    """
    summaries = block_ends.selectExpr(
        "path",
        "block",
        f"block DIV {_BLOCKS_PER_RUN} AS run",
        "size(ends) AS n",
        "try_element_at(ends, -1) AS last",
    )
    prior_runs = (
        Window.partitionBy("path")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_blocks = (
        Window.partitionBy("path", "run")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_prefix = (
        summaries.groupBy("path", "run")
        .agg(F.sum("n").alias("n"), F.max("last").alias("last"))
        .select(
            "path", "run", F.sum("n").over(prior_runs), F.max("last").over(prior_runs)
        )
        .toDF("path", "run", "run_n", "run_last")
    )
    block_prefix = summaries.withColumns(
        {"n": F.sum("n").over(prior_blocks), "last": F.max("last").over(prior_blocks)}
    )
    return lookup(block_prefix, run_prefix, ["path", "run"]).selectExpr(
        "path",
        "block",
        "coalesce(run_n, 0) + coalesce(n, 0) AS earlier",
        "greatest(run_last, last) AS previous_end",
    )
