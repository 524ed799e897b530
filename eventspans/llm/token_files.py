"""Tokenise documents into flat files for training jobs, and count each document's tokens in those files."""

import base64
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from eventspans.llm.columns import valid_text
from eventspans.llm.storage import create_file, resolve_folder_uri
from eventspans.llm.token_counts import count_tokens

# The pre-tokenisation regex used by the public byte-level vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary. The id after the highest rank is the end-of-document `separator`."""

    ranks: dict[bytes, int]
    pattern: str = PRETOKENIZER_PATTERN

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Load a vocabulary from a rank file with one base64-encoded token and its id per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def separator(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> str:
        return "<u2" if self.separator < 1 << 16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bytes", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str
) -> DataFrame:
    """Tokenise the full texts into a new `folder` and return the manifest.

    The manifest lists each `doc_id`, its file's `path` and `length`, and its `ordinal` in that file. It is stored under
    `_documents` and is the source of truth, since a failed task can leave an orphan file. A null text is written as an
    empty document, and rows are not deduplicated.
    """
    spark = docs.sparkSession
    write_partition = partial(
        _write, vocabulary=vocabulary, folder=resolve_folder_uri(spark, folder)
    )
    texts = docs.select(docs["doc_id"].cast("long"), valid_text("text").alias("text"))
    manifest = texts.mapInArrow(
        write_partition, "doc_id long, path string, length long, ordinal long"
    )
    manifest.write.parquet(f"{folder}/_documents/list")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_documents/list")


def count_written_tokens(manifest: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Scan the files in a `write_token_files` manifest and return `n_tokens` and `terminated` for each `doc_id`."""
    token_counts = count_tokens(
        manifest.select("path", "length"), vocabulary.separator, vocabulary.dtype
    )
    return token_counts.join(manifest, ["path", "ordinal"]).select(
        "doc_id", "n_tokens", "terminated"
    )


def _write(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, folder: str
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.encoding().encode_to_numpy
    separator = vocabulary.separator
    dtype = vocabulary.dtype
    for batch in batches:
        path, file = create_file(folder, ".bin")
        with file:
            encoded = (
                np.append(encode(text.as_py(), disallowed_special=()), separator)
                for text in batch["text"]
            )
            length = sum(
                file.write(token_ids.astype(dtype).tobytes()) for token_ids in encoded
            )
        locations = {
            "path": [path] * len(batch),
            "length": [length] * len(batch),
            "ordinal": np.arange(len(batch)),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"]} | locations)
