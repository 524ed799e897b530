"""Detect benchmark passages in documents, so that evaluation data does not leak into training data."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.llm.columns import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    to_list_array,
    map_text_chunks,
    unique_column_name,
    valid_text,
)
from eventspans.llm.storage import create_file, resolve_folder_uri, open_file
from eventspans.llm.words import (
    Words,
    byte_class,
    segment_ids,
    concat_ranges,
    split_words,
)
from eventspans.llm.wu_manber import PatternTable
from eventspans.scratch import new_scratch_path

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
_MATCH_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "items": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    into: str = "contamination",
    window: int = 13,
    percent: int = 5,
    shard_bytes: int = 4 << 20,
    cache_bytes: int = 256 << 20,
) -> DataFrame:
    """Match `docs` against `benchmark` and add a struct of `n_words`, `hit_words`, `items` and `contaminated`.

    `benchmark` has the columns `item_id` and `text`. Words are runs of digits, ASCII letters (case-insensitive) and
    non-ASCII characters. Each n-gram of `window` words in an item is a search pattern; shorter items are matched whole.
    `hit_words` holds the zero-based positions of the words covered by a match. `items` holds the distinct ids of the
    matched items, sorted as strings. A document is contaminated if it has matches that cover at least `percent` percent
    of its words. Null texts in either input have no words. Items with a null id count towards `hit_words` but are
    omitted from `items`.

    Texts are searched in a single pass without truncation or a shuffle, regardless of the benchmark size. Tasks build
    index shards from about `shard_bytes` of items each and write them to the shared scratch directory. A shard is about
    ten times the size of its items. Each search task caches up to `cache_bytes` of shards and reads the rest on demand.
    """
    limit_arrow_batch_size(docs.sparkSession)
    shards = _build_shards(benchmark, window, shard_bytes)
    # Each chunk incurs a fixed cost per shard, so use larger chunks when there are more shards.
    limit = CHUNK_BYTES * min(max(len(shards), 1), 8)
    matches_col = unique_column_name(docs, f"{into}_searched")
    docs = docs.withColumn(
        matches_col,
        map_text_chunks(
            _ShardSearcher(shards, cache_bytes).search, _MATCH_TYPE, text, limit=limit
        ),
    )
    return docs.withColumn(
        into, _build_contamination_result(F.col(matches_col), percent)
    ).drop(matches_col)


def _build_contamination_result(matches: Column, percent: int) -> Column:
    n_hits = F.size(matches["hit_words"]).cast("long")
    return F.struct(
        matches["n_words"].alias("n_words"),
        matches["hit_words"].alias("hit_words"),
        F.array_compact(F.sort_array(F.array_distinct(matches["items"]))).alias(
            "items"
        ),
        ((n_hits > 0) & (100 * n_hits >= percent * matches["n_words"])).alias(
            "contaminated"
        ),
    )


def _build_shards(benchmark: DataFrame, window: int, shard_bytes: int) -> list[str]:
    """Index all benchmark items and return the shard paths. Only the paths are collected to the driver."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), valid_text("text").alias("text")
    )
    items = items.withColumn(
        "size", F.expr("octet_length(concat_ws(' ', item_id, text)) + 1")
    )
    n_partitions = math.ceil(
        (items.select(F.sum("size")).first()[0] or 1) / (0.95 * shard_bytes)
    )
    folder = resolve_folder_uri(spark, new_scratch_path(spark, "items"))
    write_partition = partial(
        _write_shards, folder=folder, window=window, limit=shard_bytes
    )
    return sorted(
        path
        for (path,) in items.repartition(n_partitions)
        .mapInArrow(write_partition, "path string")
        .collect()
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, window: int, limit: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for first_row in rows:
        items, size = [first_row], first_row["size"]
        while size < limit and (row := next(rows, None)):
            items.append(row)
            size += row["size"]
        path, file = create_file(folder, ".shard")
        with file:
            file.write(cloudpickle.dumps(_ItemIndex(items, window)))
        yield pa.record_batch({"path": [path]})


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


class _ItemIndex:
    """An n-gram index over one shard of benchmark items.

    Each pattern length has its own table, so short items do not reduce the Wu-Manber shift distance for all patterns.
    """

    def __init__(self, items: list[dict], window: int):
        words = _words(pa.array([item["text"] for item in items], pa.large_string()))
        self.item_ids = pa.array([item["item_id"] for item in items], pa.string())
        self.vocabulary = words.vocabulary
        self.tables = []
        lengths = np.minimum(words.sizes, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            ngrams_per_item = np.where(lengths == length, words.sizes - length + 1, 0)
            starts = concat_ranges(words.offsets[:-1], ngrams_per_item)
            ngrams = (
                words.ids[starts[:, None] + np.arange(length)]
                .view(f"V{length * words.ids.itemsize}")
                .ravel()
            )
            _, first_indices, pattern_ids, counts = np.unique(
                ngrams, return_index=True, return_inverse=True, return_counts=True
            )
            postings = to_list_array(
                segment_ids(ngrams_per_item)[np.argsort(pattern_ids)].astype(np.int32),
                counts,
            )
            self.tables.append(
                (PatternTable(words.ids, starts[first_indices], length), postings)
            )

    def search(self, words: Words, hit_mask: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Flag matched words in `hit_mask` in place, and return the text index and item id of each matching pair."""
        word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        packed_pairs = [np.empty(0, np.int64)]
        for table, postings in self.tables:
            starts, pattern_ids = table.search(word_ids)
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + table.length <= words.offsets[text_indices + 1]
            hit_mask[starts[in_bounds, None] + np.arange(table.length)] = True
            unique_matches = np.unique(
                text_indices[in_bounds] << 32 | pattern_ids[in_bounds]
            )
            item_indices = postings.take(unique_matches & 0xFFFFFFFF)
            text_indices = np.repeat(
                unique_matches >> 32, item_indices.value_lengths().to_numpy()
            )
            packed_pairs.append(text_indices << 32 | item_indices.flatten().to_numpy())
        unique_pairs = np.unique(np.concatenate(packed_pairs))
        return unique_pairs >> 32, self.item_ids.take(unique_pairs & 0xFFFFFFFF)


class _ShardSearcher:
    """Tokenizes texts once and searches them against every shard, caching up to `cache_bytes` of shards."""

    def __init__(self, shards: list[str], cache_bytes: int):
        self.shards = shards
        self.room = cache_bytes
        self.kept = {}

    def search(self, texts: pa.Array) -> dict:
        words = _words(texts)
        hit_mask, matches = np.zeros(len(words.ids), bool), [
            (np.empty(0, np.int64), pa.array([], pa.string()))
        ]
        matches += [self._load(path).search(words, hit_mask) for path in self.shards]
        text_indices = np.concatenate([indices for indices, _ in matches])
        item_ids = pa.concat_arrays([ids for _, ids in matches])
        positions = np.flatnonzero(hit_mask)
        n_hits = np.diff(np.searchsorted(positions, words.offsets))
        return {
            "n_words": words.sizes,
            "hit_words": to_list_array(
                (positions - np.repeat(words.offsets[:-1], n_hits)).astype(np.int32),
                n_hits,
            ),
            "items": to_list_array(
                item_ids.take(np.argsort(text_indices)),
                np.bincount(text_indices, minlength=len(texts)),
            ),
        }

    def _load(self, path: str) -> _ItemIndex:
        if path in self.kept:
            return self.kept[path]
        with open_file(path) as file:
            shard = cloudpickle.loads(file.read())
            size = file.size()
        if size <= self.room:
            self.kept[path], self.room = shard, self.room - size
        return shard
