"""Vectorized tokenization of text batches into word IDs, without allocating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded texts. Text i consists of the words `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def word_bytes(self) -> np.ndarray:
        return np.diff(flatten_to_bytes(self.vocabulary)[1])

    def bags(self) -> tuple["Words", np.ndarray]:
        """Return each text's bag of words: its distinct words and their term frequencies."""
        keys, counts = np.unique(
            segment_ids(self.sizes) << 32 | self.ids, return_counts=True
        )
        offsets = np.searchsorted(keys, np.arange(len(self.offsets)) << 32)
        return Words(self.vocabulary, keys & 0xFFFFFFFF, offsets), counts


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def in_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, word_class: bytes) -> Words:
    """Tokenize `texts`, treating each maximal run of bytes in `word_class` as a word."""
    data, text_offsets = flatten_to_bytes(texts)
    in_word = in_class(data, word_class)
    prev_in_word = np.append(False, in_word)
    prev_in_word[text_offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    chars = data[in_word]
    bounds = np.append(np.flatnonzero(is_start[in_word]), len(chars))
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(chars)],
    )
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), text_offsets),
    )


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the `sizes` of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce the integers between consecutive `offsets`, returning 0 for empty segments."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros(len(non_empty), np.int64)
    result[non_empty] = operation.reduceat(
        values, offsets[:-1][non_empty], dtype=np.int64
    )
    return result


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix each integer in `values` into the corresponding 64-bit hash."""
    mixed = (hashes ^ values.astype(np.uint64, copy=False)) * _GOLDEN_RATIO_64
    return (mixed ^ mixed >> np.uint64(32)) * _GOLDEN_RATIO_64
