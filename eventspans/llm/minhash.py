"""Word shingle sets and their MinHash signatures for tensored LSH banding."""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from eventspans.llm.columns import map_text_chunks, matrix_to_list_array
from eventspans.llm.words import byte_class, combine_hashes, concat_ranges, split_words

PARITY_WORDS = 16

_NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0d]")


class Banding(NamedTuple):
    """LSH banding parameters: two collections of `halves` half-keys, each built from `rows` minhashes.

    Each pair of a left and a right half-key is the key of one hash table. `halves` squared tables therefore need only
    2 * `halves` * `rows` minhashes, which grows with the square root of the table count (Andoni and Indyk, 2006).
    """

    halves: int = 24
    rows: int = 4
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no table key.

        With the default parameters, this is about 6 in a million at a similarity of 0.8.
        """
        return 1 - (1 - (1 - similarity**self.rows) ** self.halves) ** 2


def sketch(text: Column | str, shingle_words: int, banding: Banding) -> Column:
    """Return a struct of the shingle set's `size`, 128-bit `digest` and `halves` (even keys left, odd keys right)."""
    return_type = pa.struct(
        {"size": pa.int64(), "digest": pa.binary(), "halves": pa.list_(pa.int64())}
    )
    return map_text_chunks(
        partial(_compute_signatures, shingle_words, banding), return_type, text
    )


def shingles(text: Column | str, shingle_words: int) -> Column:
    """Return a struct of the shingle set's 64-bit `hashes` and a `parity` bitmap in which each hash flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes, Teodoro and Melo, 2020).
    """

    def compute_shingles(texts: pa.Array) -> dict:
        shingle_sets = _shingle_sets(texts, shingle_words)
        num_bits = 64 * PARITY_WORDS
        parity = [
            np.packbits(np.bincount(hashes % num_bits, minlength=num_bits) % 2).view(
                np.int64
            )
            for hashes in shingle_sets
        ]
        return {"hashes": shingle_sets, "parity": parity}

    return map_text_chunks(
        compute_shingles,
        pa.struct(dict.fromkeys(["hashes", "parity"], pa.list_(pa.int64()))),
        text,
    )


def alike(
    text: Column | str, other_text: Column | str, shingle_words: int, percent: int
) -> Column:
    """Check whether two texts' shingle sets overlap and have an exact Jaccard similarity of at least `percent`%."""

    def check_similarity(texts: pa.Array, other_texts: pa.Array) -> dict:
        is_similar = []
        for left, right in zip(
            _shingle_sets(texts, shingle_words),
            _shingle_sets(other_texts, shingle_words),
        ):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            is_similar.append(
                overlap > 0
                and 100 * overlap >= percent * (len(left) + len(right) - overlap)
            )
        return {"alike": is_similar}

    return map_text_chunks(
        check_similarity, pa.struct({"alike": pa.bool_()}), text, other_text
    )["alike"]


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Texts are right-padded with zeros to fill short shingles."""
    words = split_words(pc.ascii_lower(texts), _NON_WHITESPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )
    starts = words.offsets + shingle_words * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = word_hashes[words.ids]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        hashes = combine_hashes(hashes, padded[offset : offset + len(hashes)])

    counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count].view(np.int64))
        for start, count in zip(starts, counts)
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]


def _compute_signatures(shingle_words: int, banding: Banding, texts: pa.Array) -> dict:
    shingle_sets = _shingle_sets(texts, shingle_words)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    # The hashes are already random, so multiplying by an odd number is a sufficient permutation.
    hashes32 = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    multipliers = np.random.RandomState(banding.seed).randint(
        0, 1 << 32, 2 * banding.halves * banding.rows, np.uint32
    )
    minhashes = np.zeros((len(multipliers), len(shingle_sets)), np.uint32)
    for row, multiplier in zip(minhashes, multipliers | np.uint32(1)):
        row[sizes > 0] = np.minimum.reduceat(hashes32 * multiplier, starts)

    half_indices = np.arange(2 * banding.halves, dtype=np.uint64)[:, None]
    half_keys = half_indices << np.uint64(32)
    for start, stop in pairwise(range(0, len(minhashes) + 1, len(half_indices))):
        half_keys = combine_hashes(half_keys, minhashes[start:stop])
    half_keys = half_keys << np.uint64(1) | half_indices & np.uint64(1)
    digests = [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
    return {
        "size": sizes,
        "digest": digests,
        "halves": matrix_to_list_array(half_keys.view(np.int64).T),
    }
