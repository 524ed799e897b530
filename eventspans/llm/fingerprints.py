"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in SQL functions.

Each n-gram of `gram` words is hashed, and the minimum of every `window` consecutive hashes is kept with its position.
Selection depends only on the window, so two texts that share `gram + window - 1` consecutive words are guaranteed to
share a selected hash within that passage. Passages shorter than `gram` words are never matched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.llm.columns import let

# Chinese and Japanese are written without spaces, so each character counts as a word.
_CJK_RANGE = r"\x{3040}-\x{9fff}"
_WORD = rf"[^\s{_CJK_RANGE}]+|[{_CJK_RANGE}]"
# Longer tokens are not single words, but URLs, code or phrases in scripts without spaces, such as Thai.
_MAX_WORD_BYTES = 32


def fingerprint_documents(
    docs: DataFrame,
    text: str = "text",
    into: str = "fingerprint",
    gram: int = 4,
    window: int = 5,
) -> DataFrame:
    """Add a fingerprint of each full text: an array of (`position`, `hash`), sorted by zero-based word position.

    Case and whitespace differences are ignored. Ties within a window go to the rightmost hash. A text with fewer than
    `gram` words forms one n-gram, and fewer than `window` n-grams form one window, so the fingerprint is empty only for
    null texts and texts without words. Requires no shuffle and runs in time linear in the text length.

    Tokens over 32 bytes are split by content-defined chunking. A hash of each pair of adjacent characters sets the
    boundaries, every four characters on average, so identical substrings are split the same way at any offset.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be positive")
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)
    word_hashes = F.transform(
        let(words, _split_long_words), lambda word: F.xxhash64(word)
    )
    ngram_hashes = let(word_hashes, lambda hashes: _rolling_hashes(hashes, gram))
    return docs.withColumn(into, _winnow(ngram_hashes, window))


def resemblance(fingerprint: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, from 0 to 1. Two empty fingerprints score 1."""
    hashes = fingerprint["hash"]
    other_hashes = other["hash"]
    intersection_size = F.size(F.array_intersect(hashes, other_hashes))
    union_size = F.size(F.array_union(hashes, other_hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def shared_marks(fingerprint: Column, other: Column) -> Column:
    """Return the `position` and first `other_position` of each fingerprint entry whose hash also occurs in `other`."""
    sorted_by_hash = F.sort_array(
        F.transform(other, lambda entry: F.struct(entry["hash"], entry["position"]))
    )
    strides = F.lit([1 << power for power in reversed(range(30))])

    def find_matches(other_entries: Column) -> Column:
        def binary_search(entry: Column) -> Column:
            def advance(lower_bound: Column, stride: Column) -> Column:
                is_below_target = (
                    F.get(other_entries, lower_bound + stride - 1)["hash"]
                    < entry["hash"]
                )
                return F.when(is_below_target, lower_bound + stride).otherwise(
                    lower_bound
                )

            def get_matching_position(candidate: Column) -> Column:
                return F.when(candidate["hash"] == entry["hash"], candidate["position"])

            other_position = let(
                F.get(other_entries, F.aggregate(strides, F.lit(0), advance)),
                get_matching_position,
            )
            return F.struct(entry["position"], other_position.alias("other_position"))

        return F.filter(
            F.transform(fingerprint, binary_search),
            lambda pair: pair["other_position"].isNotNull(),
        )

    return let(sorted_by_hash, find_matches)


def _split_long_words(words: Column) -> Column:
    def is_long(word: Column) -> Column:
        return F.octet_length(word) > _MAX_WORD_BYTES

    def split_into_chunks(chars: Column) -> Column:
        def insert_separator(char: Column, index: Column) -> Column:
            is_boundary = F.crc32(F.concat(F.get(chars, index - 1), char)) % 4 == 0
            return F.when(is_boundary, F.concat(F.lit(" "), char)).otherwise(char)

        return F.split(F.array_join(F.transform(chars, insert_separator), ""), " ")

    def split_if_long(word: Column) -> Column:
        return F.when(
            is_long(word), let(F.split(word, ""), split_into_chunks)
        ).otherwise(F.array(word))

    return F.when(
        F.exists(words, is_long), F.flatten(F.transform(words, split_if_long))
    ).otherwise(words)


def _rolling_hashes(word_hashes: Column, gram: int) -> Column:
    """Compute the cyclic polynomial hash of each n-gram: rotate left by one bit, then XOR with the next word's hash.

    This is the rolling hash of Cohen (1997). SQL cannot carry state along an array, so each step updates all positions
    at once, which produces the same values.
    """
    ngram_count = F.greatest(
        F.size(word_hashes) - gram + 1, F.least(F.size(word_hashes), F.lit(1))
    )

    def update_hash(state: Column, word_hash: Column) -> Column:
        rotated = F.shiftleft(state, 1).bitwiseOR(F.shiftrightunsigned(state, 63))
        return F.coalesce(rotated.bitwiseXOR(word_hash), state)

    hashes = F.slice(word_hashes, 1, ngram_count)
    for step in range(1, gram):
        hashes = F.zip_with(
            hashes, F.slice(word_hashes, step + 1, ngram_count), update_hash
        )
    return hashes


def _winnow(ngram_hashes: Column, window: int) -> Column:
    """Select the minimum hash in each window, with its position.

    The low bits of each hash are replaced by its offset from the window's end, so `least` picks the rightmost on ties.
    """
    offset_mask = (1 << (window - 1).bit_length()) - 1

    def build_fingerprint(hashes: Column) -> Column:
        def find_min_position(end: Column) -> Column:
            keys = [
                F.get(hashes, end - offset).bitwiseOR(offset)
                for offset in range(window)
            ]
            return end - (F.least(*keys) if window > 1 else keys[0]).bitwiseAND(
                offset_mask
            ).cast("int")

        window_ends = F.sequence(
            F.lit(window - 1), F.greatest(F.size(hashes), F.lit(window)) - 1
        )
        positions = F.array_compact(
            F.array_distinct(F.transform(window_ends, find_min_position))
        )
        return F.transform(
            positions,
            lambda pos: F.struct(
                pos.alias("position"), F.get(hashes, pos).alias("hash")
            ),
        )

    return let(
        F.transform(ngram_hashes, lambda value: value.bitwiseAND(~offset_mask)),
        build_fingerprint,
    )
