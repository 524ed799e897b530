from itertools import pairwise
from random import Random
from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

from eventspans.llm.fingerprints import fingerprint_documents, resemblance, shared_marks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    get_physical_plan,
    random_words,
    uses_python_udf,
)


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> 64 - bits) % 2**64


def split_word(word: str) -> list[str]:
    is_long = len(word.encode()) > 32
    boundaries = [
        i
        for i in range(1, len(word))
        if is_long and crc32(word[i - 1 : i + 1].encode()) % 4 == 0
    ]
    return [word[start:end] for start, end in pairwise([0, *boundaries, len(word)])]


def brute_force_fingerprints(
    text: str | None, gram_size: int, window: int
) -> list[tuple[int, int]]:
    """Compute reference winnowing fingerprints with a rolling hash, scanning each window independently."""
    words = (text or "").lower().encode().split()
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), 42)
        for word in words
        for token in split_word(word.decode())
    ]
    state = 0
    hashes = []
    offset_bits = (window - 1).bit_length()
    for i, token_hash in enumerate(token_hashes):
        state = (
            rotate_left(state, 1)
            ^ token_hash
            ^ (
                rotate_left(token_hashes[i - gram_size], gram_size)
                if i >= gram_size
                else 0
            )
        )
        if i >= min(gram_size, len(token_hashes)) - 1:
            hashes.append((state + 2**63) % 2**64 - 2**63 >> offset_bits << offset_bits)
    windows = (
        range(i, min(i + window, len(hashes)))
        for i in range(max(len(hashes) - window + 1, bool(hashes)))
    )
    return [
        (i, hashes[i])
        for i in sorted(
            {min(positions, key=lambda i: (hashes[i], -i)) for positions in windows}
        )
    ]


def compare_fingerprints(spark, pairs: list[tuple[str, str]], compare_fn) -> list:
    docs = documents(
        spark, [{"text": text, "source": other_text} for text, other_text in pairs]
    )
    fingerprints_df = fingerprint_documents(
        fingerprint_documents(docs), "source", "other"
    )
    return column(
        fingerprints_df.withColumn(
            "result", compare_fn(F.col("fingerprint"), F.col("other"))
        ),
        "result",
    )


@pytest.mark.parametrize(("gram", "window"), [(4, 5), (1, 1), (2, 8)])
def test_fingerprints_match_brute_force(spark, gram, window):
    rng = Random(0)
    texts = [
        " ".join(rng.choices(["a", "B", "é\n"], k=size)) for size in range(60)
    ] + EDGE_CASE_TEXTS
    texts += [
        f"a {''.join(rng.choices('abc(){};😀é', k=size))} b" for size in range(15, 60)
    ]
    result = fingerprint_documents(documents(spark, texts), gram=gram, window=window)
    assert column(result, "fingerprint") == [
        brute_force_fingerprints(text, gram, window) for text in texts
    ]


def test_hash_tie_selects_rightmost_ngram(spark):
    assert column(
        fingerprint_documents(documents(spark, ["a " * 10])), "fingerprint.position"
    ) == [[4, 5, 6]]


def test_always_locates_shared_passage_at_guarantee_threshold(spark):
    rng = Random(1)
    passages = [random_words(rng, size) for size in [8] * 100 + [3] * 20]
    pairs = [
        tuple(
            " ".join(random_words(rng, prefix_len) + passage + random_words(rng, 20))
            for prefix_len in (10, 25)
        )
        for passage in passages
    ]
    matches = compare_fingerprints(spark, pairs, shared_marks)
    assert all(
        hits and all(10 <= left <= 14 and right == left + 15 for left, right in hits)
        for hits in matches[:100]
    )
    assert not any(matches[100:])


def test_resemblance_approximates_jaccard_similarity(spark):
    words = random_words(Random(2), 3000)
    first, second, third = (
        " ".join(words[start : start + 1000]) for start in (0, 1000, 2000)
    )
    cjk_text = "".join(map(chr, range(0x4E00, 0x5100)))
    pairs = [
        (first, first.upper()),
        (first, second),
        (f"{first} {second}", f"{first} {third}"),
        (None, ""),
        ("", "a"),
    ]
    pairs.append((cjk_text[:512], cjk_text[256:]))
    assert compare_fingerprints(spark, pairs, resemblance) == pytest.approx(
        [1, 0, 1 / 3, 1, 0, 1 / 3], abs=0.04
    )


@pytest.mark.parametrize(
    "signs",
    ["".join(map(chr, range(0xE01, 0xE2F))), "abcdefghijklmnopqrstuvwxyz(){};=._"],
)
def test_detects_overlap_in_text_without_spaces(spark, signs):
    shared, first, second = (
        "".join(Random(seed).choices(signs, k=2001)) for seed in range(3)
    )
    pairs = [
        (shared + first, shared + second),
        (shared + first, second + shared),
        (first, second),
    ]
    assert compare_fingerprints(spark, pairs, resemblance) == pytest.approx(
        [1 / 3, 1 / 3, 0], abs=0.05
    )


def test_fingerprinting_avoids_python_udfs_and_shuffles(spark, sample_dir):
    result = fingerprint_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not uses_python_udf(result) and "Exchange" not in get_physical_plan(result)
