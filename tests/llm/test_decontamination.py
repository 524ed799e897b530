import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from eventspans.llm import queries
from eventspans.llm.decontamination import find_contamination
from eventspans.llm.wu_manber import PatternTable
from eventspans.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    get_physical_plan,
    read_sample_rows,
)


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(
    texts: list, items: list[tuple], window: int = 13
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    for words in map(words_of, texts):
        hits, ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hits.update(range(start, start + length))
                    ids |= item_ids_by_ngram[words[start : start + length]]
        results.append(
            (
                len(words),
                sorted(hits),
                sorted(map(str, ids - {None})),
                20 * len(hits) >= len(words) > 0,
            )
        )
    return results


@pytest.mark.parametrize("length", [1, 2, 3, 13])
def test_pattern_table_finds_all_occurrences(length):
    words = np.random.default_rng(length).integers(0, 2, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(words, length)
    patterns, indices = np.unique(windows[::150], axis=0, return_index=True)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(
        zip(*PatternTable(words, 150 * indices, length).search(words))
    ) == sorted(map(tuple, expected))


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    table = PatternTable(rng.integers(0, 5000, 13_000), np.arange(0, 13_000, 13), 13)
    assert table.shifts.mean() > 9
    assert len(table.stops(rng.integers(0, 5000, 100_000))) < 1000


@pytest.mark.parametrize(
    ("shard_bytes", "cache_bytes"), [(1 << 20, 1 << 20), (150, 1 << 20), (150, 0)]
)
def test_contamination_matches_brute_force_regardless_of_sharding(
    spark, shard_bytes, cache_bytes
):
    rng = Random(0)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é", "É", "c1"]) + rng.choice(" _,\n")
            for _ in range(n_words)
        )

    items = [(i % 17, random_text(rng.randint(3, 9))) for i in range(25)]
    items += [(100, None), (101, "--"), (None, "x"), (102, "WORD word"), items[0]]
    texts = (
        [random_text(rng.randint(0, 120)) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + ["word", "word"]
    )
    texts += texts[:5]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = materialize(documents(spark, texts))
    result = find_contamination(
        docs, benchmark, window=5, shard_bytes=shard_bytes, cache_bytes=cache_bytes
    )
    assert get_physical_plan(result).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert column(result, "contamination") == brute_force_contamination(
        texts, items, window=5
    )


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = documents(spark, ["leak" + " w" * 19, "leak" + " w" * 20])
    benchmark = spark.createDataFrame([(1, "leak")], "item_id long, text string")
    assert column(
        find_contamination(docs, benchmark), "contamination.contaminated"
    ) == [True, False]
    assert column(
        find_contamination(docs, benchmark.limit(0)), "contamination.contaminated"
    ) == [False, False]


def test_benchmark_overlap_matches_brute_force_without_shuffle(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            row["doc_id"],
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            flagged,
        )
        for row, (n_words, hits, ids, flagged) in zip(
            docs, brute_force_contamination([row["text"] for row in docs], items)
        )
    ]
    result = queries.benchmark_overlap(spark, sample_dir)
    assert sorted(result.collect()) == sorted(expected)
    assert any(row[-1] for row in expected)
    assert "Exchange" not in get_physical_plan(result)
