"""Tests that similarity joins are exact and scale roughly linearly on synthetic, templated names."""

from itertools import combinations, product
from random import Random
from string import ascii_lowercase
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventspans.operators import similarity
from eventspans.scratch import materialize
from tests.support import NO_AUTO_BROADCAST_CONF, assert_same_rows, settings


@pytest.fixture
def work(monkeypatch):
    """Record per-join counts of bucket rows (`entries`), within-bucket pairs (`meet`) and `candidates`."""
    metrics = {"entries": [], "meet": [], "candidates": []}
    pair_count_exprs = {
        "edit": "count_if(is_probe) * count_if(NOT is_probe) AS n",
        "gram": "count_if(9 * skipped <= size) * (count(*) - 1) AS n",
    }
    for kind, count_expr in pair_count_exprs.items():

        def record_buckets(
            texts,
            build_buckets=getattr(similarity, f"{kind}_buckets"),
            count_expr=count_expr,
        ):
            entries = materialize(build_buckets(texts))
            metrics["entries"].append(entries.count())
            metrics["meet"].append(
                entries.groupBy("signature")
                .agg(F.expr(count_expr))
                .agg(F.sum("n"))
                .first()[0]
            )
            return entries

        def record_candidates(
            texts, generate_candidates=getattr(similarity, f"{kind}_candidates")
        ):
            candidates = materialize(generate_candidates(texts))
            metrics["candidates"].append(candidates.count())
            return candidates

        monkeypatch.setattr(similarity, f"{kind}_buckets", record_buckets)
        monkeypatch.setattr(similarity, f"{kind}_candidates", record_candidates)
    return metrics


def fill_template_with_chars(
    template: str, count: int, seed: int, alphabet: str = "0123456789"
) -> list[str]:
    rng = Random(seed)
    return sorted(
        {
            "".join(rng.choice(alphabet) if char == "#" else char for char in template)
            for _ in range(count)
        }
    )


def join_by_edit_distance(spark, probes: list[str], targets: list[str]):
    dfs = (
        spark.createDataFrame(pa.table(side))
        for side in [{"probe": probes}, {"target": targets}]
    )
    return similarity.match_within_two_edits(*dfs, [])


def brute_force_edit_pairs(
    probes: list[str], targets: list[str], common_infix: str = "\n"
) -> list[tuple]:
    """Find all pairs within edit distance 2 with a cross join. A long `common_infix` is shortened first for speed."""
    distance = "levenshtein(replace(a, $3, 'uvwxyz'), replace(b, $3, 'uvwxyz'))"
    query = f"SELECT a, b, {distance} AS edits FROM unnest($1) p(a), unnest($2) t(b) WHERE edits <= 2"
    return duckdb.execute(query, [probes, targets, common_infix]).fetchall()


def test_edit_join_scales_linearly_for_names_with_common_infix(spark, work):
    common_infix = " The Municipal Hall of Western Nordvik "
    expected_pairs = []
    for size in (500, 2000):
        probes, targets = (
            fill_template_with_chars(f"####{common_infix}####", size, seed)
            for seed in (1, 2)
        )
        expected_pairs.append(brute_force_edit_pairs(probes, targets, common_infix))
        assert_same_rows(
            join_by_edit_distance(spark, probes, targets), expected_pairs[-1]
        )
    small_cost, large_cost = map(sum, zip(work["entries"], work["meet"]))
    assert large_cost < 6 * small_cost
    assert work["meet"][1] < work["entries"][1] / 20
    assert work["candidates"][1] < 2 * len(expected_pairs[1])


def test_edit_join_is_exact_after_repeated_bucket_splits(spark):
    rng = Random(4)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", "0", "x"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    templates = [
        "##" + "stage left, " * 6 + "##" + "0" * 40 + "##",
        "#" * 9,
        "###",
        "a#a#a#a#a#a#",
    ]
    probes, targets = (
        sorted(
            {
                apply_random_edits(text)
                for template in templates
                for text in fill_template_with_chars(template, 150, seed, "01") * 2
            }
        )
        for seed in (5, 6)
    )
    assert_same_rows(
        join_by_edit_distance(spark, probes, targets),
        brute_force_edit_pairs(probes, targets),
    )


def join_by_ngrams(spark, names: list[str]):
    return similarity.similar_names(
        spark.createDataFrame(pa.table({"name": names})), []
    ).drop("similarity")


def brute_force_similar_pairs(names: list[str]) -> list[tuple]:
    trigrams = [
        (name, {name.lower()[i : i + 3] for i in range(len(name) - 2)})
        for name in sorted(set(names))
    ]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(trigrams, 2)
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]


def test_ngram_bucket_pairs_scale_linearly_without_rare_ngrams(spark, work):
    template = "The Grand Winter Festival of Northern Lights ##########"
    match_counts = [
        join_by_ngrams(
            spark, fill_template_with_chars(template, size, 7, ascii_lowercase)
        ).count()
        for size in (8000, 32_000)
    ]
    assert work["meet"][1] < 6 * work["meet"][0] + match_counts[1]
    # Against names of the same size, a name can skip five n-grams, giving 21 pair and 56 triple signatures.
    assert work["entries"][1] < 35 * 32_000
    assert work["candidates"][1] < 32_000 / 20


def test_ngram_join_is_exact_for_highly_overlapping_or_short_names(spark):
    names = fill_template_with_chars(
        "Gala night ########", 900, 8, "012"
    ) + fill_template_with_chars("#" * 14, 500, 9, "abc")
    names += [
        name
        for size in range(3, 9)
        for name in fill_template_with_chars("#" * size, 60, size, "aAbB")
    ]
    assert_same_rows(join_by_ngrams(spark, names), brute_force_similar_pairs(names))


def fill_template_with_words(template: str, count: int, vocab_size: int) -> list[str]:
    """Generate names by filling each placeholder in `template` from its own small random vocabulary."""
    vocabularies, rng = [
        fill_template_with_chars("#" * 10, vocab_size, i, ascii_lowercase)
        for i in range(template.count("{}"))
    ], Random(10)
    return sorted(
        {template.format(*map(rng.choice, vocabularies)) for _ in range(count)}
    )


def test_ngram_join_scales_linearly_with_small_vocabulary(spark, work):
    match_counts = [
        join_by_ngrams(
            spark, fill_template_with_words("{} with {} at {}", size, 40)
        ).count()
        for size in (3000, 12_000)
    ]
    small_cost, large_cost = map(sum, zip(work["entries"], work["meet"]))
    assert large_cost < 6 * small_cost + match_counts[1]


def test_ngram_join_is_exact_in_few_passes_with_shared_vocabulary(spark, work):
    words, rng = fill_template_with_chars("#" * 7, 60, 0, ascii_lowercase), Random(11)
    names = [" ".join(rng.choices(words, k=5)) for _ in range(2000)]
    names += [name[i % 6 :] + "x" for i, name in enumerate(names[::20])]
    with patch.object(
        similarity, "_add_gram", wraps=similarity._add_gram
    ) as add_gram_spy:
        assert_same_rows(join_by_ngrams(spark, names), brute_force_similar_pairs(names))
    assert add_gram_spy.call_count <= 4
    assert work["entries"][0] + work["meet"][0] < 100 * len(names)


def test_ngram_join_is_exact_after_reordering_ngrams_within_buckets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_PAIRS_PER_GRAM", 1)
    names = (
        fill_template_with_words("{} with {} at {}", 900, 8)
        + fill_template_with_words("{} {}", 60, 8)
        + fill_template_with_words("{}", 9, 8)
    )
    names += [name.upper() for name in names[::7]] + [
        name[i % 8 :] + "x" for i, name in enumerate(names[::3])
    ]
    names += ["".join(letters) for letters in product(*zip("ababab", "ABABAB"))]
    with patch.object(
        similarity, "_ordered_anew", wraps=similarity._ordered_anew
    ) as reorder_spy:
        assert_same_rows(join_by_ngrams(spark, names), brute_force_similar_pairs(names))
    assert reorder_spy.called


def test_large_input_with_medium_buckets_emits_few_entries_per_name(spark, work):
    names = fill_template_with_chars("#" * 12, 52_000, 12, ascii_lowercase[:16])
    near_duplicates = [(name, name + "x") for name in names[::500]]
    matches = join_by_ngrams(
        spark, names + [variant for _, variant in near_duplicates]
    ).collect()
    assert set(near_duplicates) <= set(map(tuple, matches))
    assert work["entries"][0] <= 3 * (len(names) + len(near_duplicates))


def test_large_input_path_is_exact_with_bucket_splits_and_no_broadcast(
    spark, monkeypatch
):
    for setting, value in {
        "_FEW_NAMES": 0,
        "_PAIRS_PER_ROW": 8,
        "_MOST_BROADCAST_GRAMS": 0,
    }.items():
        monkeypatch.setattr(similarity, setting, value)
    names = fill_template_with_chars(
        "Gala night ########", 900, 8, "012"
    ) + fill_template_with_chars("#" * 14, 500, 9, "abc")
    with settings(spark, NO_AUTO_BROADCAST_CONF), patch.object(
        similarity, "_add_gram", wraps=similarity._add_gram
    ) as add_gram_spy:
        assert_same_rows(join_by_ngrams(spark, names), brute_force_similar_pairs(names))
    assert add_gram_spy.call_count > 1
