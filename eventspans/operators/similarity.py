"""Exact string similarity joins. Texts are compared only if they share a signature, not merely a group key.

Texts with the same signature form a bucket. Templated names concentrate in a few buckets, where pairwise comparison
would be quadratic. Oversized buckets are therefore split repeatedly using longer signatures. No bucket is dropped and
no matching pair is lost.

Spark estimates exploded rows at their pre-explode size and would broadcast them, so the joins use merge hints.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.operators.keys import lookup
from eventspans.scratch import materialize
from eventspans.session import get_shuffle_partitions

MAX_EDITS = 2
MIN_SIMILARITY_PERCENT = 80

_SEGMENTS = 6
_SKETCH_WORDS = 4
# Re-ranking a bucket shuffles all its grams, which is only worthwhile if it has several times more pairs than grams.
_PAIRS_PER_GRAM = 4
# At or below this many pairs per name, another pass over the oversized buckets costs more than comparing their pairs.
_PAIRS_PER_NAME = 4
# Writing and shuffling a row costs as much as hundreds of sketch comparisons in a join. This is negligible for small
# inputs, but above `_FEW_NAMES` a bucket is split only if it has over `_PAIRS_PER_ROW` pairs per row the split needs.
_FEW_NAMES = 50_000
_PAIRS_PER_ROW = 256
_MOST_BROADCAST_GRAMS = 2_000_000
_GRAM_BITS = 40
_NAME = ["id", "scope", "size", "slack", "sketch"]


def match_within_two_edits(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all `probe` and `target` pairs with equal `keys` whose lower-cased texts are at most two edits apart.

    The result is exact and includes the Levenshtein `distance`.
    """
    combined = probes.selectExpr(*keys, "probe AS name", "true AS is_probe")
    combined = combined.union(targets.selectExpr(*keys, "target", "false"))
    texts = materialize(
        _with_id_and_scope(combined, keys).withColumn("text", F.lower("name"))
    )
    left = texts.selectExpr("id AS id_a", *keys, "name AS probe")
    right = texts.selectExpr("id AS id_b", *keys, "name AS target")
    return (
        lookup(
            lookup(edit_candidates(texts), left, ["id_a"], "inner"),
            right,
            ["id_b", *keys],
            "inner",
        )
        .select(*keys, "probe", "target")
        .withColumn(
            "distance", F.levenshtein(F.lower("probe"), F.lower("target"), MAX_EDITS)
        )
        .filter("distance >= 0")
    )


def edit_candidates(texts: DataFrame) -> DataFrame:
    """Return candidate id pairs for probes and targets in the same `scope` that may be within two edits."""
    entries = edit_buckets(texts).withColumn(
        "segments", F.expr("array(left(rest, seam), substr(rest, seam + 1))")
    )
    probes = (
        entries.filter("is_probe")
        .selectExpr("id AS id_a", "signature", "segments AS a")
        .hint("merge")
    )
    targets = entries.filter("NOT is_probe").selectExpr(
        "id AS id_b", "signature", "segments AS b"
    )
    # `levenshtein` returns -1 above its threshold, which `pmod` maps to `MAX_EDITS + 1`.
    distance_sql = " + ".join(
        f"pmod(levenshtein(a[{i}], b[{i}], {MAX_EDITS}), {MAX_EDITS + 2})"
        for i in range(2)
    )
    candidates = lookup(probes, targets, ["signature"], "inner")
    return (
        candidates.filter(f"{distance_sql} <= {MAX_EDITS}")
        .select("id_a", "id_b")
        .distinct()
    )


def edit_buckets(texts: DataFrame) -> DataFrame:
    """Assign each text to buckets, with `rest` holding the remainder not covered by the bucket's `signature`.

    Each target is split into segments. Two edits affect at most two segments, so a matching probe contains the others
    unchanged. The pair therefore shares a bucket in which their remainders are still within two edits. This is the
    same problem on a third of the text, so oversized buckets are split recursively after stripping the common prefix
    and suffix of their remainders.

    Each resulting bucket either has no more pairs than entries, or has targets that differ in only two characters.
    """
    lengths_sql = f"IF(is_probe, sequence(length(text) - {MAX_EDITS}, length(text) + {MAX_EDITS}), array(length(text)))"
    pending = texts.selectExpr(
        "id",
        "is_probe",
        "scope AS signature",
        "text AS rest",
        f"explode({lengths_sql}) AS size",
    )
    finalized = []
    while True:
        entries = materialize(_segment_pair_signatures(pending))
        oversized = materialize(_crowded_buckets(entries))
        if oversized.isEmpty():
            return reduce(DataFrame.union, finalized, entries)
        finalized.append(lookup(entries, oversized, ["signature"], "left_anti"))
        trim_exprs = [
            "substr(rest, head + 1, length(rest) - head - tail) AS rest",
            "size - head - tail AS size",
        ]
        members = lookup(entries, oversized, ["signature"], "inner")
        pending = members.selectExpr("id", "is_probe", "signature", *trim_exprs)


def _segment_pair_signatures(entries: DataFrame) -> DataFrame:
    """Generate one signature per pair of segments in `rest` by hashing the text outside that pair.

    Segment boundaries are based on a target of length `size`. In a probe, either segment may change length: the first
    by `shift`, and both combined by `growth`.
    """
    segment_pairs = ", ".join(
        f"struct({first}, {second})"
        for first, second in combinations(range(_SEGMENTS), MAX_EDITS)
    )
    bounds = {
        "a": ("first", "0"),
        "b": ("first + 1", "shift"),
        "c": ("second", "shift"),
        "d": ("second + 1", "growth"),
    }
    return (
        # Each row explodes into dozens, so repartition across all tasks even when the input is small.
        entries.repartition(get_shuffle_partitions(entries.sparkSession))
        .selectExpr(
            "*",
            f"greatest(least(size, {_SEGMENTS}), {MAX_EDITS}) AS parts",
            "length(rest) - size AS growth",
        )
        .selectExpr("*", f"inline(array({segment_pairs})) AS (first, second)")
        .filter("size >= 0 AND second < parts")
        .selectExpr(
            "*",
            f"explode(IF(is_probe, sequence(-{MAX_EDITS}, {MAX_EDITS}), array(0))) AS shift",
        )
        .filter(f"abs(shift) + abs(growth - shift) <= {MAX_EDITS}")
        .selectExpr(
            "*",
            *(
                f"int(({index}) * size DIV parts) + {offset} AS {name}"
                for name, (index, offset) in bounds.items()
            ),
        )
        .filter("a <= b AND c <= d")
        # For adjacent segments it does not matter which one changed length, so keep only one variant.
        .filter("second > first + 1 OR shift = 0 OR shift < 0 AND c = d")
        .selectExpr(
            "id",
            "is_probe",
            """xxhash64(signature, size, first, second, left(rest, a), substr(rest, b + 1, c - b), substr(rest, d + 1))
                AS signature""",
            "substr(rest, a + 1, b - a) || substr(rest, c + 1, d - c) AS rest",
            "b - a + d - c - growth AS size",
            "IF(second > first + 1, b - a, 0) AS seam",
        )
    )


def _crowded_buckets(entries: DataFrame) -> DataFrame:
    """Return the splittable buckets that have more pairs than entries.

    `head` and `tail` are the lengths of the common prefix and suffix of each bucket's `rest` values.
    """

    def common_prefix_length_sql(text_sql: str) -> str:
        char_matches = f"zip_with(split(min({text_sql}), ''), split(max({text_sql}), ''), (a, b) -> a <=> b AND a <> '')"
        return f"int(array_position(array_append({char_matches}, false), false)) - 1"

    bucket_loads = entries.groupBy("signature").agg(
        F.expr("count_if(is_probe) * count_if(NOT is_probe) / count(*) AS load")
    )
    affix_exprs = [
        f"{common_prefix_length_sql('rest')} AS head",
        f"{common_prefix_length_sql('reverse(rest)')} AS tail",
    ]
    return (
        lookup(
            entries.filter(F.col("size") > MAX_EDITS),
            bucket_loads.filter("load > 1"),
            ["signature"],
            "left_semi",
        )
        .groupBy("signature")
        .agg(
            *map(
                F.expr,
                [*affix_exprs, "min(length(rest)) AS shortest", "max(size) AS size"],
            )
        )
        .withColumn("tail", F.expr("least(tail, shortest - head)"))
        .filter(f"size - head - tail > {MAX_EDITS}")
        .select("signature", "head", "tail")
    )


def similar_names(names: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all pairs of distinct names with equal `keys` and a lower-cased 3-gram Jaccard `similarity` >= 0.8."""
    grams_sql = "array_distinct(transform(sequence(1, size(letters) - 2), i -> array_join(slice(letters, i, 3), '')))"
    profiles = materialize(
        _with_id_and_scope(names.select(*keys, "name"), keys)
        .selectExpr("*", "split(lower(name), '') AS letters")
        .filter("size(letters) >= 3")
        .selectExpr("* EXCEPT (letters)", f"{grams_sql} AS grams")
        # The id is copied into each of the name's buckets, and an integer is much smaller than a digest.
        .withColumn("id", F.monotonically_increasing_id())
    )
    left = profiles.selectExpr("id AS id_a", *keys, "struct(name, grams) AS a")
    right = profiles.selectExpr("id AS id_b", *keys, "struct(name, grams) AS b")
    return (
        lookup(
            lookup(gram_candidates(profiles), left, ["id_a"], "inner"),
            right,
            ["id_b", *keys],
            "inner",
        )
        .selectExpr(
            *keys,
            "least(a.name, b.name) AS name_a",
            "greatest(a.name, b.name) AS name_b",
            "size(array_intersect(a.grams, b.grams)) / size(array_union(a.grams, b.grams)) AS similarity",
        )
        .filter(F.col("similarity") >= MIN_SIMILARITY_PERCENT / 100)
    )


def gram_candidates(profiles: DataFrame) -> DataFrame:
    """Return candidate id pairs for names in the same `scope` whose `grams` may meet the similarity threshold.

    Each gram flips one bit of its name's sketch, so the Hamming distance between two sketches is a lower bound on the
    number of differing grams. This prunes nearly every pair in a bucket without fetching its grams.
    """
    entries = gram_buckets(profiles)

    def project_join_side(rows: DataFrame, suffix: str) -> DataFrame:
        fields = {"id": "id", "size": "size", "left": "size - skipped"}
        fields |= {f"word{word}": f"sketch[{word}]" for word in range(_SKETCH_WORDS)}
        return rows.selectExpr(
            "signature",
            *(f"{value} AS {name}_{suffix}" for name, value in fields.items()),
        )

    smaller_names = project_join_side(entries.filter(_can_be_smaller_sql()), "a").hint(
        "merge"
    )
    hamming_sql = " + ".join(
        f"bit_count(word{word}_a ^ word{word}_b)" for word in range(_SKETCH_WORDS)
    )
    return (
        lookup(smaller_names, project_join_side(entries, "b"), ["signature"], "inner")
        .filter(
            _meets_threshold_sql(
                f"least(left_a, left_b, (size_a + size_b - ({hamming_sql})) DIV 2)",
                "size_a + size_b",
            )
        )
        .filter("size_a < size_b OR size_a = size_b AND id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )


def gram_buckets(profiles: DataFrame) -> DataFrame:
    """Assign each name to buckets, recording how many of its grams were `skipped` to build each `signature`.

    Uses prefix filtering (Xiao et al., 2008) on grams sorted by ascending frequency. A similar name lacks at most a
    fifth of a name's grams, so their first shared gram appears early in both, as do the second and third. An
    oversized bucket is therefore split on the next shared gram, provided this at least halves its pair count.

    This fails for correlated grams, such as those of one word: the next gram is rare overall but shared by the whole
    bucket. Such a bucket becomes its own `scope`, in which the remaining grams are recounted and re-ranked. If that
    does not halve its pair count either, the names are highly similar and are compared without further splitting.
    Splitting also stops once the remaining oversized buckets total only a few pairs per name.

    For large inputs, a bucket counts as oversized only if its pair count justifies the rows a split would write. The
    others are compared directly, which takes a bounded number of comparisons per entry and writes nothing.
    """
    names = materialize(_with_gram_slack(profiles))
    name_count = names.count()
    entries = materialize(_add_gram(names))
    finalized = []
    pair_budget = _PAIRS_PER_NAME * name_count
    row_cost = _PAIRS_PER_ROW if name_count > _FEW_NAMES else 0
    while True:
        entries = _lengthen_signatures(entries, names, pair_budget, row_cost)
        sizes = _bucket_sizes(entries, "sum(size - skipped) AS grams")
        oversized = materialize(
            sizes.filter(f"pairs > {max(_PAIRS_PER_GRAM, row_cost)} * grams").drop(
                "grams"
            )
        )
        if _total_pairs(oversized) <= pair_budget:
            return reduce(DataFrame.union, finalized, entries)
        names = materialize(_ordered_anew(_bucket_members(entries, oversized, names)))
        child_entries = materialize(_add_gram(names))
        unsplit_buckets = materialize(
            _evaluate_splits(child_entries).filter("NOT halved").select("parent")
        )
        split_buckets = oversized.select("signature").subtract(unsplit_buckets)
        finalized.append(lookup(entries, split_buckets, ["signature"], "left_anti"))
        entries = lookup(child_entries, unsplit_buckets, ["parent"], "left_anti")


def _lengthen_signatures(
    entries: DataFrame, names: DataFrame, pair_budget: int, row_cost: int
) -> DataFrame:
    """Repeatedly split oversized buckets on the next gram, using the gram order in `names`.

    Stop when no split halves a bucket's pair count, or the oversized buckets total at most `pair_budget` pairs.
    """
    finalized = []
    while True:
        sizes = _bucket_sizes(entries, "sum(slack - skipped + 1) AS finer")
        oversized = materialize(
            sizes.filter(f"4 * pairs > finer AND pairs > {row_cost} * finer")
        )
        if _total_pairs(oversized) <= pair_budget:
            break
        child_entries = materialize(
            _add_gram(_bucket_members(entries, oversized, names))
        )
        split_buckets = materialize(
            _evaluate_splits(child_entries).filter("halved").select("parent")
        )
        if split_buckets.isEmpty():
            break
        finalized.append(
            lookup(entries, split_buckets.toDF("signature"), ["signature"], "left_anti")
        )
        entries = lookup(child_entries, split_buckets, ["parent"], "left_semi")
    return reduce(DataFrame.union, finalized, entries)


def _total_pairs(buckets: DataFrame) -> int:
    return buckets.selectExpr("coalesce(sum(pairs), 0)").first()[0]


def _bucket_sizes(entries: DataFrame, split_cost_sql: str) -> DataFrame:
    """Compute each bucket's number of `pairs`, the size of the `smallest` name in any pair, and its split cost."""
    min_size = F.expr(f"min(size) FILTER (WHERE {_can_be_smaller_sql()}) AS smallest")
    return entries.groupBy("signature").agg(
        _pair_count(), min_size, F.expr(split_cost_sql)
    )


def _bucket_members(
    entries: DataFrame, buckets: DataFrame, names: DataFrame
) -> DataFrame:
    """Return the entries in `buckets` with their grams.

    `slack` is capped based on the bucket's smallest name, since only a much smaller match can use all of it.
    """
    max_slack_sql = f"int((100L * size - {MIN_SIMILARITY_PERCENT}L * smallest) DIV {100 + MIN_SIMILARITY_PERCENT})"
    return (
        lookup(entries, buckets, ["signature"], "inner")
        .withColumn("slack", F.expr(f"least(slack, {max_slack_sql})"))
        .filter("skipped <= slack")
        .join(names.select("id", "scope", "rarest"), ["id", "scope"])
    )


def _evaluate_splits(child_entries: DataFrame) -> DataFrame:
    """Flag each `parent` bucket as `halved` if its child buckets total at most half as many pairs."""
    child_buckets = child_entries.groupBy("parent", "before", "signature").agg(
        _pair_count()
    )
    return child_buckets.groupBy("parent").agg(
        F.expr("2 * sum(pairs) <= max(before) AS halved")
    )


def _pair_count() -> Column:
    return F.expr(f"count_if({_can_be_smaller_sql()}) * (count(*) - 1) AS pairs")


def _with_gram_slack(profiles: DataFrame) -> DataFrame:
    """Build each name's initial entry with its `slack`, the number of its grams that a match may lack.

    Grams unique to the name count as already `skipped`.
    """
    sketch_word_template = f"bit_xor(IF(pmod(shiftright(gram, 6), {_SKETCH_WORDS}) = {{}}, shiftleft(1L, int(gram & 63)), 0))"
    names = _sort_grams_by_frequency(
        profiles,
        "int(count(*)) AS size",
        f"int(count(*) * {100 - MIN_SIMILARITY_PERCENT} DIV 100) AS slack",
        f"array({', '.join(map(sketch_word_template.format, range(_SKETCH_WORDS)))}) AS sketch",
    )
    return _initial_bucket_entries(names.selectExpr("*", "0 AS skipped", "0L AS pairs"))


def _ordered_anew(members: DataFrame) -> DataFrame:
    """Build entries like `_with_gram_slack`, re-ranking the grams after each signature with its bucket as the scope."""
    suffixes = members.selectExpr(
        "* EXCEPT (scope, rarest)",
        "signature AS scope",
        "slice(rarest, at + 1, size) AS grams",
    )
    suffixes = materialize(
        suffixes.repartition(get_shuffle_partitions(members.sparkSession))
    )
    return _initial_bucket_entries(
        suffixes.join(
            _sort_grams_by_frequency(suffixes).hint("merge"), ["id", "scope"], "left"
        ).fillna({"lone": 0})
    )


def _sort_grams_by_frequency(names: DataFrame, *extra_aggs: str) -> DataFrame:
    """Sort each name's hashed grams by ascending frequency within its `scope`.

    The result has the sorted grams in `rarest`, the number of grams unique to the name in `lone`, and `extra_aggs`.

    Each gram is packed into one integer, with its count in the high bits and its hash in the low bits. Hash collisions
    can only add candidates. While the counts are small enough to broadcast, a name's grams stay within one task.
    """
    gram_hash = F.shiftrightunsigned(F.xxhash64("scope", "gram"), 64 - _GRAM_BITS)
    grams = names.selectExpr("id", "scope", "explode(grams) AS gram").withColumn(
        "gram", gram_hash
    )
    shared_grams = materialize(grams.groupBy("gram").count().filter("count > 1"))
    grams_with_counts = lookup(
        grams,
        (
            F.broadcast(shared_grams)
            if shared_grams.count() <= _MOST_BROADCAST_GRAMS
            else shared_grams
        ),
        ["gram"],
    )
    sort_key_sql = f"shiftleft(least(coalesce(count, 1), {2 ** (63 - _GRAM_BITS) - 1}), {_GRAM_BITS}) | gram"
    gram_aggs = [
        f"sort_array(collect_list({sort_key_sql})) AS rarest",
        "int(count_if(count IS NULL)) AS lone",
    ]
    return grams_with_counts.groupBy("id", "scope").agg(
        *map(F.expr, [*gram_aggs, *extra_aggs])
    )


def _initial_bucket_entries(names: DataFrame) -> DataFrame:
    initial_exprs = ["scope AS signature", "skipped + lone AS skipped", "lone AS at"]
    return names.selectExpr(*_NAME, "rarest", "pairs", *initial_exprs).filter(
        "skipped <= slack"
    )


def _add_gram(entries: DataFrame) -> DataFrame:
    """Extend each signature with every gram reachable from position `at` within the remaining slack.

    Names in a bucket that have run out of grams all receive the same signature.
    """
    max_skips_sql = "least(slack - skipped, greatest(array_size(rarest) - at, 0))"
    return entries.selectExpr(
        "*", f"explode(sequence(0, {max_skips_sql})) AS skips"
    ).selectExpr(
        "signature AS parent",
        "pairs AS before",
        "xxhash64(signature, get(rarest, at + skips)) AS signature",
        "skipped + skips AS skipped",
        "at + skips + 1 AS at",
        *_NAME,
    )


def _meets_threshold_sql(overlap: str, combined_size: str) -> str:
    return f"{100 + MIN_SIMILARITY_PERCENT}L * ({overlap}) >= {MIN_SIMILARITY_PERCENT}L * ({combined_size})"


def _can_be_smaller_sql() -> str:
    """Return a predicate for entries that can be the smaller name of a pair.

    The smaller name must share a larger fraction of its grams, so it can skip fewer.
    """
    return _meets_threshold_sql("size - skipped", "2 * size")


def _with_id_and_scope(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows and add `id`, a compact surrogate key for joins, and `scope`, a hash of `keys`."""
    row_hash = F.unhex(F.md5(F.to_json(F.struct(*rows.columns))))
    return rows.distinct().withColumns(
        {"id": row_hash, "scope": F.xxhash64(F.lit(0), *keys)}
    )
