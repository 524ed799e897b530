"""Entity resolution: assign each show a stable id, even as its listings change over time.

A performance is a name at a venue on a date. A billing groups all performances with the same city, venue and name,
ignoring case and punctuation. Billings are linked only on evidence involving a shared date or venue, so a common
title listed at many venues remains many shows. A show is a connected component of linked billings.

Most billings have no edges, so each step prefilters candidate rows by hash and shuffles only those.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventspans.functions.geo import has_valid_position
from eventspans.functions.schedule import DEFAULT_SCHEDULE, Schedule
from eventspans.functions.stamps import surrogate_id
from eventspans.functions.text import STORED_NAME_LENGTH, truncate_name, words
from eventspans.operators.coordinates import POINT, parse_coordinates
from eventspans.operators.graphs import label_components
from eventspans.operators.keys import drop_null_keys, lookup
from eventspans.operators.names import with_canonical_venue
from eventspans.operators.pruning import likely_groups, likely_matches, split_by_keys
from eventspans.operators.snapshots import (
    snapshot_array,
    snapshot_days,
    with_requesting_snapshots,
)
from eventspans.schemas import PERFORMANCE_KEY
from eventspans.scratch import materialize

# A show's id is derived from `founder`, its earliest known billing. `first_show_id` never changes.
REGISTER_SCHEMA = {
    "billing": "string",
    "founder": "string",
    "known_since": "date",
    "show_id": "string",
    "first_show_id": "string",
}

# A replacement billing must appear in the snapshot that removes the old billing, or in the next one.
_HANDOVER_SNAPSHOTS = 2

_STATUS = """CASE
    WHEN last_seen = latest THEN 'listed'
    WHEN show_last_seen IS DISTINCT FROM last_seen THEN IF(hall_last_seen <=> show_last_seen, 'renamed', 'moved')
    WHEN dropped_in IS NULL THEN IF(start_date < latest, 'played', 'unconfirmed')
    WHEN new_date IS NULL THEN 'cancelled'
    ELSE 'postponed' END"""


class ShowResolution(NamedTuple):
    """The resolved `performances`, and the billing-to-id registry (`register`) to pass to the next run."""

    performances: DataFrame
    register: DataFrame


def identify_shows(
    occurrences: DataFrame,
    aliases: DataFrame,
    stored_events: DataFrame,
    registry: DataFrame,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> ShowResolution:
    """Return every listed or stored performance with its `show_id`, its stored `event_id` if any, and its status.

    Billings that share an id in the previous run's `registry` stay linked even if the evidence changes. An id therefore
    never splits, and changes only when two shows are merged, as reported by `retired_id_mapping`. `status` is one of:

    listed       present in the latest snapshot
    renamed      the show remained listed for that date under another name
    moved        the show remained listed for that date at another venue
    postponed    removed by a snapshot that requested its date and added a later `new_date` to the show
    cancelled    removed by a snapshot that requested its date, with no replacement
    played       its date passed without it being removed
    unconfirmed  still upcoming, but no snapshot has covered its date and city since it was last seen
    """
    snapshots = snapshot_days(occurrences)
    performances = _merge_performances(
        _listed_performances(occurrences, aliases), stored_events, aliases
    )
    performances = _with_snapshot_changes(
        with_requesting_snapshots(performances, snapshots, schedule), occurrences
    )
    performances = materialize(performances, compact=True)
    billings = performances.groupBy("billing", "city", "hall", "title").agg(
        F.expr("array_distinct(flatten(collect_set(seen_in))) AS listed_in"),
        F.expr("collect_set(start_date) AS days"),
        F.expr("min(least(first_seen, stored_on)) AS known_since"),
        F.expr("count(*) AS performances"),
        F.expr(
            "arrays_overlap(collect_set(dropped_in), collect_set(added_in)) AS trades_days"
        ),
    )
    billings = materialize(billings, compact=True)
    edges = _extended_title_edges(billings).union(
        _replacement_edges(performances, billings)
    )
    edges = edges.union(_same_coordinates_edges(performances)).union(
        _truncated_title_edges(performances)
    )
    registry = _extend_registry(registry, billings, edges)

    shows = _with_show(performances, billings, registry).withColumn(
        "latest", F.array_max(snapshot_array(snapshots))
    )
    resolved = shows.withColumns(
        {"show_id": _show_id(), "status": F.expr(_STATUS)}
    ).selectExpr(
        "show_id",
        "city",
        "location AS venue",
        *["name", "start_date", "event_id", "first_seen", "last_seen", "status"],
        "IF(status = 'postponed', new_date, NULL) AS new_date",
    )
    return ShowResolution(resolved, registry)


def retired_id_mapping(registry: DataFrame) -> DataFrame:
    """Map every previously issued `retired_id` to the `show_id` it was merged into."""
    return (
        registry.filter("first_show_id <> show_id")
        .selectExpr("first_show_id AS retired_id", "show_id")
        .distinct()
    )


def predict_pair_matches(
    pairs: DataFrame,
    occurrences: DataFrame,
    aliases: DataFrame,
    performances: DataFrame,
) -> DataFrame:
    """Add `predicted`: whether listings `seq_a` and `seq_b` resolve to the same show. Null if either has no show."""
    seq_ids = materialize(
        pairs.selectExpr("explode(array(seq_a, seq_b)) AS seq").distinct()
    )
    listings = likely_matches(
        occurrences.select("seq", *PERFORMANCE_KEY), seq_ids, ["seq"]
    )
    join_keys = ["city", "venue", "name", "start_date"]
    listings = materialize(
        with_canonical_venue(
            listings.join(seq_ids, "seq", "left_semi"), aliases
        ).select("seq", *join_keys)
    )
    candidates = likely_matches(
        performances.select(*join_keys, "show_id"), listings, join_keys
    )
    shows = materialize(
        lookup(listings, candidates, join_keys, "inner")
        .groupBy("seq")
        .agg(F.min("show_id"))
    )
    joined = lookup(
        lookup(pairs, shows.toDF("seq_a", "_a"), ["seq_a"]),
        shows.toDF("seq_b", "_b"),
        ["seq_b"],
    )
    return joined.withColumn("predicted", F.expr("_a = _b")).drop("_a", "_b")


def _extend_registry(
    registry: DataFrame, billings: DataFrame, match_edges: DataFrame
) -> DataFrame:
    """Upsert billings into the registry. A show keeps its oldest id, or gets a new one if all its billings are new."""
    new_billings = billings.join(registry, "billing", "left_anti").selectExpr(
        "billing", "billing AS founder", "known_since"
    )
    all_billings = registry.unionByName(new_billings, allowMissingColumns=True)
    edges = materialize(
        match_edges.union(registry.select("billing", "founder"))
        .filter("a <> b")
        .distinct()
    )
    endpoints = edges.selectExpr("explode(array(a, b)) AS billing")
    linked, isolated = split_by_keys(all_billings, endpoints, ["billing"])
    linked = materialize(
        label_components(linked.withColumn("node", F.col("billing")), edges),
        compact=True,
    )
    oldest = linked.groupBy("node").agg(
        F.expr("min(struct(show_id IS NULL, known_since, founder)) AS oldest")
    )
    merged = lookup(linked, oldest, ["node"]).select(
        "billing", "oldest.founder", "oldest.known_since", "first_show_id"
    )
    updated = merged.union(isolated.select(*merged.columns)).withColumn(
        "show_id", _show_id()
    )
    return materialize(
        updated.withColumn("first_show_id", F.coalesce("first_show_id", "show_id")),
        compact=True,
    )


def _show_id() -> Column:
    return surrogate_id("show", "founder")


def _listed_performances(occurrences: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the feed's performances with the snapshots containing them and a hash of one valid position (`point`)."""
    # Pack date and snapshot into one bigint so strings are shuffled once per group. The date range bounds the set size.
    packed_dates = "shiftleft(bigint(unix_date(start_date)), 32) + unix_date(snapshot) + 2147483648"
    grouped = drop_null_keys(occurrences, PERFORMANCE_KEY).groupBy(
        "city", "location", "name", *POINT
    )
    grouped = parse_coordinates(
        grouped.agg(F.expr(f"collect_set({packed_dates}) AS sightings"))
    )
    grouped = grouped.withColumn(
        "point", F.when(has_valid_position(), F.xxhash64(*POINT))
    )
    exploded = with_canonical_venue(grouped, aliases, into="location").withColumn(
        "sighting", F.explode("sightings")
    )
    exploded = exploded.selectExpr(
        "*",
        "date_from_unix_date(int(shiftright(sighting, 32))) AS start_date",
        "date_from_unix_date(int((sighting & 4294967295) - 2147483648)) AS snapshot",
    )
    aggregates = [
        "min(snapshot) AS first_seen",
        "max(snapshot) AS last_seen",
        "sort_array(collect_set(snapshot)) AS seen_in",
    ]
    return exploded.groupBy(*PERFORMANCE_KEY).agg(
        *map(F.expr, aggregates), F.min("point").alias("point")
    )


def _merge_performances(
    listed: DataFrame, stored_events: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Match listed performances to their stored events, and include stored performances that were never listed.

    Both sides have one row per performance before the union. Dates for the same name are adjacent in the output.
    """
    partition_keys = ["city", "location", "stored_name"]
    stored = (
        with_canonical_venue(
            drop_null_keys(stored_events, PERFORMANCE_KEY), aliases, into="location"
        )
        .withColumnRenamed("name", "stored_name")
        .groupBy(*partition_keys, "start_date")
        .agg(
            F.expr("min(id) AS event_id"), F.expr("date(min(created_at)) AS stored_on")
        )
    )
    day_window = Window.partitionBy(*partition_keys, "start_date")
    event_columns = {
        column: F.max(column).over(day_window) for column in ["event_id", "stored_on"]
    }
    return (
        listed.withColumn("stored_name", truncate_name("name"))
        .unionByName(stored, allowMissingColumns=True)
        .repartition(*partition_keys)
        .withColumns(
            {**event_columns, "listed_names": F.count("name").over(day_window)}
        )
        .filter("name IS NOT NULL OR listed_names = 0")
        .withColumn("name", F.coalesce("name", "stored_name"))
        .withColumns(
            {"hall": _normalize_text("location"), "title": _normalize_text("name")}
        )
        .withColumn("billing", _billing_key(F.col("title")))
        .drop("listed_names")
    )


def _with_snapshot_changes(
    performances: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Add the snapshots that a performance was `added_in` and finally `dropped_in`, and all its `withdrawals`.

    Only snapshots that requested its date and returned listings for its city count, so a skipped city cancels nothing.
    A withdrawal is a `snapshot` missing the performance; `waited` counts the intervening snapshots since it was seen.
    """
    city_snapshots = occurrences.select("city", "snapshot").distinct()
    city_coverage = materialize(
        city_snapshots.groupBy("city").agg(F.collect_set("snapshot").alias("answered"))
    )
    covering_snapshots = "array_intersect(asked_by, answered)"
    # The first covering snapshots after each occurrence, or the earliest ones for a performance that was never listed.
    next_snapshots = f"""flatten(transform(coalesce(seen_in, array(NULL)), seen -> transform(
        slice(filter({covering_snapshots}, snapshot -> seen IS NULL OR snapshot > seen), 1, {_HANDOVER_SNAPSHOTS}),
        (snapshot, waited) -> named_struct('snapshot', snapshot, 'waited', waited))))"""
    return lookup(performances, city_coverage, ["city"]).selectExpr(
        "* EXCEPT (asked_by, answered)",
        f"IF(get({covering_snapshots}, 0) < first_seen, first_seen, NULL) AS added_in",
        f"get(filter({covering_snapshots}, snapshot -> last_seen IS NULL OR snapshot > last_seen), 0) AS dropped_in",
        f"filter({next_snapshots}, turn -> array_contains(seen_in, turn.snapshot) IS NOT TRUE) AS withdrawals",
    )


def _normalize_text(column: str) -> Column:
    """Normalize text to space-separated tokens, leaving it unchanged if it has no letters or digits."""
    return F.when(
        F.col(column).rlike(r"[\p{L}\p{N}]"), F.array_join(words(column), " ")
    ).otherwise(F.col(column))


def _billing_key(title: Column) -> Column:
    return F.md5(F.to_json(F.struct("city", "hall", title.alias("title"))))


def _is_mixed_group_sql(condition: str) -> str:
    """Build a SQL aggregate that checks whether some, but not all, rows in a group satisfy `condition`."""
    return f"bool_or({condition}) AND NOT bool_and({condition})"


def _extended_title_edges(billings: DataFrame) -> DataFrame:
    """Link billings that share a venue and a date, and whose titles differ by one added word such as "VIP"."""
    deletion_hashes = "transform(title, (left_out, i) -> xxhash64(filter(title, (word, j) -> j <> i)))"
    variants = billings.withColumn("title", F.split("title", " ")).selectExpr(
        *["billing", "city", "hall", "days"],
        f"posexplode(array_prepend(IF(size(title) > 1, {deletion_hashes}, array()), xxhash64(title))) AS (left_out, words)",
    )
    variants = materialize(
        likely_groups(
            variants, ["city", "hall", "words"], _is_mixed_group_sql("left_out = 0")
        )
    )
    shortened = variants.filter("left_out > 0").selectExpr(
        "billing AS b", "city", "hall", "days AS other_days", "words"
    )
    full_titles = variants.filter("left_out = 0").selectExpr(
        "billing AS a", "city", "hall", "days", "words"
    )
    matched = lookup(
        shortened.hint("merge"), full_titles, ["city", "hall", "words"], "inner"
    )
    return matched.filter("arrays_overlap(days, other_days)").select("a", "b")


def _truncated_title_edges(performances: DataFrame) -> DataFrame:
    """Link a long title to the truncated title under which one of its performances is stored."""
    truncated = performances.filter(
        F.col("event_id").isNotNull() & (F.length("name") > STORED_NAME_LENGTH)
    )
    return truncated.select("billing", _billing_key(_normalize_text("stored_name")))


def _same_coordinates_edges(performances: DataFrame) -> DataFrame:
    """Link billings whose venue names differ but that share a city, title, date and coordinates."""
    match_keys = ["city", "title", "start_date", "point"]
    candidates = performances.filter("point IS NOT NULL").select(*match_keys, "billing")
    candidates = materialize(likely_groups(candidates, match_keys, "count(*) > 1"))
    groups = candidates.groupBy(*match_keys).agg(
        F.expr("min(billing) AS a"), F.expr("count(*) AS names")
    )
    return lookup(candidates, groups.filter("names > 1"), match_keys, "inner").select(
        "a", "billing"
    )


def _replacement_edges(performances: DataFrame, billings: DataFrame) -> DataFrame:
    """Link a billing that a snapshot removes entirely to one first listed in that snapshot or the next.

    The replacement must match on two of date, venue and title. A date and venue match must retain half the old title's
    words. Otherwise the titles must share a bigram, and either two thirds of the longer title or all of the shorter.
    If several billings are removed or added at once, the match is ambiguous and no edge is created.
    The edge is created even if the old billing reappears in a later snapshot.
    """
    offsets = f"sequence(0, {_HANDOVER_SNAPSHOTS - 1})"
    additions = f"transform({offsets}, waited -> named_struct('snapshot', added_in, 'waited', waited))"
    changed = performances.filter("added_in IS NOT NULL OR size(withdrawals) > 0")
    bigrams = "transform(words, (word, i) -> coalesce(word || ' ' || get(words, i + 1), title))"
    blocking_rules = (
        "stack(3, start_date, hall, NULL, start_date, NULL, phrase, NULL, hall, phrase)"
    )
    transitions = (
        lookup(
            changed,
            billings.select("billing", "listed_in").filter("size(listed_in) > 0"),
            ["billing"],
        )
        .selectExpr("*", "explode(array(true, false)) AS leaves")
        .selectExpr("*", f"inline(IF(leaves, withdrawals, {additions}))")
        .filter(
            "IF(leaves, array_contains(listed_in, snapshot) IS NOT TRUE, snapshot = array_min(listed_in))"
        )
        .select(
            "billing",
            "city",
            "hall",
            "title",
            "start_date",
            "leaves",
            "snapshot",
            "waited",
        )
    )
    candidates = (
        materialize(transitions, compact=True)
        .selectExpr("*", "split(title, ' ') AS words")
        .selectExpr(
            "*",
            "struct(billing, array_distinct(words) AS words) AS side",
            f"explode({bigrams}) AS phrase",
        )
        .selectExpr("*", f"{blocking_rules} AS (same_day, same_hall, same_phrase)")
    )
    blocking_keys = [
        "city",
        "snapshot",
        "waited",
        "same_day",
        "same_hall",
        "same_phrase",
    ]
    return (
        likely_groups(
            candidates.select(*blocking_keys, "leaves", "side", "billing"),
            blocking_keys,
            _is_mixed_group_sql("leaves"),
        )
        .groupBy(*blocking_keys)
        .agg(
            F.expr("min(side) FILTER (WHERE leaves) AS old"),
            F.expr("min(side) FILTER (WHERE NOT leaves) AS new"),
            F.expr("max(billing) FILTER (WHERE leaves) AS last_old"),
            F.expr("max(billing) FILTER (WHERE NOT leaves) AS last_new"),
        )
        .filter("old.billing = last_old AND new.billing = last_new")
        .withColumn(
            "shared", F.expr("array_size(array_intersect(old.words, new.words))")
        )
        .filter("""IF(same_phrase IS NULL, 2 * shared >= size(old.words),
                3 * shared >= 2 * greatest(size(old.words), size(new.words))
                OR shared = least(size(old.words), size(new.words)))""")
        .select("old.billing", "new.billing")
    )


def _with_show(
    performances: DataFrame, billings: DataFrame, registry: DataFrame
) -> DataFrame:
    """Add the show's `founder` to each performance, along with the show-level context needed to derive its status.

    No context is needed if the show has one billing, one performance per day, and never replaced a date with another.
    """
    merged_billings = registry.filter("billing <> founder").select("billing", "founder")
    context_billings = billings.filter(
        "performances > size(days) OR trades_days"
    ).select("billing")
    context_billings = context_billings.union(
        merged_billings.selectExpr("explode(array(billing, founder))")
    )
    columns = [
        *PERFORMANCE_KEY,
        "billing",
        "hall",
        "event_id",
        "first_seen",
        "last_seen",
        "added_in",
        "dropped_in",
    ]
    related, standalone = split_by_keys(
        performances.select(*columns), context_billings, ["billing"]
    )
    shows = lookup(related, merged_billings, ["billing"]).withColumn(
        "founder", F.coalesce("founder", "billing")
    )
    shows = materialize(shows.drop("billing"), compact=True)
    # Current rows need no context: nothing in their show was seen later, and only dropped rows can be postponed.
    is_current = F.col("last_seen").eqNullSafe(
        shows.agg(F.max("last_seen")).scalar()
    ) & F.isnull("dropped_in")
    without_context = standalone.withColumnRenamed("billing", "founder").unionByName(
        shows.filter(is_current)
    )
    default_context = [
        "last_seen AS hall_last_seen",
        "last_seen AS show_last_seen",
        "date(NULL) AS new_date",
    ]
    enriched = _with_show_context(
        shows.filter(~is_current), shows.filter("last_seen IS NOT NULL")
    )
    return without_context.selectExpr("*", *default_context).unionByName(enriched)


def _with_show_context(performances: DataFrame, listed: DataFrame) -> DataFrame:
    """Add when the show was last listed for each date, at that venue and overall, and any replacement `new_date`."""
    day_keys = ["founder", "start_date"]
    by_venue = listed.groupBy(*day_keys, "hall").agg(
        F.expr("max(last_seen) AS hall_last_seen")
    )
    by_day = listed.groupBy(*day_keys).agg(
        F.expr("max(last_seen) AS show_last_seen"),
        F.expr("min_by(added_in, first_seen) AS day_added_in"),
    )
    additions = (
        by_day.filter("day_added_in IS NOT NULL")
        .groupBy("founder", F.col("day_added_in").alias("dropped_in"))
        .agg(F.expr("collect_list(start_date) AS added_days"))
    )
    return (
        lookup(
            lookup(
                lookup(performances, by_venue, [*day_keys, "hall"]), by_day, day_keys
            ),
            additions,
            ["founder", "dropped_in"],
        )
        .withColumn(
            "new_date", F.expr("array_min(filter(added_days, day -> day > start_date))")
        )
        .drop("added_days", "day_added_in")
    )
