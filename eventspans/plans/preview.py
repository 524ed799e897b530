"""Dry runs that preview a load without modifying the store."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.operators.events import first_loads, resolve_ids, with_verdict
from eventspans.operators.spans import build_spans
from eventspans.schemas import Tables
from eventspans.scratch import materialize

MEASURES = [
    "listings",
    "spans",
    "cities_created",
    "categories_created",
    "venues_created",
    "events_inserted",
]

_PARENTS = """stack(3,
    'cities_created', array(city), cities_id,
    'categories_created', array(event_category), event_category_id,
    'venues_created', array(city, location), location_id) AS (measure, names, stored_id)"""


def dry_run(spans: DataFrame, tables: Tables) -> DataFrame:
    """Return each span with its resolved foreign keys and its `verdict` against the current state of the store."""
    return with_verdict(_resolve_foreign_keys(spans, tables), tables["event_facts"])


def catch_up_counts(occurrences: DataFrame, tables: Tables) -> DataFrame:
    """Compute the per-snapshot `MEASURES` that loading all snapshots sequentially would produce.

    Instead of simulating each load, every missing row is attributed to the earliest snapshot that contains it.
    """
    spans = materialize(
        build_spans(occurrences, tables["venue_aliases"], scope=["snapshot"])
    )
    first_seen = spans.groupBy("city", "event_category", "location").agg(
        F.min("snapshot").alias("snapshot")
    )
    new_dimensions = (
        _resolve_foreign_keys(first_seen, tables)
        .selectExpr("snapshot", _PARENTS)
        .filter("stored_id IS NULL")
        .groupBy("measure", "names")
        .agg(F.min("snapshot").alias("snapshot"))
    )
    events = dry_run(
        first_loads(spans.filter("start_date IS NOT NULL")), tables
    ).filter("verdict <> 'stored'")
    measure_dfs = [
        occurrences.selectExpr("snapshot", "'listings' AS measure", "1L AS amount"),
        spans.selectExpr("snapshot", "'spans'", "1L"),
        new_dimensions.selectExpr("snapshot", "measure", "1L"),
        events.selectExpr("snapshot", "'events_inserted'", "spans"),
    ]
    totals = (
        F.expr(f"sum(IF(measure = '{measure}', amount, 0)) AS {measure}")
        for measure in MEASURES
    )
    return reduce(DataFrame.union, measure_dfs).groupBy("snapshot").agg(*totals)


def _resolve_foreign_keys(df: DataFrame, tables: Tables) -> DataFrame:
    return resolve_ids(df, tables["cities"], tables["categories"], tables["venues"])
