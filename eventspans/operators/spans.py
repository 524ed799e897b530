"""Collapse a show's consecutive dates into date spans (gaps and islands).

Within a series, deduplicated listings are ordered by date, audience type and arrival order. A listing continues the
previous listing's run only if it is exactly one day later. A day's first listing can therefore extend the previous
day's run, its last listing can be extended the next day, and each listing in between forms a single-row run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventspans.operators.intervals import (
    day_count,
    merge_intervals,
    with_single_day_interval,
    span_dates,
)
from eventspans.operators.keys import drop_null_keys, lookup, running_total
from eventspans.operators.listings import dedupe_listings
from eventspans.operators.names import clean_names
from eventspans.schemas import SERIES_KEY, SPAN_COLUMNS, VARIANT_KEY

DAY_SLICES = 256


def build_spans(
    listings: DataFrame,
    aliases: DataFrame,
    scope: Sequence[str] = (),
    clean_first: bool = False,
) -> DataFrame:
    """Build spans with cleaned names from listings. Spans are never merged across different `scope` values.

    By default names are cleaned last, so two spellings of a venue produce separate spans that may be identical except
    for `raw_location` and `full_name`. With `clean_first`, names are normalized before the spans are built.
    """
    if not clean_first:
        return clean_names(collapse_runs(listings, scope), aliases)
    spans = collapse_runs(clean_names(dedupe_listings(listings, scope), aliases), scope)
    return spans.selectExpr("*", "location AS raw_location", "name AS full_name")


def collapse_runs(
    listings: DataFrame, scope: Sequence[str] = (), day_slices: int = DAY_SLICES
) -> DataFrame:
    """Return one span per variant and run. Listings with a null variant key column affect runs but produce no span.

    To avoid sending a whole series to one task, each day is first hashed into `day_slices` buckets. A listing with
    both a previous and a next row in its bucket cannot be the day's first or last, so it gets its own window
    partition, as undated listings do. This leaves at most two listings per bucket and day in the series-level sort.
    """
    series_key = [*scope, *SERIES_KEY]
    bucket = F.pmod(
        F.xxhash64("audience_type", "latitude", "longitude"), F.lit(day_slices)
    )
    bucket_window = Window.partitionBy(*series_key, "start_date", bucket).orderBy(
        "audience_type", "seq"
    )
    is_interior = (
        F.lag("seq").over(bucket_window).isNotNull()
        & F.lead("seq").over(bucket_window).isNotNull()
    )
    singleton_id = F.when(F.col("start_date").isNull() | is_interior, F.col("seq"))

    series_window = Window.partitionBy(*series_key, "_alone").orderBy(
        "start_date", "audience_type", "seq"
    )
    runs = (
        dedupe_listings(drop_null_keys(listings, SERIES_KEY), scope)
        .withColumn("_alone", singleton_id)
        .withColumn(
            "_gap", F.datediff("start_date", F.lag("start_date").over(series_window))
        )
        .withColumn(
            "_run",
            F.count_if(F.expr("_gap IS DISTINCT FROM 1")).over(
                _cumulative_frame(series_window)
            ),
        )
    )
    return (
        drop_null_keys(runs, VARIANT_KEY)
        .groupBy(*scope, *VARIANT_KEY, "_alone", "_run")
        .agg(
            F.min("start_date").alias("first_day"),
            F.max("start_date").alias("last_day"),
        )
        .select(*scope, *VARIANT_KEY, *span_dates())
        .select(*scope, *SPAN_COLUMNS)
    )


def collapse_variants(listings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return spans covering exactly the listed dates of each variant, independently of other variants."""
    daily_intervals = with_single_day_interval(
        drop_null_keys(listings, [*VARIANT_KEY, "start_date"])
    )
    return (
        merge_intervals(daily_intervals, [*scope, *VARIANT_KEY])
        .select(*scope, *VARIANT_KEY, *span_dates(), day_count().alias("days"))
        .select(*scope, *SPAN_COLUMNS, "days")
    )


def assign_run_ids(listings: DataFrame) -> DataFrame:
    """Compute each distinct listing's `day_gap` from the previous listing and its `run_id` within the series.

    Every listing starts a new run, except a day's first listing when the previous day also has one. The cumulative run
    count can therefore be computed on daily aggregates, then added to each listing's position within its day.
    """
    day_key = [*SERIES_KEY, "start_date"]
    ranked = running_total(
        dedupe_listings(listings), day_key, ["audience_type", "seq"], F.lit(1), "_place"
    )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        F.asc_nulls_last("start_date")
    )
    cumulative_runs = F.sum(F.expr("_listings - int(_gap <=> 1)")).over(
        _cumulative_frame(series_window)
    )
    day_offsets = (
        ranked.groupBy(*day_key)
        .agg(F.expr("count(*) AS _listings"))
        .withColumn(
            "_gap", F.datediff("start_date", F.lag("start_date").over(series_window))
        )
        .select(
            F.struct(*day_key).alias("_day"),
            "_gap",
            (cumulative_runs - F.col("_listings")).alias("_runs_before"),
        )
    )
    return lookup(
        ranked.select("seq", "_place", F.struct(*day_key).alias("_day")),
        day_offsets,
        ["_day"],
    ).selectExpr(
        "seq",
        "_day.*",
        "CASE WHEN _place = 1 THEN _gap WHEN _day.start_date IS NOT NULL THEN 0 END AS day_gap",
        "_runs_before + _place AS run_id",
    )


def _cumulative_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
