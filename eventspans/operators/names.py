"""Normalization of venue and event names from the feed to their stored form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.functions.text import STORED_NAME_LENGTH, strip_quotes, truncate_name
from eventspans.operators.keys import drop_null_keys, lookup
from eventspans.schemas import SERIES_KEY


def with_alias(
    df: DataFrame, aliases: DataFrame, column: str = "location"
) -> DataFrame:
    """Add `stripped` (`column` without its outer quotes) and `canonical` (its match in `aliases`, if any)."""
    alias_lookup = aliases.selectExpr("raw_name AS stripped", "canonical")
    return lookup(
        df.withColumn("stripped", strip_quotes(column)), alias_lookup, ["stripped"]
    )


def with_canonical_venue(
    df: DataFrame, aliases: DataFrame, column: str = "location", into: str = "venue"
) -> DataFrame:
    """Set column `into` to the canonical venue name by stripping quotes, then resolving aliases non-recursively."""
    resolved = with_alias(df, aliases, column).withColumn(
        into, F.expr("coalesce(canonical, stripped)")
    )
    return resolved.drop("stripped", "canonical")


def clean_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Normalize `location` and `name` for storage, keeping the originals as `raw_location` and `full_name`."""
    originals = df.selectExpr("*", "location AS raw_location", "name AS full_name")
    return with_canonical_venue(originals, aliases, into="location").withColumn(
        "name", truncate_name("name")
    )


def spelling_report(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Report each venue spelling with its normalization steps and its listing and city counts."""
    spellings = (
        listings.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(F.expr("count(*) AS listings"), F.expr("count(DISTINCT city) AS cities"))
    )
    return with_alias(spellings, aliases).selectExpr(
        "location",
        "stripped",
        "coalesce(canonical, stripped) AS venue",
        "canonical IS NOT NULL AS aliased",
        "listings",
        "cities",
    )


def truncation_collisions(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the stored keys where different full names collide after truncation."""
    key_cols = [*SERIES_KEY, "start_date"]
    # Names shorter than the limit are stored unchanged and cannot collide with a truncated name.
    long_names = (
        drop_null_keys(listings, key_cols)
        .filter(F.length("name") >= STORED_NAME_LENGTH)
        .select(*key_cols)
        .distinct()
    )
    return (
        with_canonical_venue(long_names, aliases)
        .groupBy(
            "city",
            "event_category",
            "venue",
            truncate_name("name").alias("short_name"),
            "start_date",
        )
        .agg(F.expr("sort_array(collect_set(name)) AS full_names"))
        .selectExpr(
            "* EXCEPT (full_names)",
            "bigint(size(full_names)) AS name_count",
            "full_names",
        )
        .filter("name_count > 1")
    )
