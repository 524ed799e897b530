"""Look up names and ids in the city, category and venue dimensions, and build new dimension rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.functions.stamps import NewId, surrogate_id
from eventspans.operators.keys import lookup


def min_id_per_key(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return the lowest id per key, so that duplicate names cannot cause join fan-out."""
    return df.groupBy(*keys).agg(F.min("id").alias(id_column))


def with_city_id(df: DataFrame, cities: DataFrame) -> DataFrame:
    return lookup(
        df,
        min_id_per_key(cities.selectExpr("id", "name AS city"), ["city"], "cities_id"),
        ["city"],
    )


def with_category_id(df: DataFrame, categories: DataFrame) -> DataFrame:
    join_keys = ["event_category"]
    category_ids = min_id_per_key(
        categories.selectExpr("id", "name AS event_category"),
        join_keys,
        "event_category_id",
    )
    return lookup(df, category_ids, join_keys)


def with_city_name(df: DataFrame, cities: DataFrame, how: str = "left") -> DataFrame:
    """Add the `city` name by joining on `cities_id`."""
    return lookup(
        df, cities.selectExpr("id AS cities_id", "name AS city"), ["cities_id"], how
    )


def with_category_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the `event_category` name by joining on `event_category_id`."""
    category_names = categories.selectExpr(
        "id AS event_category_id", "name AS event_category"
    )
    return lookup(df, category_names, ["event_category_id"])


def venue_locations(venues: DataFrame, cities: DataFrame) -> DataFrame:
    """Return venues with event and listing column names: `location_id`, `location`, `city`, `latitude`, `longitude`."""
    locations = venues.selectExpr(
        "id AS location_id", "name AS location", "cities_id", "latitude", "longitude"
    )
    return with_city_name(locations, cities).drop("cities_id")


def with_location(df: DataFrame, venues: DataFrame, cities: DataFrame) -> DataFrame:
    """Add venue and city columns by joining on `location_id`. They are null where a foreign key has no match."""
    return lookup(df, venue_locations(venues, cities), ["location_id"])


def new_cities(
    spans: DataFrame,
    cities: DataFrame,
    created_at: Column,
    new_id: NewId = surrogate_id,
) -> DataFrame:
    """Build dimension rows for the cities in `spans` whose exact name is not yet stored."""
    return _new_dimension_rows(spans, "city", cities, created_at, new_id)


def new_categories(
    spans: DataFrame,
    categories: DataFrame,
    created_at: Column,
    new_id: NewId = surrogate_id,
) -> DataFrame:
    """Build dimension rows for the categories in `spans` whose exact name is not yet stored."""
    new_rows = _new_dimension_rows(
        spans, "event_category", categories, created_at, new_id
    )
    return new_rows.selectExpr(
        "id", "name", "string(NULL) AS description", "created_at"
    )


def _new_dimension_rows(
    spans: DataFrame,
    column: str,
    existing: DataFrame,
    created_at: Column,
    new_id: NewId,
) -> DataFrame:
    incoming = spans.groupBy(F.col(column).alias("name")).agg(
        F.min(created_at).alias("created_at")
    )
    identifier = new_id(column, "name", "created_at")
    return incoming.join(existing, "name", "left_anti").select(
        identifier.alias("id"), "name", "created_at"
    )
