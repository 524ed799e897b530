"""Geocode, backfill and validate the coordinates of stored venues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.functions.geo import (
    has_valid_position,
    haversine_metres,
    coordinates_in_range,
)
from eventspans.functions.text import parse_plain_decimal
from eventspans.operators.dimensions import venue_locations, with_city_name
from eventspans.operators.keys import drop_null_keys, lookup
from eventspans.operators.names import with_canonical_venue

POINT = ["latitude", "longitude"]
ADDRESS_COUNTRY = "norway"
CITY_RADIUS_METRES = 50_000


def parse_coordinates(df: DataFrame) -> DataFrame:
    """Parse the feed's coordinate strings as numbers. Values that are not plain decimals become null."""
    return df.withColumns(
        {column: parse_plain_decimal(F.col(column)) for column in POINT}
    )


def fill_coordinates(
    venues: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join the venues missing both coordinates to `candidates`, taking its coordinates and other columns.

    `candidates` must have one row per key. Venues with one coordinate are skipped, since mixing coordinates from two
    sources would give a meaningless position.
    """
    return lookup(
        venues.filter("latitude IS NULL AND longitude IS NULL").drop(*POINT),
        candidates,
        keys,
        "inner",
    )


def venues_missing_coordinates(
    venues: DataFrame, cities: DataFrame, country: str = ADDRESS_COUNTRY
) -> DataFrame:
    """Return the venues in stored cities that have no latitude, with the `address` to geocode."""
    address = F.concat("name", F.lit(","), "city", F.lit(f",{country}"))
    return with_city_name(venues.filter("latitude IS NULL"), cities, "inner").select(
        "id", F.col("name").alias("location"), "city", address.alias("address")
    )


def geocode(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the coordinates of each address's top-ranked match. `found` is false if it is missing or not numeric."""
    # The null checks sort matches with a missing coordinate last within their rank.
    best = gazetteer.groupBy("address").agg(
        F.expr("min(struct(hit_rank, lat IS NULL, lat, lon IS NULL, lon)) AS hit")
    )
    points = parse_coordinates(
        best.selectExpr("address", "hit.lat AS latitude", "hit.lon AS longitude")
    )
    return lookup(addresses, drop_null_keys(points, POINT), ["address"]).selectExpr(
        "*", "latitude IS NOT NULL AS found"
    )


def first_point(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the coordinates of the row with the lowest `order_by` value for each `key`."""
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(order_by, *POINT)).alias("first"))
        .select(key, "first.*")
    )


def coordinate_drift(
    venues: DataFrame, cities: DataFrame, listings: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compute the distance between each venue's stored position and its most frequent position in the feed."""
    venue_keys = ["city", "location"]
    raw_counts = (
        listings.filter("location IS NOT NULL").groupBy(*venue_keys, *POINT).count()
    )
    most_frequent = (
        with_canonical_venue(parse_coordinates(raw_counts), aliases, into="location")
        .groupBy(*venue_keys, *POINT)
        .agg(F.sum("count").alias("listings"))
        .filter(coordinates_in_range())
        .groupBy(*venue_keys)
        .agg(
            F.expr("count(*) AS points"),
            F.expr("min(struct(-listings, latitude, longitude)) AS usual"),
        )
        .selectExpr(
            *venue_keys,
            "points",
            "usual.latitude AS feed_latitude",
            "usual.longitude AS feed_longitude",
        )
    )
    return lookup(
        venue_locations(venues.filter(coordinates_in_range()), cities),
        most_frequent,
        venue_keys,
        "inner",
    ).select(
        F.col("location_id").alias("id"),
        "points",
        "feed_latitude",
        "feed_longitude",
        haversine_metres(*POINT, "feed_latitude", "feed_longitude").alias("metres"),
    )


def city_centres(venues: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the centre (`north`, `east`) of the 0.1-degree grid cell with the most stored venues in each city."""
    return (
        with_city_name(venues.filter(has_valid_position()), cities, "inner")
        .groupBy(
            "city",
            F.expr("floor(latitude * 10) AS north"),
            F.expr("floor(longitude * 10) AS east"),
        )
        .count()
        .groupBy("city")
        .agg(F.expr("min(struct(-count, north, east)) AS cell"))
        .selectExpr(
            "city",
            "(cell.north + 0.5D) / 10 AS north",
            "(cell.east + 0.5D) / 10 AS east",
        )
    )


def find_implausible_coordinates(
    candidates: DataFrame, centres: DataFrame, radius: float = CITY_RADIUS_METRES
) -> DataFrame:
    """Return the candidate venues whose coordinates fail validation, with the reason in `problem`."""
    outside_radius = haversine_metres("latitude", "longitude", "north", "east") > radius
    problem = (
        F.when(F.expr("latitude IS NULL OR longitude IS NULL"), "incomplete")
        .when(F.expr("latitude = 0 AND longitude = 0"), "zero")
        .when(
            outside_radius
            & (haversine_metres("longitude", "latitude", "north", "east") <= radius),
            "swapped",
        )
        .when(~coordinates_in_range(), "out_of_range")
        .when(outside_radius, "far_from_city")
    )
    checked = lookup(candidates, centres, ["city"]).select(
        *candidates.columns, problem.alias("problem")
    )
    return checked.filter("problem IS NOT NULL")
