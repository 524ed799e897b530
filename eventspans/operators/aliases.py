"""Venue alias maintenance and duplicate venue detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.functions.text import strip_quotes
from eventspans.operators.dimensions import with_city_name
from eventspans.operators.graphs import resolve_chains, label_components
from eventspans.operators.keys import drop_null_keys, lookup
from eventspans.operators.similarity import match_within_two_edits
from eventspans.scratch import materialize


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its `final_name` and number of `hops`, flagging cycles in `loops`."""
    return resolve_chains(
        aliases.selectExpr("raw_name AS node", "canonical AS target")
    ).selectExpr(
        "node AS raw_name",
        "IF(done, target, NULL) AS final_name",
        "IF(done, int(hops), NULL) AS hops",
        "NOT done AS loops",
    )


def stored_venue_names(venues: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the distinct (`city`, `venue`) name pairs of the stored venues."""
    venue_names = with_city_name(venues, cities, "inner").selectExpr(
        "city", "name AS venue"
    )
    return drop_null_keys(venue_names, ["city", "venue"]).distinct()


def find_unmatched_spellings(listings: DataFrame, venue_names: DataFrame) -> DataFrame:
    """Count the `listings` for each quote-stripped `spelling` that matches none of its city's `venue_names`."""
    spellings = (
        listings.filter("location IS NOT NULL")
        .groupBy("city", strip_quotes("location").alias("spelling"))
        .agg(F.expr("count(*) AS listings"))
    )
    return spellings.join(
        venue_names.withColumnRenamed("venue", "spelling"),
        ["city", "spelling"],
        "left_anti",
    )


def suggest_aliases(
    listings: DataFrame, aliases: DataFrame, venue_names: DataFrame
) -> DataFrame:
    """Suggest the nearest venue name within edit distance 2 for each unmatched spelling that has no alias."""
    alias_keys = aliases.selectExpr("raw_name AS spelling")
    spellings = materialize(
        lookup(
            find_unmatched_spellings(listings, venue_names),
            alias_keys,
            ["spelling"],
            "left_anti",
        )
    )
    nearest = (
        match_within_two_edits(
            spellings.selectExpr("city", "spelling AS probe"),
            venue_names.toDF("city", "target"),
            ["city"],
        )
        .groupBy("city", F.col("probe").alias("spelling"))
        .agg(F.expr("min(struct(distance, target)) AS nearest"))
    )
    return nearest.join(spellings, ["city", "spelling"]).selectExpr(
        "city",
        "spelling",
        "nearest.target AS suggestion",
        "nearest.distance",
        "listings",
    )


def cluster_venues(venues: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cluster each city's venues into connected components linked by name, alias or coordinates.

    Nodes are names and points rather than venues. Each venue links its name to its point and each alias links two
    names, which keeps the edge count linear: 1,000 venues in one building produce 1,000 edges, not about 500,000.
    """
    is_finite = "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"
    # Adding 0 normalizes -0.0 to 0.0 so both serialize identically.
    point = F.expr(
        f"IF({is_finite} AND (latitude <> 0 OR longitude <> 0), array(latitude + 0, longitude + 0), NULL)"
    )
    venue_edges = venues.select(
        "id", _name_node("name").alias("a"), _node("point", point).alias("b")
    )

    names = venues.select("cities_id", "name").distinct()
    city_aliases = lookup(
        names.toDF("cities_id", "raw_name"), aliases, ["raw_name"], "inner"
    )
    valid_aliases = lookup(
        city_aliases,
        names.toDF("cities_id", "canonical"),
        ["cities_id", "canonical"],
        "left_semi",
    )
    edges = venue_edges.select("a", "b").union(
        valid_aliases.select(_name_node("raw_name"), _name_node("canonical"))
    )

    venue_node = F.coalesce("a", "b", F.to_json(F.struct("id")))
    members = materialize(
        label_components(venue_edges.select("id", venue_node.alias("node")), edges)
    )
    clusters = members.groupBy("node").agg(
        F.expr("min(id) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return lookup(members, clusters, ["node"]).drop("node")


def _name_node(column: str) -> Column:
    return _node("name", F.replace(F.lower(column), F.lit(" ")))


def _node(node_type: str, value: Column) -> Column:
    is_non_null = F.col("cities_id").isNotNull() & value.isNotNull()
    return F.when(is_non_null, F.to_json(F.struct("cities_id", value.alias(node_type))))
