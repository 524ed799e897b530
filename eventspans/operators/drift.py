"""Profile the feed's fields and JSON types to detect schema drift."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventspans.functions.feed_json import extract_json_value
from eventspans.operators.keys import lookup
from eventspans.operators.pages import PAGE_KEY, with_parsed_body
from eventspans.scratch import materialize

_LEVELS_PER_PASS = 6

_JSON_TYPE = """CASE WHEN fields IS NOT NULL THEN 'object' WHEN elements IS NOT NULL THEN 'array'
    WHEN value IS NULL THEN 'null'
    ELSE decode(schema_of_variant(value), 'VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean', 'number') END"""
_CHILD_VALUES = """coalesce(
    transform(map_entries(fields), field -> struct(concat_ws('.', path, field.key) AS path, field.value AS value)),
    transform(elements, element -> struct(path || '[]' AS path, element AS value)))"""


def field_profile(responses: DataFrame) -> DataFrame:
    """Count listing values by snapshot, path and type. `is_new` marks the first snapshot of each (path, type) pair.

    Each pass flattens several nesting levels and aggregates them to counts. Deeper values are left for the next pass.
    """
    listings = F.explode(
        extract_json_value("_enclosed", "._embedded.events", "array<variant>")
    )
    values = (
        with_parsed_body(_deduplicate_pages(responses.filter("status = 200")))
        .select(
            "snapshot",
            F.lit(None).cast("string").alias("path"),
            listings.alias("value"),
            F.lit(1).alias("n"),
        )
        .filter("try_cast(value AS struct<>) IS NOT NULL")
    )
    counts = []
    while not counts or not values.isEmpty():
        values = values.withColumn("json_type", F.lit(None).cast("string"))
        for _ in range(_LEVELS_PER_PASS):
            values = _expand_json_level(values)
        grouped = values.groupBy(
            "snapshot", "path", "json_type", F.to_json("value").alias("unopened")
        )
        counts.append(materialize(grouped.agg(F.sum("n").alias("n"))))
        unexpanded = counts[-1].filter("json_type IS NULL")
        values = unexpanded.selectExpr(
            "snapshot", "path", "parse_json(unopened) AS value", "n"
        )

    first_seen = F.min("snapshot").over(Window.partitionBy("path", "json_type"))
    return (
        reduce(DataFrame.union, counts)
        .filter("path IS NOT NULL AND json_type IS NOT NULL")
        .groupBy("snapshot", "path", "json_type")
        .agg(F.sum("n").alias("value_count"))
        .withColumn("is_new", F.col("snapshot") == first_seen)
    )


def _deduplicate_pages(responses: DataFrame) -> DataFrame:
    """Keep one response per page. Duplicates are detected by key alone to avoid shuffling unique pages' bodies."""
    duplicate_keys = materialize(
        responses.groupBy(*PAGE_KEY).count().filter("count > 1").drop("count")
    )
    deduplicated = lookup(
        responses, duplicate_keys, PAGE_KEY, "left_semi"
    ).dropDuplicates(PAGE_KEY)
    return lookup(responses, duplicate_keys, PAGE_KEY, "left_anti").unionByName(
        deduplicated
    )


def _expand_json_level(values: DataFrame) -> DataFrame:
    """Replace each `value` with its `json_type`, and add a row for each of its direct children."""
    return (
        values.selectExpr(
            "*",
            "try_cast(value AS map<string, variant>) AS fields",
            "try_cast(value AS array<variant>) AS elements",
        )
        .withColumns(
            {
                "json_type": F.expr(f"coalesce(json_type, {_JSON_TYPE})"),
                "inside": F.expr(_CHILD_VALUES),
            }
        )
        .selectExpr(
            "snapshot",
            "n",
            "path",
            "json_type",
            "explode_outer(array_append(inside, NULL)) AS child",
        )
        .selectExpr(
            "snapshot",
            "n",
            "coalesce(child.path, path) AS path",
            "IF(child IS NULL, json_type, NULL) AS json_type",
            "child.value",
        )
    )
