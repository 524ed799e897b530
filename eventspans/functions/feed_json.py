"""The feed's JSON schema and the rules for flattening listings into columns.

Response bodies are parsed as variants because the rules depend on distinctions that a string schema loses: whether
a key is missing or null, and whether a flag is the string "true" or a boolean.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventspans.functions.text import parse_date

# Audience age bands used to label events.
ADULT_AUDIENCE = "18-30, 30-45, 45-60, 60+"
FAMILY_AUDIENCE = "Under 18, 18-30, 30-45, 45-60, 60+"

LISTING_SCHEMA = """struct<
    name: variant,
    dates: struct<start: struct<localDate: string>>,
    classifications: array<struct<family: variant, segment: struct<name: string>>>,
    _embedded: struct<venues: array<struct<name: string, location: struct<latitude: variant, longitude: variant>>>>>"""

# Randomly generated so that it cannot collide with the contents of a response body.
_BODY_SENTINEL = uuid.uuid4().hex

# Limits of Spark's JSON parser, also enforced by the Python-side parser.
_MAX_NESTING_DEPTH = 999
_MAX_NUMBER_DIGITS = 1000


class DecodedPage(NamedTuple):
    listings: int = 0
    total_pages: int | None = None
    total_elements: int | None = None


def parse_wrapped_body(body: Column | str) -> Column:
    """Wrap a body in a JSON array with a trailing sentinel, and parse it for use by `parse_page_struct`.

    Spark stops parsing after the first JSON value. The sentinel is at index 1 only if the body has no trailing content.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_BODY_SENTINEL}"]')))


def extract_json_value(wrapped_body: Column | str, path: str, schema: str) -> Column:
    """Return the value at `path`, or null if the body is not exactly one JSON value."""
    is_single_value = (
        F.try_variant_get(wrapped_body, "$[1]", "string") == _BODY_SENTINEL
    )
    return F.when(
        is_single_value, F.try_variant_get(wrapped_body, f"$[0]{path}", schema)
    )


def parse_page_struct(
    wrapped_body: Column | str, include_listing_fields: bool
) -> Column:
    """Return the body as a struct, or null if it is not exactly one JSON object.

    Listings are empty structs unless `include_listing_fields` is set.
    """
    schema = f"""struct<
        page: struct<totalPages: variant, totalElements: variant>,
        _embedded: struct<events: array<{LISTING_SCHEMA if include_listing_fields else "struct<>"}>>>"""
    return extract_json_value(wrapped_body, "", schema)


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer. Strings and fractional numbers return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def audience_label(
    flag_type: Column, flag: Column, accept_boolean: bool = False
) -> Column:
    """Return the family label for the string "true" (or boolean true with `accept_boolean`), else the adult label."""
    accepted_types = ["string", "boolean"] if accept_boolean else ["string"]
    return F.when(
        flag_type.isin(accepted_types) & (flag == "true"), FAMILY_AUDIENCE
    ).otherwise(ADULT_AUDIENCE)


def flatten_listings(events: Column, wrapped_body: Column | str) -> Column:
    """Project a page's listings to the fields the import uses, to reduce shuffle size.

    Listings that cannot be imported have a `reject` struct with the reason and their JSON text.
    """

    def get_raw_listing(index: Column) -> Column:
        return F.try_variant_get(
            wrapped_body, F.format_string("$[0]._embedded.events[%d]", index), "variant"
        )

    return F.transform(
        events, lambda listing, index: _flatten_listing(listing, get_raw_listing(index))
    )


def _flatten_listing(listing: Column, raw_listing: Column) -> Column:
    venue = F.get(listing["_embedded"]["venues"], 0)
    latitude = venue["location"]["latitude"]
    longitude = venue["location"]["longitude"]
    classification = F.get(listing["classifications"], 0)
    raw_date = listing["dates"]["start"]["localDate"]
    start_date = parse_date(raw_date)
    # A variant field is SQL NULL only when its key is missing. A JSON null remains a value until it is cast.
    reason = (
        F.when(venue.isNull(), "no_venue")
        .when(latitude.isNull() | longitude.isNull(), "no_coordinates")
        .when(classification.isNull(), "no_classification")
        .when(raw_date.isNotNull() & start_date.isNull(), "bad_date")
    )
    return F.struct(
        classification["segment"]["name"].alias("event_category"),
        venue["name"].alias("location"),
        F.when(listing["name"].isNull(), "")
        .otherwise(listing["name"].try_cast("string"))
        .alias("name"),
        start_date.alias("start_date"),
        latitude.try_cast("string").alias("latitude"),
        longitude.try_cast("string").alias("longitude"),
        _flag_type(classification["family"]).alias("flag_type"),
        classification["family"].try_cast("string").alias("flag"),
        F.when(
            reason.isNotNull(),
            F.struct(reason.alias("reason"), F.to_json(raw_listing).alias("json")),
        ).alias("reject"),
    )


def _flag_type(flag: Column) -> Column:
    type_names = F.expr("map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'none')")
    type_name = F.try_element_at(type_names, F.schema_of_variant(flag))
    return F.when(flag.isNull(), "none").otherwise(
        F.coalesce(type_name, F.lit("other"))
    )


def decode_page(body: str | None) -> DecodedPage:
    """Decode the listing count and pagination totals in Python tasks, consistently with `parse_page_struct`.

    Returns an empty `DecodedPage` if the body cannot be parsed.
    """
    return try_decode_page(body) or DecodedPage()


def try_decode_page(body: str | None) -> DecodedPage | None:
    """Like `decode_page`, but return None if the body is not exactly one JSON object."""
    try:
        document = json.loads(
            body or "",
            parse_constant=_reject_json_constant,
            parse_int=_parse_int64,
            parse_float=_parse_int64,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict) or _exceeds_max_depth(body, document):
        return None
    events = _get_nested_field(document, "_embedded", "events")
    totals = (
        _get_nested_field(document, "page", key)
        for key in ("totalPages", "totalElements")
    )
    return DecodedPage(
        len(events) if type(events) is list else 0,
        *(n if type(n) is int else None for n in totals),
    )


def _parse_int64(text: str) -> int | None:
    """Parse a 64-bit integer. Other numbers return None, since pagination does not use them."""
    if (
        len(text) > _MAX_NUMBER_DIGITS
        and sum(map(str.isdigit, text)) > _MAX_NUMBER_DIGITS
    ):
        raise ValueError("the number is too long")
    return (
        int(text)
        if text.lstrip("-").isdigit() and -(2**63) <= int(text) < 2**63
        else None
    )


def _exceeds_max_depth(body: str, document: object) -> bool:
    """Check the nesting limit, using the opening bracket count as a cheap upper bound before traversing."""
    return (
        body.count("{") + body.count("[") > _MAX_NESTING_DEPTH
        and _nesting_depth(document) > _MAX_NESTING_DEPTH
    )


def _nesting_depth(document: object) -> int:
    depth, level = 0, [document]
    while level := [node for node in level if isinstance(node, (dict, list))]:
        level = [
            child
            for node in level
            for child in (node.values() if isinstance(node, dict) else node)
        ]
        depth += 1
    return depth


def _get_nested_field(value: object, *keys: str) -> object:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
