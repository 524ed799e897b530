"""Table schemas and key column definitions."""

from typing import Protocol

from pyspark.sql import DataFrame

Schema = dict[str, str]

# A series is one show at one venue. A variant adds the attributes that can differ between its dates.
SERIES_KEY = ["city", "event_category", "location", "name"]
VARIANT_KEY = [*SERIES_KEY, "audience_type", "latitude", "longitude"]
LISTING_COLUMNS = [*SERIES_KEY, "start_date", "audience_type", "latitude", "longitude"]
SPAN_COLUMNS = [
    *SERIES_KEY,
    "start_date",
    "end_date",
    "latitude",
    "longitude",
    "audience_type",
]

# Identifies a performance by venue, name and date, regardless of its other attributes.
PERFORMANCE_KEY = ["city", "location", "name", "start_date"]

# A span is considered already stored when an event matches it on these columns.
EVENT_KEY = ["name", "event_category_id", "location_id", "start_date"]

STORE_TABLES: dict[str, Schema] = {
    "cities": {"id": "string", "name": "string", "created_at": "timestamp_ntz"},
    "categories": {
        "id": "string",
        "name": "string",
        "description": "string",
        "created_at": "timestamp_ntz",
    },
    "venues": {
        "id": "string",
        "name": "string",
        "cities_id": "string",
        "created_at": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
    },
    "event_facts": {
        "id": "string",
        "name": "string",
        "event_category_id": "string",
        "event_size": "string",
        "location_id": "string",
        "audience_type": "string",
        "is_sold_out": "boolean",
        "start_date": "date",
        "end_date": "date",
        "created_at": "timestamp_ntz",
    },
    "restaurants": {
        "id": "string",
        "name": "string",
        "city": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "event_restaurants": {"events_id": "string", "restaurant_id": "string"},
    "city_settings": {"city": "string", "is_active": "boolean", "restaurant": "string"},
    "venue_aliases": {"raw_name": "string", "canonical": "string"},
}

# Configuration tables for a load. They may be kept outside the store.
SETTINGS_TABLES = ["city_settings", "venue_aliases"]

INPUT_TABLES: dict[str, Schema] = {
    "feed_pages": {
        "request_id": "bigint",
        "page": "int",
        "window_start": "date",
        "city": "string",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "body": "string",
        "snapshot": "date",
    },
    "occurrences": {
        "seq": "bigint",
        "snapshot": "date",
        "city": "string",
        "event_category": "string",
        "location": "string",
        "name": "string",
        "start_date": "date",
        "audience_type": "string",
        "latitude": "string",
        "longitude": "string",
        "country": "string",
        "starts_at": "timestamp_ntz",
    },
    "gazetteer": {
        "address": "string",
        "hit_rank": "int",
        "lat": "string",
        "lon": "string",
    },
    "coordinate_lines": {"line_no": "bigint", "line": "string"},
    "show_reviews": {
        "review_id": "bigint",
        "seq_a": "bigint",
        "seq_b": "bigint",
        "same_show": "boolean",
        "held_out": "boolean",
    },
}
INPUT_TABLES["revised_occurrences"] = INPUT_TABLES["occurrences"]
INPUT_TABLES["capped_pages"] = INPUT_TABLES["feed_pages"] | {
    "window_end": "date",
    "search_id": "bigint",
}

TABLES = STORE_TABLES | INPUT_TABLES


class Tables(Protocol):
    """Interface for reading tables by name, satisfied by a store, an archive, a database or a plain dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{column}` {data_type}" for column, data_type in schema.items())
