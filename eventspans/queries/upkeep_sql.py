"""DuckDB SQL equivalents of the maintenance queries."""

from eventspans.queries.common_sql import (
    EVENT_DAYS_SQL,
    NAMED_EVENTS_SQL,
    VENUE_LISTINGS_SQL,
    WINDOWS_SQL,
    spans_sql,
)

_SHOW_KEY_SQL = "name, event_category_id, location_id"
_LINK_ID_SQL = "events_id || '/' || restaurant_id"


def _rule_violations_sql(
    table: str, rule: str, condition: str, row_id: str = "id"
) -> str:
    return f"SELECT '{table}' AS table_name, {row_id} AS row_id, '{rule}' AS rule FROM {table} t WHERE {condition}"


def _orphan_rows_sql(
    table: str,
    rule: str,
    column: str,
    parent: str,
    parent_column: str = "id",
    row_id: str = "id",
) -> str:
    return _rule_violations_sql(
        table,
        rule,
        f"NOT EXISTS (FROM {parent} p WHERE p.{parent_column} = t.{column})",
        row_id,
    )


def _key_violations_sql(table: str, *key_columns: str) -> str:
    keys_match = " AND ".join(f"o.{column} = t.{column}" for column in key_columns)
    duplicates = _rule_violations_sql(
        table,
        "repeated_key",
        f"EXISTS (FROM {table} o WHERE {keys_match} AND o.id < t.id)",
    )
    return f"{duplicates} UNION ALL {_rule_violations_sql(table, 'no_name', 'name IS NULL')}"


REFRESH_END_DATES_SQL = f"""
    SELECT e.id, e.start_date, e.end_date AS old_end_date, max(s.end_date) AS new_end_date
    FROM ({NAMED_EVENTS_SQL}) e JOIN ({spans_sql()}) s USING (city, event_category, name, start_date)
    WHERE s.location = e.venue AND s.end_date IS NOT NULL AND (e.end_date IS NULL OR e.end_date < s.end_date)
    GROUP BY ALL"""

VANISHED_EVENTS_SQL = f"""
    WITH latest AS (SELECT max(snapshot) FROM occurrences)
    SELECT id, city, venue, name, start_date, (
        SELECT max(snapshot) FROM ({VENUE_LISTINGS_SQL}) o
        WHERE o.city = e.city AND o.venue = e.venue AND substr(o.name, 1, 50) = e.name AND o.start_date = e.start_date
    ) AS last_listed
    FROM ({NAMED_EVENTS_SQL}) e JOIN city_settings USING (city)
    WHERE is_active AND name IS NOT NULL AND venue IS NOT NULL AND EXISTS (
        FROM ({WINDOWS_SQL}) WHERE snapshot = (FROM latest) AND e.start_date BETWEEN window_start AND window_end)
    EXCEPT
    SELECT id, city, venue, name, start_date, (FROM latest) FROM ({NAMED_EVENTS_SQL})"""

DEDUPE_STORED_EVENTS_SQL = f"""
    WITH fates AS (
        SELECT id, CASE WHEN name IS NULL OR event_category_id IS NULL OR location_id IS NULL OR start_date IS NULL
            THEN id
            ELSE first(id) OVER (
                PARTITION BY {_SHOW_KEY_SQL}, start_date, audience_type, end_date
                ORDER BY created_at NULLS LAST, id) END AS kept
        FROM event_facts)
    SELECT kept AS id, count(DISTINCT fates.id) - 1 AS removed, count(DISTINCT restaurant_id) AS links
    FROM fates LEFT JOIN event_restaurants ON events_id = fates.id GROUP BY kept"""

MERGE_OVERLAPPING_EVENTS_SQL = f"""
    SELECT {_SHOW_KEY_SQL}, min(day) AS start_date, nullif(max(day), min(day)) AS end_date, count(DISTINCT id) AS events,
        first(id ORDER BY day, id) AS first_id
    FROM (
        SELECT *, day - CAST(dense_rank() OVER (PARTITION BY {_SHOW_KEY_SQL} ORDER BY day) AS INT) AS stretch
        FROM ({EVENT_DAYS_SQL})
        WHERE name IS NOT NULL AND event_category_id IS NOT NULL AND location_id IS NOT NULL)
    GROUP BY {_SHOW_KEY_SQL}, stretch"""

STORE_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _orphan_rows_sql("venues", "no_city", "cities_id", "cities"),
        _orphan_rows_sql("restaurants", "no_city", "city", "cities", "name"),
        _orphan_rows_sql(
            "event_facts", "no_category", "event_category_id", "categories"
        ),
        _orphan_rows_sql("event_facts", "no_venue", "location_id", "venues"),
        _orphan_rows_sql(
            "event_restaurants",
            "no_event",
            "events_id",
            "event_facts",
            row_id=_LINK_ID_SQL,
        ),
        _orphan_rows_sql(
            "event_restaurants",
            "no_restaurant",
            "restaurant_id",
            "restaurants",
            row_id=_LINK_ID_SQL,
        ),
        _key_violations_sql("cities", "name"),
        _key_violations_sql("categories", "name"),
        _key_violations_sql("venues", "name", "cities_id"),
        _key_violations_sql("restaurants", "name", "city"),
        _key_violations_sql(
            "event_facts", "name", "event_category_id", "location_id", "start_date"
        ),
        _rule_violations_sql(
            "event_facts", "bad_dates", "start_date IS NULL OR start_date > end_date"
        ),
    ]
)
