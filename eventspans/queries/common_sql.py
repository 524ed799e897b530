"""DuckDB SQL fragments shared by the reference queries."""

AS_OF_SQL = "TIMESTAMP '2024-02-04 03:00:00'"
SERIES_SQL = "city, event_category, location, name"
VARIANT_SQL = f"{SERIES_SQL}, audience_type, latitude, longitude"
LISTING_SQL = f"{SERIES_SQL}, start_date, audience_type, latitude, longitude"
COMPLETE_SQL = " AND ".join(
    f"{column} IS NOT NULL" for column in VARIANT_SQL.split(", ")
)


def decimal_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({expr} AS DOUBLE) END"


def venue_sql(raw_name: str) -> str:
    stripped = f"""trim({raw_name}, '"')"""
    return f"coalesce((SELECT canonical FROM venue_aliases WHERE raw_name = {stripped}), {stripped})"


def on_earth_sql(latitude: str, longitude: str) -> str:
    return f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180"


def metres_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""


def runs_sql(listings: str, batch: str = "'all'") -> str:
    """Build SQL that deduplicates `listings` within each `batch` and adds `day_gap` and `run_id`."""
    window_spec = f"PARTITION BY batch, {SERIES_SQL} ORDER BY start_date NULLS LAST, audience_type, seq"
    return f"""
        SELECT *, CAST(sum(CASE WHEN day_gap = 1 THEN 0 ELSE 1 END) OVER ({window_spec}) AS BIGINT) AS run_id
        FROM (
            SELECT *, CAST(start_date - lag(start_date) OVER ({window_spec}) AS INT) AS day_gap
            FROM (SELECT {batch} AS batch, {LISTING_SQL}, min(seq) AS seq FROM {listings} GROUP BY ALL))"""


def raw_spans_sql(listings: str, batch: str = "'all'") -> str:
    return f"""
        SELECT batch, {VARIANT_SQL}, min(start_date) AS start_date, nullif(max(start_date), min(start_date)) AS end_date
        FROM ({runs_sql(listings, batch)}) WHERE {COMPLETE_SQL} GROUP BY batch, {VARIANT_SQL}, run_id"""


def spans_sql(listings: str = "occurrences", batch: str = "'all'") -> str:
    return f"""
        SELECT batch, city, event_category, {venue_sql("s.location")} AS location, substr(name, 1, 50) AS name,
            start_date, end_date, latitude, longitude, audience_type, s.location AS raw_location, s.name AS full_name
        FROM ({raw_spans_sql(listings, batch)}) s"""


WINDOWS_SQL = """
    WITH RECURSIVE starts(snapshot, window_no, window_start) AS (
        SELECT snapshot, 0, snapshot FROM (SELECT snapshot FROM occurrences UNION SELECT snapshot FROM feed_pages)
        UNION ALL
        SELECT snapshot, window_no + 1, CAST(window_start + INTERVAL 2 MONTH AS DATE) FROM starts
        WHERE window_start + INTERVAL 2 MONTH < snapshot + INTERVAL 6 MONTH)
    SELECT *, last_day(window_start + INTERVAL 1 MONTH) AS window_end,
        CAST(least(window_start + INTERVAL 2 MONTH, snapshot + INTERVAL 6 MONTH) AS DATE) - 1 AS contiguous_end
    FROM starts"""

VENUE_LISTINGS_SQL = f"SELECT *, {venue_sql('location')} AS venue FROM occurrences"

CITY_VENUES_SQL = (
    "SELECT v.*, c.name AS city FROM venues v LEFT JOIN cities c ON c.id = v.cities_id"
)

NAMED_EVENTS_SQL = f"""
    SELECT e.*, k.name AS event_category, v.name AS venue, v.city, v.latitude, v.longitude,
        CASE WHEN e.end_date > e.start_date THEN e.end_date ELSE e.start_date END AS last_date
    FROM event_facts e
    LEFT JOIN categories k ON k.id = e.event_category_id
    LEFT JOIN ({CITY_VENUES_SQL}) v ON v.id = e.location_id"""

EVENT_DAYS_SQL = f"""
    SELECT *, start_date + CAST(unnest(range(last_date - start_date + 1)) AS INT) AS day FROM ({NAMED_EVENTS_SQL})"""

PAIRED_RESTAURANTS_SQL = """
    SELECT r.city, r.id AS restaurant_id FROM restaurants r
    JOIN city_settings s ON s.city = r.city AND s.restaurant = r.name"""

DUE_LINKS_SQL = f"""
    SELECT id AS events_id, restaurant_id, city
    FROM ({NAMED_EVENTS_SQL}) JOIN ({PAIRED_RESTAURANTS_SQL}) USING (city)"""

NEW_LINKS_SQL = f"SELECT * FROM ({DUE_LINKS_SQL}) ANTI JOIN event_restaurants USING (events_id, restaurant_id)"
