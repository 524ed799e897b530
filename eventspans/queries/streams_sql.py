"""DuckDB SQL for the expected final results of the streaming queries."""

from eventspans.queries.common_sql import (
    EVENT_DAYS_SQL,
    NEW_LINKS_SQL,
    SERIES_SQL,
    VENUE_LISTINGS_SQL,
    decimal_sql,
)
from eventspans.queries.feed_sql import ACCEPTED_PAGES_SQL, PAGES_SQL

STREAM_ACCEPT_PAGES_SQL = f"""
    SELECT request_id, page, snapshot, city, listings,
        CAST(sum(listings) OVER (PARTITION BY request_id ORDER BY page) - listings AS BIGINT) AS listings_before
    FROM ({ACCEPTED_PAGES_SQL})"""

STREAM_FETCH_HEALTH_SQL = f"""
    SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS interval_start, count(*) AS responses,
        count(*) FILTER (status = 429) AS throttled, count(*) FILTER (status NOT IN (200, 429)) AS failed,
        count(*) FILTER (status = 200 AND NOT readable) AS unreadable,
        CAST(coalesce(sum(listings) FILTER (status = 200), 0) AS BIGINT) AS listings
    FROM ({PAGES_SQL}) GROUP BY ALL"""

STREAM_NEW_LISTINGS_SQL = f"""
    SELECT city, venue, substr(name, 1, 50) AS name, start_date FROM ({VENUE_LISTINGS_SQL})
    WHERE venue IS NOT NULL AND name IS NOT NULL AND start_date IS NOT NULL
    EXCEPT
    SELECT city, venue, name, day FROM ({EVENT_DAYS_SQL})"""

STREAM_SPANS_SQL = f"""
    SELECT {SERIES_SQL}, min(day) AS start_date, nullif(max(day), min(day)) AS end_date, count(*) AS sightings
    FROM (
        SELECT {SERIES_SQL}, start_date AS day,
            start_date - CAST(dense_rank() OVER (PARTITION BY {SERIES_SQL} ORDER BY start_date) AS INT) AS stretch
        FROM occurrences
        WHERE event_category IS NOT NULL AND location IS NOT NULL AND name IS NOT NULL AND start_date IS NOT NULL)
    GROUP BY {SERIES_SQL}, stretch"""

STREAM_VENUE_REGISTER_SQL = f"""
    SELECT city, venue, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot, count(*) AS listings,
        first(north ORDER BY snapshot, seq) FILTER (north IS NOT NULL AND east IS NOT NULL) AS latitude,
        first(east ORDER BY snapshot, seq) FILTER (north IS NOT NULL AND east IS NOT NULL) AS longitude
    FROM (SELECT *, {decimal_sql("latitude")} AS north, {decimal_sql("longitude")} AS east FROM ({VENUE_LISTINGS_SQL}))
    WHERE venue IS NOT NULL GROUP BY ALL"""

STREAM_LINK_EVENTS_SQL = NEW_LINKS_SQL
