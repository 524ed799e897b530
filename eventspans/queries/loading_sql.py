"""DuckDB SQL equivalents of the loading queries. Generated ids are omitted because they only need to be unique."""

from eventspans.queries.common_sql import (
    AS_OF_SQL,
    COMPLETE_SQL,
    DUE_LINKS_SQL,
    NAMED_EVENTS_SQL,
    NEW_LINKS_SQL,
    PAIRED_RESTAURANTS_SQL,
    SERIES_SQL,
    decimal_sql,
    spans_sql,
)
from eventspans.queries.feed_sql import (
    FEED_EXTRACT_SQL,
    READ_FEED_SQL,
    REQUEST_GRID_SQL,
    SPLIT_REJECTS_SQL,
)

_EVENT_COLUMNS_SQL = f"{SERIES_SQL}, audience_type, start_date, end_date"
_FEED_LISTINGS_SQL = f"""(
    SELECT *, row_number() OVER (ORDER BY request_id, page, listing_index) AS seq FROM ({FEED_EXTRACT_SQL}))"""
_LINK_COUNT_SQL = (
    f"(SELECT count(*) FROM ({PAIRED_RESTAURANTS_SQL}) p WHERE p.city = inserted.city)"
)
_IN_FIRST_BATCH = f"batch = min(batch) OVER (PARTITION BY {SERIES_SQL}, start_date)"


def load_ctes_sql(spans_query: str) -> str:
    """Build the CTEs for loading `spans_query` batch by batch: id lookups and the resulting events and venues."""
    return f"""
    spans AS MATERIALIZED ({spans_query}),
    named AS (
        SELECT *, (SELECT min(id) FROM cities c WHERE c.name = s.city) AS city_id,
            (SELECT min(id) FROM categories c WHERE c.name = s.event_category) AS category_id
        FROM spans s),
    placed AS (
        SELECT *, (SELECT min(id) FROM venues v WHERE v.name = s.location AND v.cities_id = s.city_id) AS venue_id
        FROM named s),
    resolved AS MATERIALIZED (
        SELECT *, EXISTS (
            FROM event_facts e WHERE e.name = s.name AND e.event_category_id = s.category_id
                AND e.location_id = s.venue_id AND e.start_date = s.start_date) AS is_stored
        FROM placed s),
    inserted AS (SELECT * FROM resolved WHERE start_date IS NOT NULL AND NOT is_stored QUALIFY {_IN_FIRST_BATCH}),
    offers AS (
        SELECT batch, city, city_id, location, venue_id, {decimal_sql("latitude")} AS north,
            {decimal_sql("longitude")} AS east
        FROM resolved
        QUALIFY 1 = row_number() OVER (
            PARTITION BY batch, city, location
            ORDER BY event_category, raw_location, full_name, audience_type, latitude, longitude)),
    filled AS (
        SELECT v.id, offers.* FROM venues v JOIN offers ON location = v.name AND city_id = v.cities_id
        WHERE v.latitude IS NULL AND v.longitude IS NULL)"""


EVENT_IMPORT_SQL = f"""
    WITH {load_ctes_sql(spans_sql(_FEED_LISTINGS_SQL))}
    SELECT table_name, coalesce(action, 'inserted') AS action, {_EVENT_COLUMNS_SQL}, north AS latitude, east AS longitude,
        restaurant_id
    FROM (
        SELECT DISTINCT 'cities' AS table_name, city FROM resolved WHERE city_id IS NULL
        UNION ALL BY NAME
        SELECT DISTINCT 'categories' AS table_name, event_category FROM resolved WHERE category_id IS NULL
        UNION ALL BY NAME
        SELECT 'venues' AS table_name, city, location, north, east FROM offers WHERE venue_id IS NULL
        UNION ALL BY NAME
        SELECT 'venues' AS table_name, 'filled' AS action, city, location, north, east FROM filled
        UNION ALL BY NAME
        SELECT 'event_facts' AS table_name, {_EVENT_COLUMNS_SQL} FROM inserted
        UNION ALL BY NAME
        SELECT 'event_restaurants' AS table_name, {_EVENT_COLUMNS_SQL}, restaurant_id
        FROM inserted JOIN ({PAIRED_RESTAURANTS_SQL}) USING (city)
        UNION ALL BY NAME
        SELECT 'event_restaurants' AS table_name, e.city, event_category, venue AS location, name, audience_type,
            start_date, end_date, restaurant_id
        FROM ({NEW_LINKS_SQL}) JOIN ({NAMED_EVENTS_SQL}) e ON e.id = events_id)"""

EVENT_IMPORT_INCREMENTAL_SQL = f"""
    WITH {load_ctes_sql(spans_sql(_FEED_LISTINGS_SQL, "snapshot"))},
    first_points AS (
        SELECT city, location, north, east FROM offers WHERE north IS NOT NULL OR east IS NOT NULL
        QUALIFY batch = min(batch) OVER (PARTITION BY city, location)),
    fixed AS (
        SELECT id AS fixed_id, latitude AS fixed_north, longitude AS fixed_east FROM venues
        WHERE latitude IS NOT NULL OR longitude IS NOT NULL)
    SELECT {_EVENT_COLUMNS_SQL}, batch + TIME '03:00:00' AS created_at,
        CASE WHEN fixed_id IS NULL THEN north ELSE fixed_north END AS latitude,
        CASE WHEN fixed_id IS NULL THEN east ELSE fixed_east END AS longitude, {_LINK_COUNT_SQL} AS links
    FROM inserted LEFT JOIN first_points USING (city, location) LEFT JOIN fixed ON fixed_id = venue_id"""

DATABASE_WEEKLY_IMPORT_SQL = f"""
    WITH {load_ctes_sql(spans_sql(_FEED_LISTINGS_SQL, "snapshot"))},
    added AS MATERIALIZED (
        SELECT min(batch) AS batch, city, 'venue' AS kind FROM offers WHERE venue_id IS NULL GROUP BY city, location
        UNION ALL SELECT batch, city, 'event' FROM inserted
        UNION ALL SELECT DATE '-infinity', city, 'event' FROM ({NAMED_EVENTS_SQL})
        UNION ALL SELECT batch, city, 'link' FROM inserted JOIN ({PAIRED_RESTAURANTS_SQL}) USING (city)
        UNION ALL SELECT (SELECT min(snapshot) FROM feed_pages), city, 'link' FROM ({NEW_LINKS_SQL}))
    SELECT snapshot, city, restaurant,
        count(*) FILTER (kind = 'venue' AND batch = snapshot) AS venues_created,
        count(*) FILTER (kind = 'event' AND batch = snapshot) AS events_inserted,
        count(*) FILTER (kind = 'link' AND batch = snapshot) AS links_inserted,
        count(*) FILTER (kind = 'event' AND batch <= snapshot) AS events_stored
    FROM (SELECT DISTINCT snapshot FROM feed_pages)
    CROSS JOIN (SELECT city FROM city_settings UNION SELECT city FROM feed_pages)
    LEFT JOIN city_settings USING (city) LEFT JOIN added USING (city)
    GROUP BY snapshot, city, restaurant"""

FETCH_AND_IMPORT_SQL = f"""
    WITH planned AS MATERIALIZED (FROM ({REQUEST_GRID_SQL}) SEMI JOIN feed_pages USING (snapshot)),
    requested AS MATERIALIZED (
        FROM (SELECT DISTINCT request_id, snapshot, city, window_start FROM feed_pages
            QUALIFY page = min(page) OVER (PARTITION BY request_id))
        SEMI JOIN planned USING (snapshot, city, window_start)),
    fetched AS MATERIALIZED (SELECT r.*, page, status, body FROM requested r JOIN feed_pages USING (request_id)),
    responses AS MATERIALIZED (
        FROM ({READ_FEED_SQL.replace("feed_pages", "fetched")}) JOIN requested USING (request_id)),
    {load_ctes_sql(spans_sql(_FEED_LISTINGS_SQL.replace("feed_pages", "fetched"), "snapshot"))},
    items(snapshot, city, kind) AS (
        SELECT snapshot, city, 'window' FROM planned
        UNION ALL SELECT snapshot, city, 'unanswered'
            FROM planned ANTI JOIN requested USING (snapshot, city, window_start)
        UNION ALL SELECT snapshot, city, 'page' FROM responses
        UNION ALL SELECT snapshot, city, 'failure' FROM responses WHERE outcome IN ('missing', 'failed', 'bad_json')
        UNION ALL SELECT snapshot, city, 'listing' FROM ({FEED_EXTRACT_SQL.replace("feed_pages", "fetched")})
        UNION ALL SELECT snapshot, city, 'reject' FROM ({SPLIT_REJECTS_SQL.replace("feed_pages", "fetched")})
        UNION ALL SELECT batch, city, 'event' FROM inserted
        UNION ALL SELECT batch, city, 'link' FROM inserted JOIN ({PAIRED_RESTAURANTS_SQL}) USING (city)
        UNION ALL SELECT (SELECT min(snapshot) FROM feed_pages), city, 'link' FROM ({NEW_LINKS_SQL}))
    SELECT snapshot, city, count(*) FILTER (kind = 'window') AS windows,
        count(*) FILTER (kind = 'unanswered') AS unanswered, count(*) FILTER (kind = 'page') AS pages,
        count(*) FILTER (kind = 'failure') AS failures, count(*) FILTER (kind = 'listing') AS listings,
        count(*) FILTER (kind = 'reject') AS rejects, count(*) FILTER (kind = 'event') AS events_inserted,
        count(*) FILTER (kind = 'link') AS links_inserted
    FROM items GROUP BY snapshot, city HAVING windows > 0"""

LOAD_BATCH_SQL = f"""
    WITH {load_ctes_sql(spans_sql())}
    SELECT {_EVENT_COLUMNS_SQL}, 'Unknown' AS event_size, false AS is_sold_out, {AS_OF_SQL} AS created_at, {_LINK_COUNT_SQL} AS links
    FROM inserted"""

REBUILD_STORE_SQL = f"""
    SELECT {_EVENT_COLUMNS_SQL}, batch + TIME '03:00:00' AS created_at FROM ({spans_sql(batch="snapshot")})
    WHERE start_date IS NOT NULL QUALIFY {_IN_FIRST_BATCH}"""

SYNC_CITIES_AND_CATEGORIES_SQL = f"""
    SELECT 'categories' AS table_name, id AS stored_id, name, description, created_at FROM categories
    UNION ALL
    SELECT 'cities', id, name, NULL, created_at FROM cities
    UNION ALL
    SELECT 'categories', NULL, event_category, NULL, {AS_OF_SQL}
    FROM (SELECT event_category FROM occurrences WHERE {COMPLETE_SQL} EXCEPT SELECT name FROM categories)
    UNION ALL
    SELECT 'cities', NULL, city, NULL, {AS_OF_SQL}
    FROM (SELECT city FROM occurrences WHERE {COMPLETE_SQL} EXCEPT SELECT name FROM cities)"""

UPSERT_VENUES_SQL = f"""
    WITH {load_ctes_sql(spans_sql())}
    SELECT id AS stored_id, name, cities_id, latitude, longitude, created_at, 'kept' AS action
    FROM venues ANTI JOIN filled USING (id)
    UNION ALL
    SELECT id, location, city_id, north, east, {AS_OF_SQL}, 'filled' FROM filled
    UNION ALL
    SELECT NULL, location, city_id, north, east, {AS_OF_SQL}, 'inserted' FROM offers
    WHERE city_id IS NOT NULL AND venue_id IS NULL"""

LINK_RESTAURANTS_SQL = f"""
    SELECT DISTINCT events_id, restaurant_id, false AS is_new FROM event_restaurants
    UNION ALL
    SELECT events_id, restaurant_id, true FROM ({NEW_LINKS_SQL})"""

DATABASE_APPEND_EVENTS_SQL = f"""
    WITH {load_ctes_sql(spans_sql())}
    SELECT name, category_id AS event_category_id, 'Unknown' AS event_size, venue_id AS location_id, audience_type,
        false AS is_sold_out, start_date, end_date, {AS_OF_SQL} AS created_at
    FROM inserted WHERE category_id IS NOT NULL AND venue_id IS NOT NULL"""

LOAD_DRY_RUN_SQL = f"""
    WITH {load_ctes_sql(spans_sql())}
    SELECT {_EVENT_COLUMNS_SQL}, city_id, category_id, venue_id,
        CASE WHEN city_id IS NULL THEN 'unknown_city' WHEN category_id IS NULL THEN 'unknown_category'
            WHEN venue_id IS NULL THEN 'unknown_venue' WHEN start_date IS NULL THEN 'undated'
            WHEN is_stored THEN 'stored' ELSE 'new' END AS verdict
    FROM resolved"""

LOAD_COUNTS_SQL = f"""
    WITH {load_ctes_sql(spans_sql(batch="snapshot"))},
    created AS (
        SELECT 'city' AS kind, min(batch) AS batch FROM resolved WHERE city_id IS NULL GROUP BY city
        UNION ALL
        SELECT 'category', min(batch) FROM resolved WHERE category_id IS NULL GROUP BY event_category
        UNION ALL
        SELECT 'venue', min(batch) FROM resolved WHERE venue_id IS NULL GROUP BY city, location)
    SELECT snapshot, count(*) AS listings, (SELECT count(*) FROM spans WHERE batch = snapshot) AS spans,
        (SELECT count(*) FROM created WHERE batch = snapshot AND kind = 'city') AS cities_created,
        (SELECT count(*) FROM created WHERE batch = snapshot AND kind = 'category') AS categories_created,
        (SELECT count(*) FROM created WHERE batch = snapshot AND kind = 'venue') AS venues_created,
        (SELECT count(*) FROM inserted WHERE batch = snapshot) AS events_inserted
    FROM occurrences GROUP BY snapshot"""

LINK_COUNTS_SQL = f"""
    SELECT city, restaurant,
        (SELECT count(*) FROM ({PAIRED_RESTAURANTS_SQL}) p WHERE p.city = pair.city) AS restaurants_matched,
        (SELECT count(*) FROM ({DUE_LINKS_SQL}) d JOIN event_restaurants USING (events_id, restaurant_id)
            WHERE d.city = pair.city) AS links_stored,
        (SELECT count(*) FROM ({NEW_LINKS_SQL}) n WHERE n.city = pair.city) AS links_new
    FROM city_settings pair WHERE restaurant IS NOT NULL"""

EVENT_KEY_GROUPS_SQL = f"""
    SELECT name, event_category, location, start_date, count(*) AS spans, count(DISTINCT city) AS cities,
        list_sort(list(audience_type)) AS audience_types, max(coalesce(end_date, start_date)) AS last_day
    FROM ({spans_sql()}) WHERE start_date IS NOT NULL GROUP BY ALL"""
