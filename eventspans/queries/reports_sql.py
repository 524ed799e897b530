"""DuckDB SQL equivalents of the reporting queries."""

from eventspans.queries.common_sql import (
    EVENT_DAYS_SQL,
    NAMED_EVENTS_SQL,
    metres_sql,
    on_earth_sql,
)

RESTAURANT_EVENT_CALENDAR_SQL = f"""
    WITH calendar AS (
        SELECT restaurant_id, day, count(*) AS events, count(*) FILTER (start_date = day) AS starting,
            count(DISTINCT location_id) AS venues,
            count(*) FILTER (contains(audience_type, 'Under 18')) AS family_events,
            count(*) FILTER (event_size = 'Large') AS large_events, count(*) FILTER (is_sold_out) AS sold_out
        FROM event_restaurants JOIN ({EVENT_DAYS_SQL}) ON id = events_id
        WHERE restaurant_id IN (SELECT id FROM restaurants) GROUP BY ALL)
    SELECT *, (
        SELECT CAST(sum(events) AS BIGINT) FROM calendar soon
        WHERE soon.restaurant_id = today.restaurant_id AND soon.day BETWEEN today.day AND today.day + 6)
            AS events_next_7
    FROM calendar today"""

LINK_RESTAURANTS_BY_DISTANCE_SQL = f"""
    WITH v AS MATERIALIZED (SELECT * FROM venues WHERE {on_earth_sql("latitude", "longitude")}),
    r AS MATERIALIZED (SELECT * FROM restaurants WHERE {on_earth_sql("latitude", "longitude")}),
    near AS (
        SELECT v.id AS location_id, r.id AS restaurant_id,
            {metres_sql("v.latitude", "v.longitude", "r.latitude", "r.longitude")} AS metres
        FROM v JOIN r ON r.latitude BETWEEN v.latitude - 0.01 AND v.latitude + 0.01)
    SELECT id AS events_id, restaurant_id, metres,
        1 = row_number() OVER (PARTITION BY id ORDER BY metres, restaurant_id) AS is_nearest
    FROM event_facts JOIN near USING (location_id) WHERE metres <= 1000"""

EVENT_CATALOG_EXPORT_SQL = f"""
    SELECT id, name, event_category, venue, city, latitude, longitude, start_date, end_date,
        coalesce(strftime(start_date, '%Y-%m'), 'undated') AS month,
        [trim(band, ' ') FOR band IN string_split(coalesce(audience_type, ''), ',') IF trim(band, ' ') <> '']
            AS audience_bands,
        coalesce((
            SELECT list_sort(list(restaurant_id)) FROM event_restaurants JOIN restaurants r ON r.id = restaurant_id
            WHERE events_id = e.id), []) AS restaurant_ids
    FROM ({NAMED_EVENTS_SQL}) e"""

EVENT_ROLLUP_SQL = f"""
    SELECT CAST(3 - grouping(city) - grouping(event_category) - grouping(month) AS INT) AS level,
        city, event_category, month,
        count(DISTINCT id) AS events, count(*) AS event_days, count(DISTINCT location_id) AS venues
    FROM (SELECT *, CAST(date_trunc('month', start_date) AS DATE) AS month FROM ({EVENT_DAYS_SQL}))
    GROUP BY ROLLUP (city, event_category, month) HAVING count(*) > 0"""

TOP_VENUES_SQL = f"""
    SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY busy_days DESC, events DESC, venue_id) AS INT)
        AS place,
        venue_id, venue, busy_days, events
    FROM (
        SELECT city, location_id AS venue_id, venue, count(DISTINCT day) AS busy_days, count(DISTINCT id) AS events
        FROM ({EVENT_DAYS_SQL}) WHERE city IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""

VENUE_CLASHES_SQL = f"""
    WITH days AS ({EVENT_DAYS_SQL})
    SELECT a.id, location_id, count(DISTINCT b.id) AS clashes, min(day) AS first_clash
    FROM days a JOIN days b USING (location_id, day) WHERE a.name <> b.name GROUP BY ALL"""
