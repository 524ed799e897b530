"""DuckDB SQL equivalents of the listing and span queries."""

from eventspans.queries.common_sql import (
    COMPLETE_SQL,
    LISTING_SQL,
    SERIES_SQL,
    VARIANT_SQL,
    VENUE_LISTINGS_SQL,
    WINDOWS_SQL,
    raw_spans_sql,
    runs_sql,
    spans_sql,
)
from eventspans.queries.feed_sql import FEED_EXTRACT_SQL

_SPAN_COLUMNS = (
    f"{SERIES_SQL}, start_date, end_date, latitude, longitude, audience_type"
)
_CLEANED_LISTINGS = f"(SELECT * REPLACE (venue AS location, substr(name, 1, 50) AS name) FROM ({VENUE_LISTINGS_SQL}))"
_HISTORY_KEY = "city, location, name, start_date"

_HISTORY_CTES = f"""
    days AS (
        SELECT snapshot, row_number() OVER w AS number, lag(snapshot) OVER w AS previous,
            lead(snapshot) OVER w AS following
        FROM (SELECT DISTINCT snapshot FROM occurrences) WINDOW w AS (ORDER BY snapshot)),
    offers AS (
        SELECT DISTINCT {_HISTORY_KEY}, days.* FROM occurrences JOIN days USING (snapshot)
        WHERE location IS NOT NULL AND name IS NOT NULL AND start_date IS NOT NULL)"""

BUILD_SPANS_SQL = f"SELECT {_SPAN_COLUMNS} FROM ({spans_sql()})"

BUILD_SPANS_CLEAN_FIRST_SQL = (
    f"SELECT {_SPAN_COLUMNS} FROM ({raw_spans_sql(_CLEANED_LISTINGS)})"
)

COLLAPSE_RUNS_BY_VARIANT_SQL = f"""
    SELECT snapshot, {SERIES_SQL}, min(day) AS start_date, nullif(max(day), min(day)) AS end_date,
        latitude, longitude, audience_type, CAST(count(*) AS INT) AS days
    FROM (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY snapshot, {VARIANT_SQL} ORDER BY day) AS INT) AS stretch
        FROM (SELECT DISTINCT snapshot, {VARIANT_SQL}, start_date AS day FROM occurrences)
        WHERE {COMPLETE_SQL} AND day IS NOT NULL)
    GROUP BY snapshot, {VARIANT_SQL}, stretch"""

ASSIGN_RUN_ID_SQL = f"SELECT seq, {SERIES_SQL}, start_date, day_gap, run_id FROM ({runs_sql('occurrences')})"

DEDUPE_OCCURRENCES_SQL = f"""
    SELECT seq, snapshot, {LISTING_SQL}, starts_at, count(*) OVER w AS copies FROM occurrences
    WINDOW w AS (PARTITION BY snapshot, {LISTING_SQL}) QUALIFY seq = min(seq) OVER w"""

UNION_BATCHES_SQL = f"""
    SELECT {LISTING_SQL}, count(*) FILTER (archived) AS archive_rows, count(*) FILTER (NOT archived) AS feed_rows,
        min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot
    FROM (
        SELECT {LISTING_SQL}, snapshot, true AS archived FROM occurrences
        UNION ALL
        SELECT {LISTING_SQL}, snapshot, false FROM ({FEED_EXTRACT_SQL}))
    GROUP BY ALL"""

CANONICALIZE_VENUES_SQL = f"""
    SELECT location, trim(location, '"') AS stripped, venue,
        trim(location, '"') IN (SELECT raw_name FROM venue_aliases) AS aliased,
        count(*) AS listings, count(DISTINCT city) AS cities
    FROM ({VENUE_LISTINGS_SQL}) WHERE location IS NOT NULL GROUP BY location, venue"""

NAME_TRUNCATION_COLLISIONS_SQL = f"""
    SELECT city, event_category, venue, substr(name, 1, 50) AS short_name, start_date,
        count(DISTINCT name) AS name_count, list_sort(list(DISTINCT name)) AS full_names
    FROM ({VENUE_LISTINGS_SQL})
    WHERE event_category IS NOT NULL AND location IS NOT NULL AND name IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL HAVING name_count > 1"""

LISTING_LOSS_REPORT_SQL = f"""
    SELECT snapshot, city, CAST(sum(copies) AS BIGINT) AS listings, CAST(sum(copies) - count(*) AS BIGINT) AS repeats,
        count(*) FILTER (fate = 1) AS no_category, count(*) FILTER (fate = 2) AS no_venue,
        count(*) FILTER (fate = 3) AS no_name, count(*) FILTER (fate = 4) AS no_coordinates,
        count(*) FILTER (fate = 5) AS undated, count(*) FILTER (fate = 6) AS usable
    FROM (
        SELECT *, CASE WHEN event_category IS NULL THEN 1 WHEN location IS NULL THEN 2 WHEN name IS NULL THEN 3
            WHEN latitude IS NULL OR longitude IS NULL THEN 4 WHEN start_date IS NULL THEN 5 ELSE 6 END AS fate
        FROM (SELECT snapshot, {LISTING_SQL}, count(*) AS copies FROM occurrences GROUP BY ALL))
    GROUP BY ALL"""

EXPORT_SORTED_CSV_SQL = f"""
    SELECT row_number() OVER (ORDER BY {SERIES_SQL}, start_date, audience_type, seq) AS row_no, seq, {LISTING_SQL}
    FROM (SELECT {LISTING_SQL}, min(seq) AS seq FROM occurrences GROUP BY ALL)"""

SNAPSHOT_DIFF_SQL = f"""
    WITH {_HISTORY_CTES},
    windows AS ({WINDOWS_SQL}),
    later AS (SELECT snapshot, {_HISTORY_KEY} FROM offers WHERE previous IS NOT NULL),
    earlier AS (SELECT following AS snapshot, {_HISTORY_KEY} FROM offers WHERE following IS NOT NULL),
    changes AS (
        SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
        UNION ALL
        SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later))
    SELECT c.*, 2 = (
        SELECT count(*) FROM windows w
        WHERE w.snapshot IN (c.snapshot, days.previous) AND c.start_date BETWEEN window_start AND window_end)
            AS comparable
    FROM changes c JOIN days USING (snapshot)"""

LISTING_HISTORY_SQL = f"""
    WITH {_HISTORY_CTES}
    SELECT {_HISTORY_KEY}, min(snapshot) AS valid_from, last(following ORDER BY snapshot) AS valid_to,
        CAST(count(*) AS INT) AS snapshots
    FROM (SELECT *, number - row_number() OVER (PARTITION BY {_HISTORY_KEY} ORDER BY snapshot) AS stretch FROM offers)
    GROUP BY {_HISTORY_KEY}, stretch"""
