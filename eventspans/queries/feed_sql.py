"""DuckDB SQL equivalents of the feed queries."""

from eventspans.queries.common_sql import WINDOWS_SQL

_ADULT_AUDIENCE = "'18-30, 30-45, 45-60, 60+'"
_FAMILY_AUDIENCE = "'Under 18, 18-30, 30-45, 45-60, 60+'"


def _json_integer_sql(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '{path}' AS BIGINT) END"


PAGES_SQL = f"""
    SELECT *, CASE WHEN status <> 200 THEN 'failed' WHEN NOT readable THEN 'bad_json'
        WHEN listings = 0 THEN 'empty' ELSE 'accepted' END AS outcome
    FROM (
        SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS readable,
            {_json_integer_sql("$.page.totalPages")} AS total_pages, {_json_integer_sql("$.page.totalElements")} AS total_elements,
            CASE WHEN readable THEN CAST(coalesce(json_array_length(doc, '$._embedded.events'), 0) AS INT) END
                AS listings
        FROM (
            SELECT *, CASE WHEN json_valid(body) THEN body END AS doc
            FROM (SELECT *, count(*) AS copies FROM feed_pages GROUP BY ALL)))"""

_REQUESTED_PAGES = f"""
    WITH RECURSIVE parsed AS MATERIALIZED ({PAGES_SQL}),
    asked(request_id, page) AS (
        SELECT DISTINCT request_id, 0 FROM feed_pages
        UNION ALL
        SELECT request_id, page + 1 FROM asked JOIN parsed USING (request_id, page)
        WHERE outcome = 'accepted' AND page + 1 <= total_pages)
    SELECT * REPLACE (coalesce(outcome, 'missing') AS outcome) FROM asked LEFT JOIN parsed USING (request_id, page)"""

ACCEPTED_PAGES_SQL = f"SELECT * FROM ({_REQUESTED_PAGES}) WHERE outcome = 'accepted'"

_VALIDATED_LISTINGS = f"""
    SELECT *, CASE
        WHEN json_type(venue) IS DISTINCT FROM 'OBJECT' THEN 'no_venue'
        WHEN NOT json_exists(venue, '$.location.latitude') OR NOT json_exists(venue, '$.location.longitude')
            THEN 'no_coordinates'
        WHEN json_type(kind) IS DISTINCT FROM 'OBJECT' THEN 'no_classification'
        WHEN day IS NOT NULL AND NOT (regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND coalesce(year(TRY_CAST(day AS DATE)) >= 1, false)) THEN 'bad_date' END AS reason,
        CASE coalesce(json_type(kind, '$.family'), 'NULL')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'none'
            ELSE 'other' END AS flag_type,
        (kind ->> '$.family') = 'true' AS flagged
    FROM (
        SELECT *, json_extract(listing, '$._embedded.venues[0]') AS venue,
            json_extract(listing, '$.classifications[0]') AS kind, listing ->> '$.dates.start.localDate' AS day
        FROM (
            SELECT request_id, page, snapshot, city, CAST(unnest(range(listings)) AS INT) AS listing_index,
                unnest(json_extract(doc, '$._embedded.events[*]')) AS listing
            FROM ({ACCEPTED_PAGES_SQL})))"""

DATE_WINDOWS_SQL = WINDOWS_SQL

REQUEST_GRID_SQL = f"""
    SELECT snapshot, window_start, window_end, unnest((SELECT list(city) FROM city_settings WHERE is_active)) AS city,
        'NO' AS country, '*' AS locale, 200 AS page_size,
        strftime(window_start, '%Y-%m-%dT00:00:00Z') AS start_bound,
        strftime(window_end, '%Y-%m-%dT23:59:59Z') AS end_bound
    FROM ({WINDOWS_SQL})"""

WINDOW_GAPS_SQL = f"""
    WITH windows AS ({WINDOWS_SQL}),
    horizon AS (
        SELECT snapshot, CAST(unnest(range(snapshot, snapshot + INTERVAL 6 MONTH, INTERVAL 1 DAY)) AS DATE) AS day
        FROM windows WHERE window_no = 0),
    uncovered AS (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY snapshot ORDER BY day) AS INT) AS stretch FROM horizon h
        WHERE NOT EXISTS (FROM windows w WHERE w.snapshot = h.snapshot AND day BETWEEN window_start AND window_end)),
    gaps AS (
        SELECT snapshot, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INT) AS days
        FROM uncovered GROUP BY snapshot, stretch)
    SELECT *, (SELECT count(*) FROM event_facts WHERE start_date BETWEEN gap_start AND gap_end) AS stored_events
    FROM gaps"""

FIT_REQUEST_WINDOWS_SQL = f"""
    WITH RECURSIVE runs AS MATERIALIZED ({WINDOWS_SQL}),
    counts AS (
        SELECT snapshot AS witness, city, CAST(starts_at AS DATE) AS day, count(*) AS n
        FROM occurrences WHERE country = 'NO' GROUP BY ALL),
    asked AS (
        SELECT snapshot AS witness, city, window_start, window_end
        FROM runs JOIN (SELECT DISTINCT witness AS snapshot, city FROM counts) USING (snapshot)),
    horizon AS (
        SELECT snapshot, city, CAST(unnest(range(snapshot, snapshot + INTERVAL 6 MONTH, INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT DISTINCT snapshot FROM runs), city_settings WHERE is_active),
    witnessed AS (
        SELECT snapshot, h.city, day, max(witness) AS witness FROM horizon h
        LEFT JOIN asked a ON a.city = h.city AND witness < snapshot AND day BETWEEN window_start AND window_end
        GROUP BY ALL),
    days AS MATERIALIZED (
        SELECT snapshot, city, day, known IS NULL AS is_unknown,
            CAST(coalesce(known, ceil(avg(known) OVER (PARTITION BY snapshot, city)), 0) AS BIGINT) AS listed
        FROM (
            SELECT *, CASE WHEN witness IS NOT NULL THEN coalesce(n, 0) END AS known
            FROM witnessed LEFT JOIN counts USING (witness, city, day))),
    packed(snapshot, city, day, window_start, held, was_unknown) AS (
        SELECT snapshot, city, day + 1, snapshot, listed, is_unknown FROM days WHERE day = snapshot
        UNION ALL
        SELECT snapshot, city, day + 1, if(least(held, listed) > 0 AND held + listed > 1000, day, window_start),
            if(least(held, listed) > 0 AND held + listed > 1000, listed, held + listed), is_unknown
        FROM packed JOIN days USING (snapshot, city, day))
    SELECT snapshot, city, window_start, max(day) - 1 AS window_end, max(held) AS listings,
        CAST(count_if(was_unknown) AS INT) AS unknown_days, max(held) > 1000 AS overfull
    FROM packed GROUP BY snapshot, city, window_start"""

CRAWL_PAST_LIMIT_SQL = f"""
    WITH RECURSIVE parsed AS MATERIALIZED (
        SELECT * FROM ({PAGES_SQL.replace("feed_pages", "capped_pages")})
        QUALIFY request_id = min(request_id) OVER (PARTITION BY search_id, window_start, window_end, page)),
    accepted AS (
        SELECT search_id, window_start, window_end, page, total_pages, listings
        FROM parsed WHERE page = 0 AND outcome = 'accepted'
        UNION ALL
        SELECT search_id, window_start, window_end, p.page, p.total_pages, p.listings
        FROM accepted a JOIN parsed p USING (search_id, window_start, window_end)
        WHERE p.page = a.page + 1 AND p.page <= a.total_pages AND p.page <= 4 AND outcome = 'accepted'),
    declaring AS (
        SELECT search_id, window_start, window_end, total_elements AS declared,
            total_elements > 1000 AND window_start < window_end AS is_split,
            window_start + CAST((window_end - window_start) // 2 AS INT) AS middle
        FROM parsed WHERE page = 0 AND outcome IN ('accepted', 'empty')),
    asked(search_id, window_start, window_end) AS (
        SELECT search_id, min(window_start), max(window_end) FROM capped_pages GROUP BY search_id
        UNION ALL
        SELECT search_id, unnest([window_start, middle + 1]), unnest([middle, window_end])
        FROM asked JOIN declaring USING (search_id, window_start, window_end) WHERE is_split),
    delivered AS (SELECT search_id, window_start, window_end, sum(listings) AS got FROM accepted GROUP BY ALL)
    SELECT search_id, window_start, window_end, declared, CAST(if(is_split, 0, coalesce(got, 0)) AS BIGINT) AS listings,
        CASE WHEN is_split THEN 'split' WHEN declared > 1000 THEN 'overfull'
            WHEN coalesce(got, 0) >= declared THEN 'complete' ELSE 'incomplete' END AS outcome
    FROM asked
    LEFT JOIN declaring USING (search_id, window_start, window_end)
    LEFT JOIN delivered USING (search_id, window_start, window_end)"""

FILTER_SCOPE_SQL = f"""
    SELECT seq, snapshot, window_start, city, name, starts_at
    FROM occurrences JOIN ({WINDOWS_SQL}) USING (snapshot) JOIN city_settings USING (city)
    WHERE country = 'NO' AND is_active AND starts_at BETWEEN window_start AND window_end + TIME '23:59:59'"""

READ_FEED_SQL = f"""
    SELECT request_id, page, status, outcome, CASE WHEN outcome = 'accepted' THEN listings ELSE 0 END AS listings
    FROM ({_REQUESTED_PAGES})"""

READ_PAGES_SQL = f"""
    SELECT request_id, page, snapshot, city, status, copies, readable, TRY_CAST(total_pages AS INT) AS total_pages,
        TRY_CAST(total_elements AS INT) AS total_elements, listings
    FROM ({PAGES_SQL})"""

FEED_EXTRACT_SQL = f"""
    SELECT request_id, page, listing_index, snapshot, city, kind ->> '$.segment.name' AS event_category,
        venue ->> '$.name' AS location,
        CASE WHEN json_exists(listing, '$.name') THEN listing ->> '$.name' ELSE '' END AS name,
        TRY_CAST(day AS DATE) AS start_date,
        CASE WHEN flagged AND flag_type = 'string' THEN {_FAMILY_AUDIENCE} ELSE {_ADULT_AUDIENCE} END AS audience_type,
        venue ->> '$.location.latitude' AS latitude, venue ->> '$.location.longitude' AS longitude
    FROM ({_VALIDATED_LISTINGS}) WHERE reason IS NULL"""

SPLIT_REJECTS_SQL = f"""
    SELECT request_id, page, listing_index, snapshot, city, reason FROM ({_VALIDATED_LISTINGS}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT request_id, page, -1, snapshot, city, outcome FROM ({_REQUESTED_PAGES}) WHERE outcome = 'bad_json'"""

AUDIENCE_LABELS_SQL = f"""
    SELECT request_id, page, listing_index, flag_type,
        CASE WHEN flagged AND flag_type = 'string' THEN {_FAMILY_AUDIENCE} ELSE {_ADULT_AUDIENCE} END AS strict_type,
        CASE WHEN flagged THEN {_FAMILY_AUDIENCE} ELSE {_ADULT_AUDIENCE} END AS audience_type
    FROM ({_VALIDATED_LISTINGS}) WHERE reason IS NULL"""

FETCH_PROGRESS_SQL = f"""
    SELECT request_id, page, snapshot, city, window_start, listings,
        CAST(sum(listings) OVER (PARTITION BY snapshot ORDER BY request_id, page) AS BIGINT) AS listings_so_far
    FROM ({ACCEPTED_PAGES_SQL})"""

REFETCH_PLAN_SQL = f"""
    SELECT * FROM (
        SELECT request_id,
            CASE WHEN arg_max(outcome, page) IN ('missing', 'failed', 'bad_json') THEN arg_max(outcome, page)
                ELSE 'short' END AS reason,
            CAST(count(*) FILTER (outcome = 'accepted') AS INT) AS pages_accepted,
            CAST(coalesce(sum(listings) FILTER (outcome = 'accepted'), 0) AS BIGINT) AS listings,
            max(total_elements) FILTER (page = 0 AND outcome IN ('accepted', 'empty')) AS declared
        FROM ({_REQUESTED_PAGES}) GROUP BY request_id)
    WHERE CASE WHEN declared IS NULL THEN reason <> 'short' ELSE listings < declared END"""

_RECOVERED_PAGES = (
    "(SELECT * REPLACE (if(status = 500, 200, status) AS status) FROM feed_pages)"
)

RESUME_CRAWL_SQL = f"""
    WITH RECURSIVE healed AS MATERIALIZED ({PAGES_SQL.replace("feed_pages", _RECOVERED_PAGES)}),
    crawled AS MATERIALIZED ({_REQUESTED_PAGES}),
    resumed(request_id, page, known, after_miss) AS (
        SELECT request_id, pages_accepted,
            (SELECT max(total_pages) FROM crawled c
                WHERE c.request_id = r.request_id AND outcome IN ('accepted', 'empty')),
            false
        FROM ({REFETCH_PLAN_SQL}) r
        UNION ALL
        SELECT request_id, page + 1, greatest(known, if(outcome IN ('accepted', 'empty'), total_pages, NULL)) AS most,
            outcome IS DISTINCT FROM 'accepted' AS missed
        FROM resumed LEFT JOIN healed USING (request_id, page)
        WHERE page + 1 < most AND NOT (after_miss AND missed))
    SELECT request_id, page,
        CAST(if(h.outcome IN ('accepted', 'empty'), 1, 3) + if(c.outcome IS NULL, 0, 1) AS INT) AS attempts, h.status,
        coalesce(h.outcome, 'missing') AS outcome, if(h.outcome = 'accepted', h.listings, 0) AS listings
    FROM resumed LEFT JOIN healed h USING (request_id, page) LEFT JOIN crawled c USING (request_id, page)"""

FEED_SCHEMA_DRIFT_SQL = f"""
    WITH RECURSIVE listings AS (
        SELECT snapshot, unnest(json_extract(doc, '$._embedded.events[*]')) AS listing
        FROM ({PAGES_SQL}) WHERE outcome = 'accepted'),
    nodes(snapshot, path, value) AS (
        SELECT snapshot, unnest(json_keys(listing)), unnest(json_extract(listing, '$.*')) FROM listings
        UNION ALL
        SELECT snapshot, path || coalesce('.' || unnest(json_keys(value)), '[]'),
            unnest(json_extract(value, '$.*') || json_extract(value, '$[*]'))
        FROM nodes),
    typed AS (
        SELECT snapshot, path, CASE coalesce(json_type(value), 'NULL')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
            count(*) AS value_count
        FROM nodes GROUP BY ALL)
    SELECT *, snapshot = min(snapshot) OVER (PARTITION BY path, json_type) AS is_new FROM typed"""
