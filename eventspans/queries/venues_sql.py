"""DuckDB SQL equivalents of the venue queries."""

from eventspans.queries.common_sql import (
    CITY_VENUES_SQL,
    COMPLETE_SQL,
    VENUE_LISTINGS_SQL,
    decimal_sql,
    metres_sql,
    on_earth_sql,
    venue_sql,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _unquote_sql(field: str) -> str:
    return f"""CASE WHEN starts_with({field}, '"') THEN replace({field}[2:-2], '""', '"') ELSE {field} END"""


def _backfill_venues_sql(coordinates_query: str, provenance_expr: str) -> str:
    return f"""
    SELECT id, v.name, cities_id, created_at, coalesce(o.latitude, v.latitude) AS latitude,
        coalesce(o.longitude, v.longitude) AS longitude, {provenance_expr}
    FROM venues v LEFT JOIN ({coordinates_query}) o ON o.name = v.name AND v.latitude IS NULL AND v.longitude IS NULL"""


VENUE_CANDIDATES_SQL = f"""
    SELECT city, venue, latitude, longitude, count(*) AS listings,
        CAST(row_number() OVER (PARTITION BY city, venue ORDER BY min(place)) AS INT) AS choice
    FROM (
        SELECT *, row_number() OVER (ORDER BY event_category, location, name, audience_type, latitude,
            longitude) AS place
        FROM ({VENUE_LISTINGS_SQL}) WHERE {COMPLETE_SQL})
    GROUP BY city, venue, latitude, longitude"""

RESOLVE_VENUE_BY_NAME_SQL = f"""
    WITH stored AS ({CITY_VENUES_SQL}),
    found AS (
        SELECT l.city, venue, listings, count(id) AS namesakes, min(id) AS id_by_name,
            min(id) FILTER (stored.city = l.city) AS id_by_city
        FROM (SELECT city, venue, count(*) AS listings FROM ({VENUE_LISTINGS_SQL}) WHERE venue IS NOT NULL
            GROUP BY ALL) l
        LEFT JOIN stored ON name = venue GROUP BY ALL)
    SELECT *, id_by_name IS NOT NULL
        AND NOT EXISTS (FROM stored WHERE id = id_by_name AND city = found.city) AS wrong_city
    FROM found"""

MERGE_ALIASED_VENUES_SQL = f"""
    WITH renamed AS (SELECT * REPLACE ({venue_sql("name")} AS name) FROM venues),
    members AS (
        SELECT *, CASE WHEN name IS NULL OR cities_id IS NULL THEN id
                ELSE min(id) OVER (PARTITION BY name, cities_id) END AS survivor,
            (SELECT count(*) FROM event_facts WHERE location_id = renamed.id) AS events
        FROM renamed),
    merged AS (
        SELECT survivor AS id, count(*) - 1 AS merged, CAST(sum(events) AS BIGINT) AS events,
            first(latitude ORDER BY members.id) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS north,
            first(longitude ORDER BY members.id) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS east
        FROM members GROUP BY survivor)
    SELECT id, name, cities_id,
        CASE WHEN coalesce(r.latitude, r.longitude) IS NULL THEN north ELSE r.latitude END AS latitude,
        CASE WHEN coalesce(r.latitude, r.longitude) IS NULL THEN east ELSE r.longitude END AS longitude, merged, events
    FROM renamed r JOIN merged USING (id)"""

ALIAS_SUGGESTIONS_SQL = f"""
    WITH stored AS (SELECT DISTINCT city, name FROM ({CITY_VENUES_SQL}) WHERE name IS NOT NULL),
    spellings AS (
        SELECT city, trim(location, '"') AS spelling, count(*) AS listings FROM occurrences
        WHERE location IS NOT NULL AND spelling NOT IN (SELECT raw_name FROM venue_aliases) GROUP BY ALL),
    letters AS (
        SELECT *, regexp_extract_all(lower(spelling), '(?s).') AS a, regexp_extract_all(lower(name), '(?s).') AS b,
            list_distinct(a || b) AS alphabet
        FROM spellings s JOIN stored USING (city)
        WHERE NOT EXISTS (FROM stored known WHERE known.city = s.city AND known.name = spelling)
            AND abs(length(spelling) - length(name)) <= 2),
    -- DuckDB counts edits in bytes, so each pair is first rewritten with one byte per letter.
    measured AS (
        SELECT city, spelling, name AS suggestion, CAST(levenshtein(
            coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''), ''),
            coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN b], ''), '')) AS INT) AS distance,
            listings
        FROM letters)
    SELECT * FROM measured WHERE distance <= 2
    QUALIFY 1 = row_number() OVER (PARTITION BY city, spelling ORDER BY distance, suggestion)"""

ALIAS_CLOSURE_SQL = """
    WITH RECURSIVE steps AS (SELECT * FROM venue_aliases WHERE raw_name <> canonical),
    walks(origin, name, visited) AS (
        SELECT raw_name, raw_name, [raw_name] FROM venue_aliases
        UNION ALL
        SELECT origin, canonical, list_append(visited, canonical) FROM walks JOIN steps ON raw_name = name
        WHERE NOT list_contains(visited, canonical))
    SELECT raw_name, name AS final_name, CAST(len(visited) - 1 AS INT) AS hops, name IS NULL AS loops
    FROM venue_aliases
    LEFT JOIN (SELECT * FROM walks WHERE name NOT IN (SELECT raw_name FROM steps)) ON origin = raw_name"""

VENUE_CLUSTERS_SQL = """
    WITH RECURSIVE aliased AS (SELECT raw_name, canonical FROM venue_aliases UNION SELECT canonical, raw_name
        FROM venue_aliases),
    ties AS MATERIALIZED (
        SELECT a.id AS one, b.id AS other FROM venues a JOIN venues b USING (cities_id)
        WHERE replace(lower(a.name), ' ', '') = replace(lower(b.name), ' ', '')
            OR EXISTS (FROM aliased WHERE raw_name = a.name AND canonical = b.name)
            OR (a.latitude = b.latitude AND a.longitude = b.longitude AND isfinite(a.latitude) AND isfinite(a.longitude)
                AND NOT (a.latitude = 0 AND a.longitude = 0))),
    reach(id, member) AS (SELECT id, id FROM venues UNION SELECT id, other FROM reach JOIN ties ON one = member)
    SELECT id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id"""

VENUES_MISSING_COORDINATES_SQL = """
    SELECT v.id, v.name AS location, c.name AS city, v.name || ',' || c.name || ',norway' AS address
    FROM venues v JOIN cities c ON c.id = v.cities_id WHERE v.latitude IS NULL"""

GEOCODE_VENUES_SQL = f"""
    SELECT * FROM (
        SELECT id, location, city, {decimal_sql("lat")} AS latitude, {decimal_sql("lon")} AS longitude
        FROM ({VENUES_MISSING_COORDINATES_SQL}) JOIN gazetteer USING (address)
        QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY hit_rank, lat NULLS LAST, lon NULLS LAST))
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

GEOCODE_BACKFILL_SQL = _backfill_venues_sql(
    f"SELECT DISTINCT ON (location) location AS name, latitude, longitude FROM ({GEOCODE_VENUES_SQL}) ORDER BY city",
    "o.name IS NOT NULL AS filled",
)

READ_COORDINATES_CSV_SQL = f"""
    WITH split AS (
        SELECT line_no, regexp_extract(line, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', ['a', 'b', 'c']) AS fields
        FROM coordinate_lines WHERE line <> 'index,latitude,longitude'),
    typed AS (
        SELECT line_no, nullif({_unquote_sql("fields.a")}, '') AS title, {decimal_sql(_unquote_sql("fields.b"))} AS north,
            {decimal_sql(_unquote_sql("fields.c"))} AS east
        FROM split)
    SELECT line_no, title IS NOT NULL AND north IS NOT NULL AND east IS NOT NULL AS valid,
        CASE WHEN valid THEN title END AS name, CASE WHEN valid THEN north END AS latitude,
        CASE WHEN valid THEN east END AS longitude
    FROM typed"""

BACKFILL_BY_NAME_SQL = _backfill_venues_sql(
    f"SELECT DISTINCT ON (name) * FROM ({READ_COORDINATES_CSV_SQL}) WHERE valid ORDER BY line_no",
    "line_no AS from_line",
)

COORDINATE_DRIFT_SQL = f"""
    WITH seen AS (
        SELECT city, venue AS name, {decimal_sql("latitude")} AS north, {decimal_sql("longitude")} AS east,
            count(*) AS listings
        FROM ({VENUE_LISTINGS_SQL}) GROUP BY ALL)
    SELECT id, count(*) OVER (PARTITION BY id) AS points, north AS feed_latitude, east AS feed_longitude,
        {metres_sql("latitude", "longitude", "north", "east")} AS metres
    FROM ({CITY_VENUES_SQL}) JOIN seen USING (city, name)
    WHERE {on_earth_sql("latitude", "longitude")} AND {on_earth_sql("north", "east")}
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY listings DESC, north, east)"""

IMPLAUSIBLE_COORDINATES_SQL = f"""
    WITH cells AS (
        SELECT city, (floor(latitude * 10) + 0.5) / 10 AS north, (floor(longitude * 10) + 0.5) / 10 AS east,
            count(*) AS n
        FROM ({CITY_VENUES_SQL})
        WHERE {on_earth_sql("latitude", "longitude")} AND NOT (latitude = 0 AND longitude = 0) GROUP BY ALL),
    centres AS (SELECT DISTINCT ON (city) * FROM cells ORDER BY n DESC, north, east),
    offers AS (
        SELECT DISTINCT ON (city, venue) city, venue, {decimal_sql("latitude")} AS y, {decimal_sql("longitude")} AS x
        FROM ({VENUE_LISTINGS_SQL}) WHERE {COMPLETE_SQL}
        ORDER BY event_category, location, name, audience_type, latitude, longitude)
    SELECT city, venue AS name, y AS latitude, x AS longitude, CASE
        WHEN y IS NULL OR x IS NULL THEN 'incomplete'
        WHEN y = 0 AND x = 0 THEN 'zero'
        WHEN {metres_sql("y", "x", "north", "east")} > 50000
            AND {metres_sql("x", "y", "north", "east")} <= 50000 THEN 'swapped'
        WHEN NOT ({on_earth_sql("y", "x")}) THEN 'out_of_range'
        WHEN north IS NOT NULL AND {metres_sql("y", "x", "north", "east")} > 50000 THEN 'far_from_city' END AS problem
    FROM offers LEFT JOIN centres USING (city) WHERE problem IS NOT NULL"""

# The scratch database does not store NaN or infinite values.
DATABASE_BACKFILL_COORDINATES_SQL = f"""
    WITH finite AS MATERIALIZED (
        SELECT * REPLACE (if(isfinite(latitude), latitude, NULL) AS latitude,
            if(isfinite(longitude), longitude, NULL) AS longitude)
        FROM venues),
    filed AS MATERIALIZED (WITH venues AS (FROM finite) FROM ({BACKFILL_BY_NAME_SQL})),
    searched AS (WITH venues AS (SELECT * EXCLUDE (from_line) FROM filed) FROM ({GEOCODE_BACKFILL_SQL}))
    SELECT s.* EXCLUDE (filled), CASE WHEN from_line IS NOT NULL THEN 'file' WHEN filled THEN 'search' END AS source
    FROM searched s JOIN filed f ON f.id = s.id"""
