"""DuckDB SQL equivalent of the only estimate query with an exact result."""

SIMILAR_EVENT_NAMES_SQL = """
    WITH grams AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY city, name) AS size
        FROM (
            SELECT DISTINCT city, name, substr(lower(name), unnest(range(1, length(lower(name)) - 1)), 3) AS gram
            FROM (SELECT DISTINCT city, name FROM occurrences)))
    SELECT city, a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM grams a JOIN grams b USING (city, gram)
    WHERE a.name < b.name
    GROUP BY city, a.name, b.name, a.size, b.size
    HAVING similarity >= 0.8"""
