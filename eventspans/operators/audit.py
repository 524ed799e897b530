"""Checks for integrity constraints that a database would enforce but file-based tables do not."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.operators.keys import lookup
from eventspans.schemas import EVENT_KEY, Tables

NATURAL_KEYS = {
    "cities": ["name"],
    "categories": ["name"],
    "venues": ["name", "cities_id"],
    "restaurants": ["name", "city"],
    "event_facts": EVENT_KEY,
}

# Table -> rule -> (foreign key column, referenced table, referenced column).
FOREIGN_KEYS = {
    "venues": {"no_city": ("cities_id", "cities", "id")},
    "restaurants": {"no_city": ("city", "cities", "name")},
    "event_facts": {
        "no_category": ("event_category_id", "categories", "id"),
        "no_venue": ("location_id", "venues", "id"),
    },
    "event_restaurants": {
        "no_event": ("events_id", "event_facts", "id"),
        "no_restaurant": ("restaurant_id", "restaurants", "id"),
    },
}

ROW_RULES = {
    "event_facts": {"bad_dates": "start_date IS NULL OR start_date > end_date"}
}
ROW_IDS = {"event_restaurants": "concat(events_id, '/', restaurant_id)"}
AUDITED_TABLES = [*NATURAL_KEYS, "event_restaurants"]


def find_violations(tables: Tables) -> DataFrame:
    """Return one row per stored row and violated rule. The result is empty if all constraints hold."""
    return reduce(
        DataFrame.union, (_table_violations(tables, name) for name in AUDITED_TABLES)
    )


def _table_violations(tables: Tables, name: str) -> DataFrame:
    """Join the columns each rule needs onto the table, then evaluate all rules in a single pass."""
    df = tables[name]
    violation_conditions = dict(ROW_RULES.get(name, {}))

    for rule, (column, parent, parent_column) in FOREIGN_KEYS.get(name, {}).items():
        parent_keys = tables[parent].selectExpr(
            f"{parent_column} AS {column}", f"true AS _{rule}"
        )
        df = lookup(
            df,
            parent_keys if parent_column == "id" else parent_keys.distinct(),
            [column],
        )
        violation_conditions[rule] = f"_{rule} IS NULL"

    if key := NATURAL_KEYS.get(name):
        key_stats = (
            tables[name]
            .groupBy(*key)
            .agg(F.expr("min(id) AS _lowest"), F.expr("count(*) AS _rows"))
        )
        df = lookup(df, key_stats.filter("_rows > 1"), key)
        violation_conditions |= {
            "repeated_key": "id > _lowest",
            "no_name": "name IS NULL",
        }

    rule_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in violation_conditions.items()
    )
    return df.selectExpr(
        f"'{name}' AS table_name",
        f"{ROW_IDS.get(name, 'id')} AS row_id",
        f"explode(array({rule_exprs})) AS rule",
    ).filter("rule IS NOT NULL")
