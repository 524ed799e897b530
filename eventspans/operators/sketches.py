"""Approximate aggregations using bounded-size sketches that are built per task and merged losslessly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.operators.keys import drop_null_keys
from eventspans.schemas import SERIES_KEY

SERIES_SKETCH_SCHEMA = {"city": "string", "sketch": "binary", "snapshot": "date"}
# 2^14 HyperLogLog registers: 16 KB at most, for a standard error of 0.8%.
REGISTER_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MERGE_GROUPS = 256


def series_sketches(occurrences: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the distinct series per city and snapshot."""
    # JSON labels each non-null field, so keys with nulls in different positions stay distinct.
    series_key = F.to_json(F.struct(*SERIES_KEY))
    return occurrences.groupBy("city", "snapshot").agg(
        F.hll_sketch_agg(series_key, REGISTER_BITS).alias("sketch")
    )


def series_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct series counts per city and snapshot, per city and overall, using only the sketches."""
    by_city = sketches.groupBy("city").agg(F.hll_union_agg("sketch").alias("sketch"))
    return (
        sketches.selectExpr("'city_snapshot' AS scope", "city", "snapshot", "sketch")
        .union(by_city.selectExpr("'city'", "city", "NULL", "sketch"))
        .union(by_city.selectExpr("'all'", "NULL", "NULL", "hll_union_agg(sketch)"))
        .selectExpr(
            "scope", "city", "snapshot", "hll_sketch_estimate(sketch) AS series"
        )
    )


def lead_time_quantiles(
    occurrences: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate per-category quantiles of the days between a listing's first snapshot and its start date."""
    key_cols = [*SERIES_KEY, "start_date"]
    quantiles = F.percentile_approx(
        "lead", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        drop_null_keys(occurrences, key_cols)
        .groupBy(*key_cols)
        .agg(F.expr("datediff(start_date, min(snapshot)) AS lead"))
        .groupBy("event_category")
        .agg(
            F.expr("count(*) AS listings"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def frequent_names(occurrences: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return frequent names with their estimated counts.

    Support is a name's fraction of the rows with a non-null name. The result includes every name that reaches
    `min_support` and none below half of it.

    A frequent-items sketch with n counters has an error below 3 / n of the rows. It is sized for an error of at most
    a quarter of `min_support`, and the reporting threshold is three quarters of `min_support`. Sketches are merged in
    two stages so that no single task has to merge those of every other task.
    """
    num_counters = int(12 / min_support)
    top_k = int(2 / min_support)
    sketches = (
        occurrences.filter("name IS NOT NULL")
        .select("name", (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(name, {num_counters}) AS sketch"),
            F.expr("count(*) AS named"),
        )
    )
    return (
        # Group by a constant so empty input yields no rows. A global aggregate would fail on merging zero sketches.
        sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(named) AS named"),
        )
        .selectExpr(
            "named",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (name, listings)",
        )
        .filter(F.col("listings") >= F.col("named") * (0.75 * min_support))
        .drop("named")
    )
