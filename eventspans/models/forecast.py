"""Forecast daily event starts per city."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.models.scoring import ScoredPredictions
from eventspans.operators.keys import drop_null_keys
from eventspans.scratch import materialize

# Exponential decay factors: the weight of each week relative to the following week.
LEVEL_DECAY = 0.75
SHARE_DECAY = 0.97


def forecast_starts(
    events_with_city: DataFrame, first_day: date, horizon_days: int = 28
) -> ScoredPredictions:
    """Return the `forecast` and `actual` daily event starts per city for `horizon_days` days from `first_day`.

    Daily counts for a single city are too sparse to extrapolate, so the forecast is top-down: the recent weekly total
    across all cities, times the city's long-run share, times the weekday's share. Only events before `first_day` are
    used for training. The scores compare mean squared error against a seasonal naive baseline (last week repeated).
    """
    start = F.lit(first_day)
    counts = materialize(
        drop_null_keys(events_with_city, ["city", "start_date"])
        .groupBy("city", F.col("start_date").alias("day"))
        .agg(F.expr("count(*) AS events"))
    )
    history = counts.filter(F.col("day") < start).withColumn(
        "weeks_ago", F.floor((F.datediff(start, "day") - 1) / 7)
    )

    weight = F.sum(F.col("events") * F.pow(SHARE_DECAY, "weeks_ago")).alias("weight")
    effective_weeks = (1 - F.pow(LEVEL_DECAY, F.max("weeks_ago") + 1)) / (
        1 - LEVEL_DECAY
    )
    weekday_shares = [
        F.expr(f"sum(IF(weekday(day) = {weekday}, events, 0)) / sum(events)")
        for weekday in range(7)
    ]
    global_stats = history.select(
        F.struct(
            weight,
            (
                F.sum(F.col("events") * F.pow(LEVEL_DECAY, "weeks_ago"))
                / effective_weeks
            ).alias("weekly"),
            F.array(*weekday_shares).alias("weekdays"),
        )
    )
    forecast_expr = "coalesce(overall.weekly * try_divide(weight, overall.weight) * overall.weekdays[weekday], 0)"
    last_week = history.filter("weeks_ago = 0").selectExpr(
        "city", "weekday(day) AS weekday", "events AS baseline"
    )
    predictions = (
        history.groupBy("city")
        .agg(weight)
        .withColumn("overall", global_stats.scalar())
        .withColumn(
            "day",
            F.explode(
                F.sequence(start, F.lit(first_day + timedelta(horizon_days - 1)))
            ),
        )
        .withColumn("weekday", F.weekday("day"))
        .join(counts, ["city", "day"], "left")
        .join(last_week, ["city", "weekday"], "left")
        .fillna(0, ["events", "baseline"])
        .selectExpr(
            "city",
            "day",
            "events AS actual",
            f"{forecast_expr} AS forecast",
            "baseline",
        )
    )
    scores = predictions.selectExpr(
        "avg(pow(forecast - actual, 2)) AS error",
        "avg(pow(baseline - actual, 2)) AS baseline_error",
    )
    return ScoredPredictions(predictions.drop("baseline"), scores.first().asDict())
