"""Weekly chain-wide sales index, adjusted for changes in the mix of stores and departments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import complex_literal
from tallyhouse.schemas import SERIES_KEY
from tallyhouse.session import materialized

NUM_ITERATIONS = 10


def compute_mix_adjusted_index(
    sales: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Fit series and date fixed effects to log sales by alternating demeaning; the index is exp(date effect).

    Each series is one row with arrays of dates and values, so an iteration scans the sales without shuffling them.
    Only one effect per date is passed between iterations.
    """
    observation = F.struct(
        F.unix_date("dt").alias("day"), F.log("weekly_sales").alias("y")
    )
    series = materialized(
        sales.where(F.col("weekly_sales") > 0)
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.collect_list(observation).alias("weeks"),
            F.avg(observation.y).alias("mean_y"),
        )
        .selectExpr("weeks.day AS days", "weeks.y AS ys", "mean_y")
    )
    date_effects: dict[int, float] = {}
    for _ in range(num_iterations - 1):
        date_effects = {
            row.day: row.effect
            for row in _update_date_effects(series, date_effects).collect()
        }
    return _update_date_effects(series, date_effects).select(
        F.date_from_unix_date("day").alias("sales_date"),
        "series_count",
        F.exp("effect").alias("sales_index"),
    )


def _update_date_effects(
    series: DataFrame, date_effects: dict[int, float]
) -> DataFrame:
    with_effect = series.withColumn(
        "series_effect", F.col("mean_y") - _mean_date_effect(date_effects)
    )
    exploded = with_effect.select(
        "ys", "series_effect", F.posexplode("days").alias("position", "day")
    )
    residual = F.get("ys", "position") - F.col("series_effect")
    return exploded.groupBy("day").agg(
        F.count("*").alias("series_count"), F.avg(residual).alias("effect")
    )


def _mean_date_effect(date_effects: dict[int, float]) -> Column:
    """Average a series' date effects, using a lookup array indexed by day number modulo a collision-free size."""
    num_slots = 1
    while len({day % num_slots for day in date_effects}) < len(date_effects):
        num_slots = 2 * num_slots + 1
    slots = [0.0] * num_slots
    for day, effect in date_effects.items():
        slots[day % num_slots] = effect
    effects = complex_literal(slots, "array<double>")
    effect_sum = F.aggregate(
        "days",
        F.lit(0.0),
        lambda acc, day: acc + F.get(effects, F.pmod(day, F.lit(num_slots))),
    )
    return effect_sum / F.size("days")
