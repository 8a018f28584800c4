"""A multiplicative seasonal forecast for each store-department series.

    forecast = series level x chain seasonality x store seasonality x department seasonality

Seasonal effects are estimated per ISO week and pooled across series, so a short series inherits the seasonality of its
store and department. The level is a recency-weighted mean of the deseasonalized series. Model size grows with the
chain, so the model is fitted with aggregations, stored as tables and applied with joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.series import DAYS_PER_WEEK
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.placement import Partitioning
from tallyhouse.schemas import SERIES_KEY
from tallyhouse.session import materialized
from tallyhouse.sources.files import escape_glob

LEVEL_HALF_LIFE_WEEKS = 12
# Clip sales to between 1/e and e times the series median to limit the impact of data entry errors.
MAX_LOG_DEVIATION = 1.0

_STORED_TYPES = {
    "store_id": "bigint",
    "dept_id": "bigint",
    "week": "int",
    "effect": "double",
    "level": "double",
}


@dataclass(frozen=True)
class SeasonalComponent:
    """Weekly seasonal effects grouped by ``keys``. ``shrinkage`` is a pseudo-count of zero-effect observations."""

    name: str
    keys: list[str]
    shrinkage: float


SEASONAL_COMPONENTS = (
    SeasonalComponent("chain_season", ["week"], 1.0),
    SeasonalComponent("store_season", ["store_id", "week"], 5.0),
    SeasonalComponent("department_season", ["dept_id", "week"], 1.0),
)


class SeasonalForecast:
    """A seasonal forecast model stored as Parquet tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def fit(cls, sales: DataFrame, folder: str) -> SeasonalForecast:
        """Fit the model to ``sales`` and save it to a new ``folder``. Each component fits the remaining residuals."""
        model = cls(sales.sparkSession, folder)
        weekly_stats = materialized(
            _aggregate_by_week_of_year(_compute_log_deviations(sales))
        )
        df = weekly_stats.withColumn("season", F.lit(0.0))
        seasonality = F.col("season")
        for component in SEASONAL_COMPONENTS:
            effect = F.sum(F.col("deviation") - F.col("weeks") * seasonality) / (
                F.sum("weeks") + component.shrinkage
            )
            model._write(
                component.name, df.groupBy(*component.keys).agg(effect.alias("effect"))
            )
            grows_with_chain = component.keys != ["week"]
            df = model._add(
                component,
                df,
                (
                    Partitioning.of(component.keys, weekly_stats)
                    if grows_with_chain
                    else None
                ),
            )

        residual = F.col("weighted_deviation") - F.col("weight") * seasonality
        mean_residual = F.coalesce(
            F.try_divide(F.sum(residual), F.sum("weight")), F.lit(0.0)
        )
        model._write(
            "levels",
            df.groupBy(*SERIES_KEY).agg(
                (F.max("median") * F.exp(mean_residual)).alias("level")
            ),
        )
        return model

    def predict(self, keys: DataFrame) -> DataFrame:
        """Add a ``forecast`` column to rows keyed by store, department and ``dt``.

        Unseen series fall back to the department's mean level, then the chain's mean level, then 0.
        """
        levels = self._read("levels", [*SERIES_KEY, "level"])
        department_levels = levels.groupBy("dept_id").agg(
            F.avg("level").alias("department_level")
        )
        df = keys.withColumns({"week": F.weekofyear("dt"), "season": F.lit(0.0)})
        for component in SEASONAL_COMPONENTS:
            df = self._add(component, df)
        df = lookup(
            lookup(df, levels, SERIES_KEY),
            department_levels,
            ["dept_id"],
            salt_by=["store_id"],
        )
        level = F.coalesce(
            "level", "department_level", levels.agg(F.avg("level")).scalar(), F.lit(0.0)
        )
        return df.select(*keys.columns, (level * F.exp("season")).alias("forecast"))

    def _add(
        self,
        component: SeasonalComponent,
        df: DataFrame,
        partitioning: Partitioning | None = None,
    ) -> DataFrame:
        partitioning = partitioning or Partitioning(component.keys)
        effects = self._read(component.name, [*component.keys, "effect"])
        joined = partitioning.lookup(
            partitioning.place(df), partitioning.place(effects), component.keys
        )
        return joined.withColumn(
            "season", F.col("season") + F.zeroifnull("effect")
        ).drop("effect")

    def _write(self, table_name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.folder}/{table_name}")

    def _read(self, table_name: str, columns: list[str]) -> DataFrame:
        schema = ", ".join(f"{name} {_STORED_TYPES[name]}" for name in columns)
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{table_name}")
        )


def _aggregate_by_week_of_year(deviations: DataFrame) -> DataFrame:
    """Aggregate across years to the sufficient statistics for fitting, with one row per series and ISO week."""
    deviation = F.col("deviation")
    weight = F.when(
        deviation.isNotNull(), 0.5 ** (F.col("weeks_ago") / LEVEL_HALF_LIFE_WEEKS)
    )
    return deviations.groupBy(*SERIES_KEY, "week").agg(
        F.max("median").alias("median"),
        F.count(deviation).alias("weeks"),
        F.sum(deviation).alias("deviation"),
        F.sum(weight).alias("weight"),
        F.sum(weight * deviation).alias("weighted_deviation"),
    )


def _compute_log_deviations(sales: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY)
    amount = F.col("weekly_sales").cast("double")
    median = F.col("median")
    clipped = F.greatest(
        F.lit(-MAX_LOG_DEVIATION),
        F.least(F.lit(MAX_LOG_DEVIATION), F.log(amount / median)),
    )
    return sales.withColumns(
        {
            "median": F.median(amount).over(series_window),
            "last_dt": F.max("dt").over(series_window),
        }
    ).select(
        *SERIES_KEY,
        F.weekofyear("dt").alias("week"),
        (F.datediff("last_dt", "dt") / DAYS_PER_WEEK).alias("weeks_ago"),
        "median",
        F.when((amount > 0) & (median > 0), clipped).alias("deviation"),
    )
