"""DataFrame transformations for the versioned (SCD Type 2) sales fact, from per-load rows to the reporting view."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import (
    END_OF_TIME,
    date_key,
    date_from_key,
    timestamp_literal,
    quarter_label_from_key,
)
from tallyhouse.functions.rows import all_not_null
from tallyhouse.operators.dedup import deduplicate_per_load
from tallyhouse.operators.history import build_scd2_versions
from tallyhouse.plans.lots import BUCKET_COLUMN, StoreWeekBuckets, with_bucket_key
from tallyhouse.plans.silver import (
    DEFAULT_SOURCE_SYSTEM,
    WeeklyJoin,
    build_audit_labels,
)
from tallyhouse.schemas import (
    CHECKED_MEASURES,
    FACT_KEY,
    FACT_KEY_BY_WEEK,
    SALES_KEY,
    SERIES_KEY,
)
from tallyhouse.sources.loads import LoadBatch

END_OF_TIME_SQL = f"TIMESTAMP_NTZ '{END_OF_TIME}'"

# Sales row counts by load and quarter. Rows with a null key field are counted under ``None``.
LoadRowCounts = dict[datetime, Counter[str | None]]


def build_observations(loads: LoadBatch) -> DataFrame:
    """Return one joined row per non-null key and ``loaded_at``, partitioned by the ``lot`` bucket column."""
    return WeeklyJoin.of(loads).keyed()


@dataclass(frozen=True)
class FactBatch:
    """The joined rows of one or more complete loads, ready to be merged into the versioned fact table.

    ``keyed`` has one row per key and load, and is partitioned using ``by_week``. ``keys`` holds its keys, possibly
    with duplicates, and can be read without a shuffle. ``unkeyed`` holds every sales row with a null key field. Such
    a row never matches another, so it becomes a separate version that is never closed.
    """

    keyed: DataFrame
    unkeyed: DataFrame
    keys: DataFrame
    by_week: StoreWeekBuckets
    sizes: LoadRowCounts
    source_system: str

    @classmethod
    def of_loads(
        cls, loads: LoadBatch, source_system: str = DEFAULT_SOURCE_SYSTEM
    ) -> FactBatch:
        """Build a batch from the loads that have sales. Economics and stores from other loads are filtered out early."""
        row_counts = _count_rows_by_load_and_quarter(
            loads.sales.withColumn("date_id", date_key("dt"))
        )
        weekly_join = WeeklyJoin.of(replace(loads.at(*row_counts), sales=loads.sales))
        unkeyed_df = weekly_join.unkeyed().where(_has_null_keys(row_counts))
        return cls(
            weekly_join.keyed(),
            unkeyed_df,
            _select_non_null_keys(weekly_join.dated.sales),
            weekly_join.by_week,
            row_counts,
            source_system,
        )

    @classmethod
    def of_joined(
        cls, joined_df: DataFrame, source_system: str = DEFAULT_SOURCE_SYSTEM
    ) -> FactBatch:
        """Build a batch from loads that are already joined, deduplicated and stored."""
        row_counts = _count_rows_by_load_and_quarter(joined_df)
        has_key = all_not_null(FACT_KEY)
        buckets = StoreWeekBuckets.sized_for(_select_non_null_keys(joined_df))
        unkeyed_df = joined_df.where(~has_key & _has_null_keys(row_counts))
        return cls(
            buckets.place(joined_df.where(has_key)),
            unkeyed_df,
            _select_non_null_keys(joined_df),
            buckets,
            row_counts,
            source_system,
        )

    @property
    def load_times(self) -> set[datetime]:
        return set(self.sizes)

    @property
    def quarters(self) -> set[str]:
        return set().union(*self.sizes.values()) - {None}

    def audit_records(self) -> dict[datetime, dict[str, str]]:
        """Return the audit labels for each load."""
        return {
            load_time: build_audit_labels(load_time, self.source_system)
            for load_time in self.load_times
        }


def _count_rows_by_load_and_quarter(df: DataFrame) -> LoadRowCounts:
    """Count rows by load and quarter. Collects only one count per load and month, regardless of data volume."""
    month = F.when(all_not_null(FACT_KEY), F.expr("date_id - date_id % 100")).alias(
        "month"
    )
    monthly_counts_df = (
        df.groupBy("loaded_at", month)
        .count()
        .select("loaded_at", quarter_label_from_key("month"), "count")
    )
    row_counts = defaultdict(Counter)
    for load_time, quarter, count in monthly_counts_df.collect():
        row_counts[load_time][quarter] += count
    return dict(row_counts)


def _has_null_keys(row_counts: LoadRowCounts) -> Column:
    """Return a literal that is true if any row has a null key field. When it is false, Spark can skip the scan."""
    return F.lit(any(None in quarter_counts for quarter_counts in row_counts.values()))


def _select_non_null_keys(df: DataFrame) -> DataFrame:
    return df.where(all_not_null(FACT_KEY)).select(*FACT_KEY)


def as_open_versions(joined_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert joined rows to open versions valid from their load time, with ``extra_columns`` appended."""
    validity_columns = [
        "loaded_at AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
    ]
    return joined_df.selectExpr(
        *FACT_KEY, *schemas.FACT_VALUES, *validity_columns, *extra_columns
    )


def view_columns(end_date_expr: str) -> list[str]:
    """Return the fact view's columns as SQL expressions, using ``end_date_expr`` for the version end date."""
    start_columns = [
        f"valid_from AS {name}" for name in (*schemas.AUDIT_TIMES, "vrsn_start_date")
    ]
    return [
        *FACT_KEY,
        *CHECKED_MEASURES,
        *start_columns,
        f"{end_date_expr} AS vrsn_end_date",
    ]


def build_versions_from_loads(loads: LoadBatch) -> DataFrame:
    """Derive the fact versions for non-null keys from raw loads, without writing to storage."""
    observations_df = as_open_versions(build_observations(loads), BUCKET_COLUMN)
    return build_scd2_versions(
        observations_df, with_bucket_key(FACT_KEY_BY_WEEK), CHECKED_MEASURES
    ).drop(BUCKET_COLUMN)


def build_fact_view_from_loads(loads: LoadBatch) -> DataFrame:
    """Build the fact view over the output of :func:`build_versions_from_loads`."""
    return build_versions_from_loads(loads).selectExpr(
        *view_columns(f"coalesce(valid_to, {END_OF_TIME_SQL})")
    )


def select_measure_history(versions_df: DataFrame) -> DataFrame:
    """Select the key, checked measures and validity columns of the versions with a non-null key."""
    return versions_df.where(all_not_null(FACT_KEY)).selectExpr(
        *FACT_KEY, *CHECKED_MEASURES, *schemas.VALIDITY_COLUMNS
    )


def build_amount_versions(sales_df: DataFrame) -> DataFrame:
    """Build versions that track only the amount, partitioned by series so aggregating a series needs no shuffle."""
    deduplicated_df = deduplicate_per_load(
        sales_df.drop("isholiday"), SALES_KEY
    ).withColumnRenamed("loaded_at", "valid_from")
    return build_scd2_versions(
        deduplicated_df.repartition(*SERIES_KEY), SALES_KEY, ["weekly_sales"]
    )


def as_amount_versions(versions_df: DataFrame) -> DataFrame:
    """Project fact versions with a non-null key onto the columns of :func:`build_amount_versions`."""
    sales_columns = [
        date_from_key("date_id").alias("dt"),
        F.col("store_weekly_sales").alias("weekly_sales"),
    ]
    return versions_df.where(all_not_null(FACT_KEY)).select(
        *SERIES_KEY, *sales_columns, *schemas.VALIDITY_COLUMNS
    )


def is_valid_at(timestamp: Column) -> Column:
    """Return a fact view predicate for versions valid at ``timestamp`` (start inclusive, end exclusive)."""
    return (F.col("vrsn_start_date") <= timestamp) & (
        timestamp < F.col("vrsn_end_date")
    )


def is_active() -> Column:
    """Return a fact view predicate for versions that are still open."""
    return F.col("vrsn_end_date") == timestamp_literal(END_OF_TIME)


def as_of(fact_view_df: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Return a point-in-time snapshot for each of ``times``, identified by ``as_of``, in one pass over the view."""
    timestamps = F.array(*(timestamp_literal(time) for time in sorted(set(times))))
    return fact_view_df.select(F.explode(timestamps).alias("as_of"), "*").where(
        is_valid_at(F.col("as_of"))
    )
