"""Silver layer: sales joined with the economics and store attributes from the same load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import (
    QUARTER_OF_DATE_ID,
    date_key,
    format_time_label,
    time_label,
)
from tallyhouse.functions.rows import all_not_null, count_true
from tallyhouse.operators.dedup import (
    deduplicate_per_load,
    deduplicate_to_latest,
    deduplicate_by_precedence,
)
from tallyhouse.operators.joins import BloomFilter, lookup
from tallyhouse.plans.lots import BUCKET_COLUMN, StoreWeekBuckets, with_bucket_key
from tallyhouse.schemas import (
    ECONOMICS_KEY,
    FACT_KEY,
    SALES_KEY,
    STORE_KEY,
    STORE_WEEK_KEY,
)
from tallyhouse.sources.loads import LoadBatch

DEFAULT_SOURCE_SYSTEM = "RETAIL"
UNKNOWN_STORE_TYPE = "UNKNOWN"
RUN_ID_PREFIX = "run-"
WEEK_FILTER = BloomFilter(
    [*STORE_WEEK_KEY, "loaded_at"], QUARTER_OF_DATE_ID, bits_per_key=2
)

# Column order improves shuffle compression: adjacent rows in a bucket share the values of the leading columns.
SALES_SHUFFLE_COLUMNS = [
    "loaded_at",
    "store_id",
    "dept_id",
    "isholiday",
    "date_id",
    "weekly_sales",
]

# The fixed audit labels that reports expect on every fact row. The time zone is a label; nothing is converted.
FIXED_AUDIT_LABELS = {
    "time_zone": "EST",
    "instnc_st_nm": "STANDARD",
    "process_name": "TRANSFORM_FACT_LOAD",
}


def join_sources(loads: LoadBatch) -> DataFrame:
    """Left join sales to the economics and store rows from the same load, keeping ``loaded_at``.

    Unmatched sales get nulls, and duplicate keys on any side multiply rows. The holiday flag comes from sales.
    """
    # Join stores first so that the rows are still narrow if the second join has to shuffle them.
    with_stores_df = lookup(
        loads.sales, loads.stores, [*STORE_KEY, "loaded_at"], salt_by=["dept_id", "dt"]
    )
    joined_df = lookup(
        with_stores_df, loads.economics.drop("isholiday"), [*ECONOMICS_KEY, "loaded_at"]
    )
    renamed_df = joined_df.withColumns(
        {"date_id": date_key("dt"), "store_weekly_sales": F.col("weekly_sales")}
    )
    return renamed_df.selectExpr(*schemas.FACT_KEY, *schemas.FACT_VALUES, "loaded_at")


def join_without_fan_out(sales_df: DataFrame, loads: LoadBatch) -> DataFrame:
    """Like :func:`join_sources`, but reduce the lookups to column maxima per key so ``sales_df`` does not fan out."""
    economics_df = deduplicate_per_load(loads.economics, ECONOMICS_KEY)
    return join_sources(
        LoadBatch(sales_df, economics_df, deduplicate_per_load(loads.stores, STORE_KEY))
    )


def join_deduplicated(loads: LoadBatch) -> DataFrame:
    """Return one joined row per key and load, plus one per sales row with a null key field.

    Duplicate keys are reduced to their column maxima before the join, so the result never has more rows than sales.
    """
    weekly_join = WeeklyJoin.of(loads)
    return weekly_join.keyed().drop(BUCKET_COLUMN).union(weekly_join.unkeyed())


@dataclass(frozen=True)
class WeeklyJoin:
    """The join used by :func:`join_deduplicated`, partitioned by store and week.

    Sales are shuffled once, while still narrow. All loads of a key are then co-located without another shuffle.
    """

    dated: LoadBatch
    by_week: StoreWeekBuckets

    @classmethod
    def of(cls, loads: LoadBatch) -> WeeklyJoin:
        weekly_dfs = [
            df.withColumn("date_id", date_key("dt")).drop("dt")
            for df in (loads.sales, loads.economics)
        ]
        return cls(
            LoadBatch(*weekly_dfs, loads.stores),
            StoreWeekBuckets.sized_for(*weekly_dfs),
        )

    def keyed(self) -> DataFrame:
        """Return one joined row per non-null key and load, including the ``lot`` bucket column."""
        buckets = self.by_week
        stores_df = deduplicate_per_load(self.dated.stores, STORE_KEY)
        sales_df = deduplicate_per_load(
            buckets.place(self.dated.sales.select(*SALES_SHUFFLE_COLUMNS)),
            with_bucket_key(FACT_KEY),
        )
        economics_df = deduplicate_per_load(
            buckets.place(self.dated.economics.drop("isholiday")),
            with_bucket_key(STORE_WEEK_KEY),
        )
        with_stores_df = buckets.lookup_coarser(
            sales_df, stores_df, [*STORE_KEY, "loaded_at"], self.dated.sales
        )
        return _select_joined_columns(
            buckets.lookup(
                with_stores_df, economics_df, [*STORE_WEEK_KEY, "loaded_at"]
            ),
            BUCKET_COLUMN,
        )

    def unkeyed(self) -> DataFrame:
        """Return one joined row per sales row with a null key field.

        These rows are joined separately, against economics pruned by a Bloom filter. Processing them in the same
        tasks as the keyed rows would read all economics a second time and write one small file per task.
        """
        sales_df = self.dated.sales.where(~all_not_null(FACT_KEY))
        stores_df = deduplicate_per_load(self.dated.stores, STORE_KEY)
        economics_df = WEEK_FILTER.sift(
            self.dated.economics.drop("isholiday"),
            sales_df.where(all_not_null(STORE_WEEK_KEY)),
        )
        with_stores_df = lookup(sales_df, stores_df, [*STORE_KEY, "loaded_at"])
        return _select_joined_columns(
            lookup(
                with_stores_df,
                deduplicate_per_load(economics_df, STORE_WEEK_KEY),
                [*STORE_WEEK_KEY, "loaded_at"],
            )
        )


def _select_joined_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    renamed_df = df.withColumnRenamed("weekly_sales", "store_weekly_sales")
    return renamed_df.selectExpr(
        *FACT_KEY, *schemas.FACT_VALUES, "loaded_at", *extra_columns
    )


def build_audit_labels(
    run_time: datetime, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> dict[str, str]:
    """Build the audit labels for a run. The run ID is derived from ``run_time``, so a resumed run keeps its ID."""
    return {
        **FIXED_AUDIT_LABELS,
        "source_sys_name": source_system,
        "process_id": RUN_ID_PREFIX + format_time_label(run_time),
    }


def with_audit_columns(
    joined_df: DataFrame, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> DataFrame:
    """Add each load's audit timestamps and labels (see :func:`build_audit_labels`) and select the joined fact columns."""
    audit_columns = {
        name: F.lit(value)
        for name, value in {
            **FIXED_AUDIT_LABELS,
            "source_sys_name": source_system,
        }.items()
    }
    audit_columns["process_id"] = F.concat(
        F.lit(RUN_ID_PREFIX), time_label(F.col("loaded_at"))
    )
    audit_columns |= dict.fromkeys(schemas.AUDIT_TIMES, F.col("loaded_at"))
    return joined_df.withColumns(audit_columns).selectExpr(*schemas.JOINED_FACT.names)


def build_joined_fact(
    loads: LoadBatch, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> DataFrame:
    """Join the sources and add audit columns, without cleaning or deduplication."""
    return with_audit_columns(join_sources(loads), source_system)


def deduplicate_sales(sales_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated sales (one whole row per key) and the rows rejected for a null key field.

    Rows are ranked by latest load, then highest amount, then holiday flag.
    """
    deduplicated_df = deduplicate_by_precedence(
        sales_df, SALES_KEY, ["loaded_at", "weekly_sales", "isholiday"]
    )
    return deduplicated_df.select(
        *schemas.SALES_LOADS.names, "rows_removed"
    ), sales_df.where(~all_not_null(SALES_KEY))


def build_clean_fact(loads: LoadBatch) -> DataFrame:
    """Return one row per key from its latest load, with standardised store types and no null sales or markdowns.

    ``zero_filled`` counts the nulls replaced with 0. A store size below 1 is set to null.
    """
    joined_df = join_without_fan_out(
        deduplicate_to_latest(loads.sales, SALES_KEY), loads
    )
    amount_columns = ["store_weekly_sales", *schemas.MARKDOWNS]
    store_type = F.nullif(F.upper(F.trim("store_type")), F.lit(""))
    cleaned_columns = {
        "store_type": F.coalesce(store_type, F.lit(UNKNOWN_STORE_TYPE)),
        "store_size": F.when(F.col("store_size") >= 1, F.col("store_size")),
        "zero_filled": count_true(F.isnull(name) for name in amount_columns),
        **{
            name: F.coalesce(name, F.lit(0).cast(schemas.COLUMN_TYPES[name]))
            for name in amount_columns
        },
    }
    return joined_df.withColumns(cleaned_columns).selectExpr(*schemas.CLEAN_FACT.names)
