"""Compact summaries of the sales table: mergeable sketches, heavy hitters and a weighted sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyhouse.functions.dates import sales_month
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.rows import all_not_null, explode_structs, make_struct
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import AMOUNT_TYPE, SALES_KEY, SERIES_KEY, schema_of
from tallyhouse.session import materialized

# With 2^15 registers the standard error of a distinct count is below 0.6 percent.
DISTINCT_SKETCH_BITS = 15
# At this size the rank error of a quantile is below 0.07 percent with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 4096
PERCENTILES = (1, 25, 50, 75, 90, 99)
HEAVY_HITTER_PERCENT = 2
SAMPLE_ONE_IN = 20

DISTINCT_COUNT_ENTITIES = ("store", "dept", "series")
MONTHLY_SKETCH_SCHEMA = StructType(
    [
        *schema_of("sales_month"),
        *(
            StructField(f"{name}_sketch", BinaryType())
            for name in DISTINCT_COUNT_ENTITIES
        ),
    ]
)


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of stores, departments and series. Duplicate rows have no effect."""
    ids = [F.col("store_id"), F.col("dept_id"), F.xxhash64(*SERIES_KEY)]
    sketches = [
        F.hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(f"{name}_sketch")
        for name, key in zip(DISTINCT_COUNT_ENTITIES, ids)
    ]
    return sales.where(all_not_null(SALES_KEY)).groupBy(sales_month()).agg(*sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall, merging each month's sketches across loads."""
    month = F.col("sales_month").cast("string")
    periods = F.array(
        F.substring_index(month, "-", 2), F.substring_index(month, "-", 1), F.lit("all")
    )
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(f"{name}_count")
        for name in DISTINCT_COUNT_ENTITIES
    ]
    return (
        sketches.withColumn("period", F.explode(periods)).groupBy("period").agg(*counts)
    )


def estimate_monthly_percentiles(amounts: DataFrame) -> DataFrame:
    """Estimate sales percentiles per month. The KLL sketch stores integer cents, so results are observed amounts."""
    cents = (F.col("weekly_sales") * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE)
    ranks = F.array(*(F.lit(pct / 100) for pct in PERCENTILES))
    monthly_quantiles = amounts.groupBy(sales_month()).agg(
        F.count("*").alias("rows"),
        F.kll_sketch_get_quantile_bigint(sketch, ranks).alias("cents"),
    )
    percentiles = explode_structs(
        make_struct(
            pct=pct,
            row_count=F.col("rows"),
            sales_value=F.col("cents")[i].cast("decimal(20,0)") / 100,
        )
        for i, pct in enumerate(PERCENTILES)
    )
    return monthly_quantiles.select("sales_month", percentiles).withColumn(
        "sales_value", F.col("sales_value").cast(AMOUNT_TYPE)
    )


def find_heavy_hitters(
    sales: DataFrame, min_percent: int = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Find stores and departments that account for at least ``min_percent`` percent of a load's rows.

    Map-side partial aggregation gives exact counts at no more cost than a sketch.
    """
    group_keys = ["loaded_at", "key_name"]
    keys = sales.select(
        "loaded_at",
        explode_structs(
            make_struct(key_name=name, key_value=F.col(name)) for name in SERIES_KEY
        ),
    )
    counts = (
        keys.dropna()
        .groupBy(*group_keys, "key_value")
        .agg(F.count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy(*group_keys).agg(
        F.sum("estimated_rows").alias("total_rows")
    )
    with_totals = lookup(counts, totals, group_keys, how="inner", salt_by=["key_value"])
    return with_totals.where(
        F.col("estimated_rows") * 100 >= F.col("total_rows") * min_percent
    )


def stratified_sample(
    amounts: DataFrame, one_in: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each store's ``n`` keys, weighted to scale back to the store's key count.

    The keys with the lowest hashes in each store are selected. A full sort would put a large store in a single
    task, so hashes are instead counted in buckets that narrow geometrically towards the expected cutoff.
    Buckets entirely below the cutoff are selected in full. Only the bucket containing the cutoff is sorted, and it
    holds about ``sqrt(n)`` keys.
    """
    key_hash = F.xxhash64(F.lit(seed), *SALES_KEY)
    cutoff_offset = F.col("lot") / 2.0**64 + 0.5 - 1 / one_in
    bucket = F.signum(cutoff_offset) * F.floor(
        F.log2(1 + F.abs(cutoff_offset) * 2.0**40)
    )
    population = materialized(amounts.select(*SALES_KEY, "weekly_sales"))
    bucketed = population.withColumn("lot", key_hash).withColumn(
        "band", bucket.cast("int")
    )

    store_window = Window.partitionBy("store_id")
    stratum_size = F.sum("count").over(store_window)
    bucket_size = F.col("count")
    sample_size = F.ceil(stratum_size / one_in)
    remaining_quota = sample_size - (
        F.sum("count").over(store_window.orderBy("band")) - bucket_size
    )
    quotas = (
        bucketed.groupBy("store_id", "band")
        .count()
        .withColumns(
            {"quota": remaining_quota, "weight": safe_divide(stratum_size, sample_size)}
        )
        .where(F.col("quota") > 0)
    )
    # In a fully selected bucket, each key gets its own window partition, so its row number is 1.
    is_fully_selected = F.col("quota") >= bucket_size
    rank_window = Window.partitionBy(
        "store_id", "band", F.when(is_fully_selected, F.col("lot"))
    ).orderBy("lot", "dept_id", "dt")
    return (
        lookup(bucketed, quotas, ["store_id", "band"], how="inner")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= F.col("quota"))
        .select(*SALES_KEY, "weekly_sales", "weight")
    )
