"""Change detection between loads for the fact table and the store list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rows import (
    all_not_null,
    any_of,
    explode_non_null_structs,
    make_struct,
)
from tallyhouse.operators.dedup import deduplicate_per_load
from tallyhouse.operators.history import build_scd2_versions, differs_from_previous
from tallyhouse.operators.totals import load_times_array, sum_counters
from tallyhouse.plans.lots import BUCKET_COLUMN, with_bucket_key
from tallyhouse.plans.versions import build_observations
from tallyhouse.schemas import (
    CHECKED_MEASURES,
    ECONOMIC_MEASURES,
    FACT_KEY,
    SALES_KEY,
    STORE_KEY,
    VALIDITY_COLUMNS,
)
from tallyhouse.sources.loads import LoadBatch

# Wide enough to hold every checked measure without losing precision.
LOGGED_VALUE_TYPE = "decimal(28,6)"

MEASURES_BY_SOURCE = {
    "sales": ["store_weekly_sales"],
    "economics": ECONOMIC_MEASURES,
    "stores": ["store_size"],
}


def count_changes_per_load(loads: LoadBatch) -> DataFrame:
    """Count the new, changed, unchanged and absent keys in each load, and the rows with a null key column."""
    key_window = Window.partitionBy(*with_bucket_key(FACT_KEY)).orderBy("loaded_at")
    is_new = F.lag("loaded_at").over(key_window).isNull()
    differs = differs_from_previous(CHECKED_MEASURES, key_window)
    change_flags = build_observations(loads).select(
        "loaded_at", is_new.alias("is_new"), differs.alias("differs")
    )
    key_counters = change_flags.selectExpr(
        "loaded_at",
        "int(is_new) AS new_keys",
        "int(differs AND NOT is_new) AS changed_keys",
        "int(NOT differs) AS unchanged_keys",
    )
    null_key_counters = loads.sales.where(~all_not_null(SALES_KEY)).selectExpr(
        "loaded_at", "1 AS null_key_rows"
    )
    # This unpartitioned window runs over the summed counters, which have only one row per load.
    preceding_window = Window.orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    existing_key_count = F.coalesce(F.sum("new_keys").over(preceding_window), F.lit(0))
    return sum_counters([key_counters, null_key_counters], ["loaded_at"]).select(
        *key_counters.columns,
        (existing_key_count - F.col("changed_keys") - F.col("unchanged_keys")).alias(
            "absent_keys"
        ),
        "null_key_rows",
    )


def build_change_log(history: DataFrame, time: str = "valid_from") -> DataFrame:
    """Return one row per checked measure that differs from the key's previous state, with its old and new values.

    ``history`` has one row per key and ``time``, either stored versions or observations from raw loads.
    """
    changes = []
    for name in CHECKED_MEASURES:
        old, new = F.col(f"old.{name}"), F.col(name)
        change = make_struct(
            column_name=name,
            old_value=old.cast(LOGGED_VALUE_TYPE),
            new_value=new.cast(LOGGED_VALUE_TYPE),
        )
        changes.append(F.when(_has_changed(name), change))
    return _get_changed_states(history, time).select(
        *FACT_KEY, "changed_at", explode_non_null_structs(changes)
    )


def count_churn_by_cause(history: DataFrame, time: str = "valid_from") -> DataFrame:
    """Count replaced versions and affected stores per load and ``cause``; see :func:`build_change_log`.

    The cause lists the sources whose measures changed, such as ``sales+economics``. It helps explain table growth:
    for example, correcting one store's size replaces every version for that store.
    """
    causes = [
        F.when(any_of(map(_has_changed, measures)), source)
        for source, measures in MEASURES_BY_SOURCE.items()
    ]
    return (
        _get_changed_states(history, time)
        .groupBy("changed_at", F.concat_ws("+", *causes).alias("cause"), "store_id")
        .count()
        .groupBy("changed_at", "cause")
        .agg(
            F.sum("count").alias("replaced_versions"), F.count("*").alias("store_count")
        )
    )


def _get_changed_states(history: DataFrame, time: str) -> DataFrame:
    """Return the rows that differ from their key's previous state, with the previous measures in the ``old`` struct."""
    measures = F.struct(*CHECKED_MEASURES)
    partition_cols = (
        with_bucket_key(FACT_KEY) if BUCKET_COLUMN in history.columns else FACT_KEY
    )
    previous = F.lag(measures).over(Window.partitionBy(*partition_cols).orderBy(time))
    states = history.where(all_not_null(FACT_KEY)).withColumns(
        {"old": previous, "changed_at": F.col(time)}
    )
    return states.where(F.col("old") != measures)


def _has_changed(measure: str) -> Column:
    return F.expr(f"old.{measure} IS DISTINCT FROM {measure}")


def build_store_versions(stores: DataFrame) -> DataFrame:
    """Build SCD type 2 versions of each store's type and size, with an ``end_reason`` of ``changed`` or ``removed``.

    Every load is a full snapshot, so a store missing from the next snapshot is treated as removed at that load.
    """
    attributes = ["store_type", "store_size"]
    snapshot_times = F.col("all_lists")
    snapshots = (
        deduplicate_per_load(stores, STORE_KEY)
        .withColumn("all_lists", load_times_array(stores))
        .withColumn(
            "next_list",
            F.get(
                snapshot_times,
                F.array_position(snapshot_times, F.col("loaded_at")).cast("int"),
            ),
        )
        .withColumn(
            "next_listing",
            F.lead("loaded_at").over(
                Window.partitionBy(*STORE_KEY).orderBy("loaded_at")
            ),
        )
    )
    listed_event = make_struct(valid_from=F.col("loaded_at"), listed=True)
    is_removed_next = ~F.col("next_list").eqNullSafe(F.col("next_listing"))
    removed_event = F.when(
        is_removed_next, make_struct(valid_from=F.col("next_list"), listed=False)
    )
    events = snapshots.select(
        *STORE_KEY, *attributes, explode_non_null_structs([listed_event, removed_event])
    )

    is_listed_next = F.lead("listed").over(
        Window.partitionBy(*STORE_KEY).orderBy("valid_from")
    )
    return (
        build_scd2_versions(events, STORE_KEY, ["listed", *attributes])
        .withColumn(
            "end_reason",
            F.when(is_listed_next, "changed").when(~is_listed_next, "removed"),
        )
        .where("listed")
        .select(*STORE_KEY, *VALIDITY_COLUMNS, *attributes, "end_reason")
    )
