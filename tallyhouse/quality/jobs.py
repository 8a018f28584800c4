"""Data quality jobs that run against a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.placement import Partitioning
from tallyhouse.plans import dimensions
from tallyhouse.plans.versions import build_versions_from_loads
from tallyhouse.quality import deliveries, landed_files, raw_loads
from tallyhouse.quality.drift import detect_attribute_drift
from tallyhouse.schemas import QUARANTINE, SERIES_KEY
from tallyhouse.session import create_work_folder
from tallyhouse.sources.loads import (
    LoadBatch,
    read_economics,
    read_input,
    read_landing_lines,
    read_sales,
    get_run_times,
)
from tallyhouse.sources.tables import Table


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files with size, checksum and line counts.

    Returns one row per file, regardless of file name, for reconciliation against the sender's records.
    """
    return landed_files.list_files(read_landing_lines(spark, data_dir))


def landing_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploads a load would reject, and for which file type, without modifying any table.

    Returns one row per upload and file type, with zero counts for file types missing from the upload.
    """
    return landed_files.validate_uploads(read_landing_lines(spark, data_dir))


def landing_bad_line_quarantine(
    spark: SparkSession, data_dir: str, table_folder: str | None = None
) -> DataFrame:
    """Write every line that would fail a load to a quarantine table, with the invalid field and the reason.

    Returns one row per invalid field (``not_a_number`` or ``overflow``), so the sender can fix them all at once.
    """
    table = Table(
        spark, table_folder or create_work_folder(spark, "quarantine"), QUARANTINE
    )
    return table.overwrite(
        landed_files.find_invalid_fields(read_landing_lines(spark, data_dir)).hint(
            "rebalance"
        )
    ).read()


def landing_silent_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each CSV column that a load silently rounds or coerces to null or false.

    Returns one row per upload, file type and column. These values never cause a rejection, so nothing else reports them.
    """
    return landed_files.count_silent_losses(read_landing_lines(spark, data_dir))


def refused_upload_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's sales that are missing or outdated because their upload was rejected.

    Returns one row per rejected upload and store. Sales superseded by a later upload are excluded.
    """
    return landed_files.compute_rejected_backlog(read_landing_lines(spark, data_dir))


def upload_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the valid lines of each upload would change current sales, without loading them.

    Returns one row per upload with sales, compared with the load history and earlier accepted uploads.
    ``upload_accepted`` is false if the upload has an invalid line or is not newer than the latest load.
    """
    lines = read_landing_lines(spark, data_dir)
    sales = read_sales(spark, data_dir)
    is_after_last_load = F.col("uploaded_at") > timestamp_literal(
        max(get_run_times(sales), default=datetime.min)
    )
    is_accepted = (F.col("upload_accepted") & is_after_last_load).alias(
        "upload_accepted"
    )
    uploads = (
        landed_files.validate_uploads(lines)
        .select("uploaded_at", is_accepted)
        .distinct()
    )
    return deliveries.compute_upload_impact(
        landed_files.get_valid_sales(lines), uploads, sales
    )


def store_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores that are missing from a load's store list, sales or economics, or whose data is stale.

    Returns one row per load, store and problem, for follow-up with senders. Sales are not expected from closed stores.
    """
    return deliveries.find_delivery_gaps(
        LoadBatch.read(spark, data_dir), read_input(spark, data_dir, "store_periods")
    )


def off_calendar_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales not dated on a Friday, which distort the trend and may double-count a week.

    Returns one row per off-calendar key, along with the amount for the nearest Friday.
    """
    return deliveries.find_off_calendar_sales(read_sales(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys, unmatched rows and implausible values in each load.

    Returns one row per load and rule, including rules that ``passed``.
    """
    return raw_loads.build_quality_report(LoadBatch.read(spark, data_dir))


def snapshot_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated in the joined fact table, and the source of the duplicates.

    Returns one row per load and key. ``values_differ`` distinguishes conflicting values from harmless duplicates.
    """
    return raw_loads.find_key_conflicts(LoadBatch.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and sales from raw table to joined fact to versioned fact for each load.

    Returns one row per load. Differences between its columns reflect rows added by joins and removed by merges.
    """
    return raw_loads.reconcile_layers(LoadBatch.read(spark, data_dir))


def fact_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores whose active facts have a store type or holiday flag that no longer matches the dimensions.

    Returns one row per store, with the sales a report would misattribute by grouping on the fact's own columns.
    """
    loads = LoadBatch.read(spark, data_dir)
    store_dim = dimensions.build_store_rows(loads.sales, loads.stores)
    partitioning = Partitioning.of(SERIES_KEY, loads.sales)
    return detect_attribute_drift(
        build_versions_from_loads(loads),
        dimensions.build_date_rows(loads.sales),
        store_dim,
        partitioning,
    )


def holiday_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with conflicting holiday flags; a single flagged sales row marks the whole date as a holiday.

    Returns one row per load and date, with the true and false flag counts for sales and economics.
    """
    return raw_loads.find_holiday_conflicts(
        read_sales(spark, data_dir), read_economics(spark, data_dir)
    )
