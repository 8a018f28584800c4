"""Warehouse jobs that run against a data folder.

Each job replays the folder's uploads or loads into tables in a new work folder and returns the stored result.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import date_key, date_from_key, timestamp_literal
from tallyhouse.functions.money import total
from tallyhouse.functions.rows import all_not_null
from tallyhouse.operators.placement import repartition_by_keys
from tallyhouse.plans import changes, dimensions, silver, versions
from tallyhouse.plans.bronze import BadLines, reload_raw_tables
from tallyhouse.plans.dimensions import Dimension
from tallyhouse.plans.fact import VersionedFact
from tallyhouse.plans.mart import MonthlyMart
from tallyhouse.plans.refresh import (
    STOPPED,
    Step,
    apply_in_turn,
    import_history,
    refresh,
)
from tallyhouse.plans.versions import FactBatch
from tallyhouse.plans.warehouse import APPLIED, Warehouse
from tallyhouse.schemas import FACT_KEY, SALES_KEY, SERIES_KEY, STORE_WEEK_KEY
from tallyhouse.session import run_concurrently, ensure_parallelism, create_work_folder
from tallyhouse.sources.archive import Upload, restore_uploads
from tallyhouse.sources.compaction import TARGET_FILE_BYTES, count_data_files
from tallyhouse.sources.landing import (
    ECONOMICS_FILE,
    LAYOUTS,
    SALES_FILE,
    STORES_FILE,
    FileLayout,
)
from tallyhouse.sources.loads import (
    LoadBatch,
    read_landing_lines,
    read_sales,
    read_stores,
    split_by_load,
)
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)

REPORT_TIMES = (datetime(2023, 10, 15), datetime(2023, 11, 6, 6))
RESTORE_POINT = datetime(2023, 11, 6, 6)
ARCHIVE_CUTOFF = datetime(2023, 12, 1)

# Pre-aggregate each series before joining the store dimension, which may be too large to broadcast.
READER_REPORT_SQL = f"""
WITH series AS (
    SELECT /*+ broadcast(date_dim) */ store_id, dept_id, isholiday,
           count(*) AS versions,
           count_if(is_active) AS active,
           sum(if(is_active, store_weekly_sales, NULL)) AS sales
    FROM (SELECT *, vrsn_end_date = {versions.END_OF_TIME_SQL} AS is_active FROM fact_view)
    JOIN date_dim USING (date_id)
    GROUP BY store_id, dept_id, isholiday
)
SELECT CAST(:loaded_at AS timestamp_ntz) AS loaded_at, store_type, isholiday,
       sum(versions) AS versions,
       sum(active) AS active_versions,
       CAST(coalesce(sum(sales), 0) AS decimal(28, 2)) AS total_sales,
       count(DISTINCT if(active > 0, store_id, NULL)) AS store_count,
       try_divide(sum(double(store_size) * active), sum(if(store_size IS NULL, 0, active))) AS avg_store_size
FROM series
JOIN store_dim USING (store_id, dept_id)
GROUP BY store_type, isholiday
"""


def warehouse_refresh(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Process each upload's landed CSV files through every layer and return the published fact view.

    Uploads run oldest first, using the upload time as the load time. The view has one row per fact version.
    """
    folder = warehouse_folder or create_work_folder(spark, "warehouse")
    for upload in _restore_landed_uploads(spark, data_dir):
        refresh(spark, upload.folder, folder, upload.uploaded_at)
    warehouse = Warehouse(spark, folder)
    warehouse.publish()
    return warehouse.published()


def warehouse_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by interrupting and resuming the second accepted run, and return the state after each upload.

    The last accepted upload is resubmitted at the end, which must be a no-op.
    """
    folder = create_work_folder(spark, "warehouse")
    accepted: list[Upload] = []
    for upload in _restore_landed_uploads(spark, data_dir):
        run_refresh = partial(refresh, spark, upload.folder, folder, upload.uploaded_at)
        outcome = (
            run_refresh(stop_after=Step.DIMENSIONS)
            if len(accepted) == 1
            else run_refresh()
        )
        if outcome.status == STOPPED:
            outcome = run_refresh()
        if outcome.status == APPLIED:
            accepted.append(upload)
    if accepted:
        refresh(spark, accepted[-1].folder, folder, accepted[-1].uploaded_at)
    return Warehouse(spark, folder).state_after_runs()


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the uploads to a warehouse containing all earlier loads and return the versions they opened or closed.

    This is the routine run. An upload is rejected if it has a malformed line or is not newer than the history.
    """
    folder = create_work_folder(spark, "warehouse")
    warehouse = Warehouse(spark, folder)
    uploads, _ = run_concurrently(
        spark,
        [
            partial(_restore_landed_uploads, spark, data_dir),
            partial(import_history, warehouse, LoadBatch.read(spark, data_dir)),
        ],
    )
    baseline_version = warehouse.fact.table.current()
    history_end = timestamp_literal(
        max(warehouse.fact.load_times(), default=datetime.min)
    )
    for upload in uploads:
        refresh(spark, upload.folder, folder, upload.uploaded_at)
    is_changed_by_upload = (F.col("valid_from") > history_end) | (
        F.col("valid_to") > history_end
    )
    changes_df = warehouse.fact.read_changes(
        baseline_version, warehouse.fact.table.current()
    )
    return versions.select_measure_history(changes_df.where(is_changed_by_upload))


def bronze_stores_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw store table from each upload. A malformed file leaves the table unchanged.

    Returns one row per data line of the last upload with valid store files, including duplicates.
    """
    return _reload_each_upload(spark, data_dir, STORES_FILE)


def bronze_sales_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw sales table from each upload. A malformed file leaves the table unchanged.

    Returns one row per data line of the last upload with valid sales files, including duplicates.
    """
    return _reload_each_upload(spark, data_dir, SALES_FILE)


def bronze_economics_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw economics table from each upload. A malformed file leaves the table unchanged.

    Returns one row per data line of the last upload with valid economics files, including duplicates.
    """
    return _reload_each_upload(spark, data_dir, ECONOMICS_FILE)


def silver_load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the three raw tables and rebuild the joined fact table for each upload, then return its final state.

    Inputs are not deduplicated, so duplicate keys in any file multiply rows. Uploads with malformed lines are skipped.
    """
    warehouse = Warehouse(spark, create_work_folder(spark, "warehouse"))
    for upload in _restore_landed_uploads(spark, data_dir):
        if _try_reload(spark, upload, warehouse.raw):
            warehouse.joined.overwrite(
                silver.build_joined_fact(warehouse.raw_load(upload.uploaded_at))
            )
    return warehouse.joined.read()


def silver_fact_build(
    spark: SparkSession,
    data_dir: str,
    source_system: str = silver.DEFAULT_SOURCE_SYSTEM,
) -> DataFrame:
    """Rebuild the joined fact table once per load and return the union of all runs.

    The raw tables must have their declared types. Inputs are not deduplicated, so duplicate keys multiply rows.
    """
    raw_loads = LoadBatch.read(spark, data_dir, verify=True)
    loads = replace(raw_loads, sales=ensure_parallelism(raw_loads.sales))
    table = Table(spark, create_work_folder(spark, "joined_fact"), schemas.JOINED_FACT)

    # The runs are independent, so stage them all in one pass and then commit them in order.
    staged_runs = table.stage(
        silver.build_joined_fact(loads, source_system),
        F.col("process_id"),
        clustered=True,
    )
    table_versions = [table.current()]
    for run_id in sorted(staged_runs):
        table_versions.append(table_versions[-1].replace({run_id: staged_runs[run_id]}))
    return reduce(DataFrame.union, (version.read() for version in table_versions))


def sales_dedup_latest(
    spark: SparkSession, data_dir: str, reject_folder: str | None = None
) -> DataFrame:
    """Deduplicate sales to one whole row per key and write rows with a null key field to a reject table.

    Rows are ranked by latest load, then highest amount. ``rows_removed`` counts the duplicates dropped for each key.
    """
    deduplicated_df, rejected_df = silver.deduplicate_sales(read_sales(spark, data_dir))
    reject_table = Table(
        spark,
        reject_folder or create_work_folder(spark, "rejected_sales"),
        schemas.SALES_LOADS,
    )
    reject_table.overwrite(rejected_df.hint("rebalance"))
    return deduplicated_df


def silver_clean_standardize(
    spark: SparkSession, data_dir: str, table_folder: str | None = None
) -> DataFrame:
    """Write the clean fact table: one row per key, nulls handled and store types standardised.

    Intended for tools that cannot handle nulls or history. Each key comes from the latest load that contains it.
    """
    table = Table(
        spark,
        table_folder or create_work_folder(spark, "clean_fact"),
        schemas.CLEAN_FACT,
    )
    return table.overwrite(
        silver.build_clean_fact(LoadBatch.read(spark, data_dir))
    ).read()


def date_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load into the stored date dimension.

    Returns one row per date, with the holiday flag from its latest load and its first and last load times.
    """
    dimension = Dimension.of_dates(spark, create_work_folder(spark, "date_dim"))
    dates_df = dimensions.build_date_rows(read_sales(spark, data_dir), per_load=True)
    for batch_df in split_by_load(dates_df, "update_date").values():
        dimension.upsert(batch_df)
    return dimension.read()


def store_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load into the stored store and department dimension.

    Returns one row per pair that ever had a sales row, with the store's type and size as of the pair's latest load.
    """
    dimension = Dimension.of_stores(spark, create_work_folder(spark, "store_dim"))
    stores_df = dimensions.build_store_rows(
        read_sales(spark, data_dir), read_stores(spark, data_dir), per_load=True
    )
    for batch_df in split_by_load(stores_df, "update_date").values():
        dimension.upsert(batch_df)
    return dimension.read()


def fact_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load into the versioned (SCD Type 2) fact table and return every version.

    A version is valid from ``valid_from`` until a load changes a checked measure; ``valid_to`` is null until then.
    """
    fact = _create_versioned_fact(spark)
    for load in LoadBatch.read(spark, data_dir).split().values():
        fact.merge(FactBatch.of_loads(load))
    return fact.read()


def fact_view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact view, merge the loads into the underlying table, and read them through the view.

    The view gives open versions the ``END_OF_TIME`` sentinel end date, so reporting tools need no null check.
    """
    warehouse = Warehouse(spark, create_work_folder(spark, "warehouse"))
    warehouse.publish()
    warehouse.fact.merge(FactBatch.of_loads(LoadBatch.read(spark, data_dir)))
    return warehouse.published()


def gold_catalog_publish(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the fact view and both dimensions to the catalog, and query them from another session after each load.

    Returns one row per load, store type and holiday flag. The reader shares no temporary state and uses plain SQL.
    """
    warehouse = Warehouse(spark, create_work_folder(spark, "warehouse"), database)
    warehouse.publish()
    reader_session = spark.newSession()
    reports_folder = create_work_folder(spark, "reports")
    reader_session.catalog.setCurrentDatabase(warehouse.database)

    def build_report(load_time: datetime) -> DataFrame:
        return reader_session.sql(
            READER_REPORT_SQL, args={"loaded_at": load_time.isoformat()}
        )

    schema = build_report(datetime.min).schema
    for load_time in apply_in_turn(warehouse, LoadBatch.read(spark, data_dir)):
        build_report(load_time).write.mode("append").parquet(reports_folder)
    return spark.read.schema(schema).parquet(reports_folder)


def warehouse_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Apply the loads sequentially, then compact the tables to reclaim storage without changing any rows.

    Returns one summary row per table, read from the compacted files, with its data file counts before and after.
    """
    warehouse = Warehouse(spark, create_work_folder(spark, "warehouse"))
    for load_time in apply_in_turn(warehouse, LoadBatch.read(spark, data_dir)):
        log.info("applied the load of %s", load_time)
    tables = {
        "fact": warehouse.fact,
        "date_dim": warehouse.date_dim,
        "store_dim": warehouse.store_dim,
    }
    files_before = {
        name: count_data_files(dataset.table) for name, dataset in tables.items()
    }
    warehouse.compact(target_bytes)

    fact_metrics = [
        F.count_if(F.isnull("valid_to")),
        total("store_weekly_sales"),
        F.max("valid_from"),
    ]
    dimension_metrics = [F.lit(None), F.lit(None), F.max("update_date")]
    summaries = [
        dataset.read().select(
            F.lit(name),
            F.count("*"),
            *(fact_metrics if dataset is warehouse.fact else dimension_metrics),
            *(
                F.lit(file_count).cast("bigint")
                for file_count in (files_before[name], count_data_files(dataset.table))
            ),
        )
        for name, dataset in tables.items()
    ]
    columns = [
        "table_name",
        "row_count",
        "open_rows",
        "total_sales",
        "last_written_at",
        "files_before",
        "files_after",
    ]
    return reduce(DataFrame.union, summaries).toDF(*columns)


def fact_as_of(
    spark: SparkSession,
    data_dir: str,
    times: Sequence[datetime] = REPORT_TIMES,
    warehouse_folder: str | None = None,
) -> DataFrame:
    """Return point-in-time snapshots of the sales fact, to reproduce an earlier report.

    There is one row per timestamp and key known by then. At the exact time of a change, the new version applies.
    Versions are read from ``warehouse_folder`` (including the archive) if given, or else derived from the raw loads.
    """
    if warehouse_folder:
        view_df = Warehouse(spark, warehouse_folder).fact.view_since(min(times))
    else:
        view_df = versions.build_fact_view_from_loads(LoadBatch.read(spark, data_dir))
    return versions.as_of(view_df, times).drop(*schemas.AUDIT_TIMES)


def snapshot_late_load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history without the second-to-last load, backfill that load, and return the versions of its keys.

    The result matches applying the loads in order: later versions may start earlier, or appear for the first time.
    """
    loads = LoadBatch.read(spark, data_dir)
    fact = _create_versioned_fact(spark)
    load_times = loads.times()
    if len(load_times) < 2:
        return versions.select_measure_history(fact.read())
    late_load_time = load_times.pop(-2)
    fact.merge(FactBatch.of_loads(loads.at(*load_times)))
    fact.backfill(loads, late_load_time)
    late_keys_df = loads.at(late_load_time).sales.select(
        *SERIES_KEY, date_key("dt").alias("date_id")
    )
    return versions.select_measure_history(fact.read_keys(late_keys_df))


def snapshot_rollback(
    spark: SparkSession, data_dir: str, restore_point: datetime = RESTORE_POINT
) -> DataFrame:
    """Roll the versioned fact table back to ``restore_point`` and return the versions removed or reopened.

    This reverts bad loads without needing the raw data. A load made exactly at the restore point is retained.
    """
    reverted_df = _build_keyed_history(spark, data_dir).roll_back(restore_point)
    return reverted_df.selectExpr(
        *FACT_KEY,
        "valid_from",
        "valid_to AS old_valid_to",
        "store_weekly_sales",
        "action",
    )


def snapshot_history_archive(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive the versions closed at or before ``cutoff`` and summarise both storage tiers by sales year.

    The live table stays small, and every version is in exactly one tier.
    """
    fact = _build_keyed_history(spark, data_dir)
    fact.archive(cutoff)
    return (
        repartition_by_keys(fact.read_tiers(), STORE_WEEK_KEY)
        .groupBy("tier", F.year(date_from_key("date_id")).alias("sales_year"))
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.isnull("valid_to")).alias("open_versions"),
            F.count_distinct(*FACT_KEY).alias("key_count"),
            total("store_weekly_sales").alias("total_sales"),
        )
    )


def load_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged and absent fact keys for each load.

    Each key is compared with the most recent earlier load that contained it. A resubmitted load changes no keys.
    """
    return changes.count_changes_per_load(LoadBatch.read(spark, data_dir))


def fact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's audit trail, with the time and the old and new values of each measure change.

    There is one row per key, load and changed measure. A key's first load does not count as a change.
    """
    return changes.build_change_log(
        versions.build_observations(LoadBatch.read(spark, data_dir)), time="loaded_at"
    )


def version_churn_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each load's version churn to the sources that changed.

    Returns one row per load and combination of sources, with the versions replaced and the stores affected.
    """
    return changes.count_churn_by_cause(
        versions.build_observations(LoadBatch.read(spark, data_dir)), time="loaded_at"
    )


def store_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of store type and size, which the SCD Type 1 dimension overwrites.

    There is one row per store version. A version is closed when a later store list changes or omits the store.
    """
    return changes.build_store_versions(read_stores(spark, data_dir))


def monthly_mart_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each load to the mart of monthly store totals.

    Returns one row per store and month. ``update_date`` is the time of the last load that changed its totals.
    """
    mart = MonthlyMart(spark, create_work_folder(spark, "monthly_mart"))
    mart.catch_up(versions.build_amount_versions(read_sales(spark, data_dir)))
    return mart.read()


def _restore_landed_uploads(
    spark: SparkSession, data_dir: str, layouts: Sequence[FileLayout] = LAYOUTS
) -> list[Upload]:
    return restore_uploads(
        read_landing_lines(spark, data_dir),
        create_work_folder(spark, "landing"),
        layouts,
    )


def _try_reload(
    spark: SparkSession, upload: Upload, tables: dict[FileLayout, Table]
) -> bool:
    try:
        reload_raw_tables(spark, upload.folder, tables, upload.uploaded_at)
    except BadLines as error:
        log.warning("refused the upload of %s: %s", upload.uploaded_at, error)
        return False
    return True


def _reload_each_upload(
    spark: SparkSession, data_dir: str, layout: FileLayout
) -> DataFrame:
    table = Table(
        spark, create_work_folder(spark, f"raw_{layout.subject}"), layout.schema
    )
    for upload in _restore_landed_uploads(spark, data_dir, [layout]):
        if upload.line_count:
            _try_reload(spark, upload, {layout: table})
    return table.read()


def _create_versioned_fact(spark: SparkSession) -> VersionedFact:
    return VersionedFact(spark, create_work_folder(spark, "fact"))


def _build_keyed_history(spark: SparkSession, data_dir: str) -> VersionedFact:
    loads = LoadBatch.read(spark, data_dir)
    fact = _create_versioned_fact(spark)
    fact.merge(
        FactBatch.of_loads(
            replace(loads, sales=loads.sales.where(all_not_null(SALES_KEY)))
        )
    )
    return fact
