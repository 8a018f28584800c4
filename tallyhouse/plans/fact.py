"""Storage and maintenance of the SCD Type 2 sales fact table.

Corrections can arrive for any past week, so changes are appended instead of rewriting open versions. The table is
merged on read from these partitions:

* ``open-<quarter>``: versions that were open when written, partitioned by the quarter of their sales week.
* ``tombstones-<quarter>``: keys of open versions to exclude because they have since ended or a repair retracted them.
* ``ended-<time>``: versions ended by the load at that time.
* ``unkeyed``: versions with a null key column, which are never shuffled by key.

A merge therefore writes one row for each version it opens and two for each version it ends. Periodic compaction
applies the tombstones, so readers can skip the anti-join.

Every operation ends in a single commit, so readers never see a partial update.

Audit columns are identical for all versions opened by the same load. They are stored once per load, in the commit
that merges it, which keeps more than a third of each row out of every shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    QUARTER_OF_DATE_ID,
    as_utc,
    format_time_label,
    timestamp_literal,
    quarter_label_from_key,
    time_label,
)
from tallyhouse.functions.rows import all_not_null, explode_structs
from tallyhouse.operators.history import build_scd2_versions
from tallyhouse.operators.joins import (
    BloomFilter,
    fits_broadcast,
    lookup,
    possibly_among,
)
from tallyhouse.operators.placement import (
    ROWS_PER_TASK,
    Partitioning,
    get_shuffle_parallelism,
    estimate_task_count,
)
from tallyhouse.plans.lots import BUCKET_COLUMN, with_bucket_key
from tallyhouse.plans.silver import DEFAULT_SOURCE_SYSTEM
from tallyhouse.plans.versions import (
    END_OF_TIME_SQL,
    FactBatch,
    LoadRowCounts,
    as_open_versions,
    build_observations,
    view_columns,
)
from tallyhouse.schemas import (
    AUDIT_COLUMNS,
    AUDIT_TIMES,
    CHECKED_MEASURES,
    FACT_KEY,
    FACT_KEY_BY_WEEK,
    FACT_VALUES,
    SALES_KEY,
    STORED_FACT,
    VALIDITY_COLUMNS,
    VERSIONED_FACT,
)
from tallyhouse.sources.compaction import TARGET_FILE_BYTES, compact_table
from tallyhouse.sources.loads import LoadBatch
from tallyhouse.sources.tables import (
    CommitCallback,
    Table,
    TableVersion,
    repartition_for_write,
)
from tallyhouse.sources.views import PublishedTable, Selection, Tombstones, read_view

OPEN_PREFIX = "open-"
TOMBSTONE_PREFIX = "tombstones-"
ENDED_PREFIX = "ended-"
UNKEYED_PARTITION = "unkeyed"

# A commit writes at most one open version per key, so the key and commit number uniquely identify that version.
TOMBSTONE_JOIN_CONDITION = " AND ".join(
    [
        *(f"stored.{name} = tombstone.{name}" for name in FACT_KEY),
        "stored.written_in <=> tombstone.written_in",
    ]
)
TOMBSTONE_FILTER = BloomFilter(
    [*FACT_KEY, "written_in"], QUARTER_OF_DATE_ID, bits_per_key=2
)
KEY_FILTER = BloomFilter(FACT_KEY, QUARTER_OF_DATE_ID, bits_per_key=2)

# A block is up to 64 departments of one store and week. Its rows share most values, so they are shuffled together.
BLOCK_HASH = "xxhash64(store_id, date_id, shiftright(dept_id, 6))"
BLOCK_WRITE_HASH = f"xxhash64({BLOCK_HASH}, written_in)"

# Files are sorted in this order so that date filters can skip row groups.
STORAGE_ORDER = ["date_id", "store_id", "dept_id"]
MIN_ROWS_PER_FILE = 25_000

# Audit labels for each merged load, keyed by load time.
AuditRecords = dict[datetime, dict[str, str]]


class HistoryError(ValueError):
    """Raised when a change to the history is rejected. The table is left unchanged."""


class MissingLoadsError(HistoryError):
    """Raised when raw loads that a backfill must replay are missing."""


class StaleLoadError(HistoryError):
    """Raised when a load is not newer than the last merged load."""


class ArchivedHistoryError(HistoryError):
    """Raised when a repair would modify archived versions."""


class VersionedFact(PublishedTable):
    """The SCD Type 2 fact table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/live", STORED_FACT)
        self.archive_table = Table(spark, f"{path}/archive", STORED_FACT)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read all non-archived versions. ``valid_to`` is null for open versions."""
        version = version or self.table.current()
        columns = VERSIONED_FACT.names
        unkeyed_and_ended = Selection(
            self.table,
            version.folders([UNKEYED_PARTITION, *_list_ended_partitions(version)]),
            columns,
        )
        return read_view([unkeyed_and_ended, *_select_open_versions(version, columns)])

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return :meth:`read` filtered to the given fact keys. Most non-matching rows are dropped before any shuffle."""
        version, columns, keys = (
            self.table.current(),
            VERSIONED_FACT.names,
            keys.select(*FACT_KEY),
        )
        ended = Selection(
            self.table, version.folders(_list_ended_partitions(version)), columns
        )
        candidates = read_view(
            [ended, *_select_open_versions(version, columns)], _build_key_filter(keys)
        )
        partitioning = Partitioning.of(["block"], _with_block(keys))
        join_inputs = (
            partitioning.place(_with_block(df)) for df in (candidates, keys.distinct())
        )
        return partitioning.lookup(*join_inputs, ["block", *FACT_KEY], "semi").select(
            *columns
        )

    def read_with_audit_columns(self) -> DataFrame:
        """Return :meth:`read` joined with the audit columns of the load that opened each version."""
        version = self.table.current()
        records = [
            labels | dict.fromkeys(AUDIT_TIMES, load_time)
            for load_time, labels in _read_audit_records(version).items()
        ]
        audit_rows = self.table.spark.createDataFrame(records, AUDIT_COLUMNS)
        return self.read(version).join(
            F.broadcast(audit_rows), F.col("valid_from") == F.col("insert_dts")
        )

    def read_tiers(self) -> DataFrame:
        """Read every version exactly once, even during archiving, with its ``tier`` (``live`` or ``archive``)."""
        live_version = self.table.current()
        archived = self._archived(live_version, VERSIONED_FACT.names).read()
        return (
            self.read(live_version)
            .withColumn("tier", F.lit("live"))
            .union(archived.withColumn("tier", F.lit("archive")))
        )

    def read_changes(
        self, from_version: TableVersion, to_version: TableVersion
    ) -> DataFrame:
        """Return a superset of the keyed versions opened or ended by merges between two table versions.

        Only folders written between the two table versions are read.
        """
        existing_folders = set(from_version.folders())
        columns = VERSIONED_FACT.names
        opened = [
            replace(
                selection, folders=sorted(set(selection.folders) - existing_folders)
            )
            for selection in _select_open_versions(to_version, columns)
        ]
        last_load_time = max(_read_audit_records(from_version), default=datetime.min)
        return read_view(
            opened + self._ended_after(to_version, last_load_time, columns)
        )

    def view(self) -> DataFrame:
        """Return the reporting view of the checked measures, archive included. Open versions get a sentinel end time."""
        return read_view(self.selections(self.table.current()))

    def view_since(
        self,
        since: datetime | None,
        start_date: date = date.min,
        end_date: date = date.max,
    ) -> DataFrame:
        """Return the keyed versions of :meth:`view` that had not ended by ``since``, or only open ones if it is None.

        Partitions that cannot contain such a version from ``start_date`` to ``end_date`` are pruned before file listing.
        """
        version = self.table.current()
        first_quarter = _quarter_of(start_date)
        last_quarter = _quarter_of(end_date)
        quarters = [
            name
            for name in _list_open_quarters(version)
            if first_quarter <= _parse_quarter(name) <= last_quarter
        ]
        ended = (
            self._ended_after(version, as_utc(since), view_columns("valid_to"))
            if since
            else []
        )
        return read_view(
            _select_open_versions(version, view_columns(END_OF_TIME_SQL), quarters)
            + ended
        )

    def selections(self, version: TableVersion) -> list[Selection]:
        without_tombstones, with_tombstones = _select_open_versions(
            version, view_columns(END_OF_TIME_SQL)
        )
        open_and_unkeyed = replace(
            without_tombstones,
            folders=[
                *without_tombstones.folders,
                *version.folders([UNKEYED_PARTITION]),
            ],
        )
        return [
            open_and_unkeyed,
            with_tombstones,
            *self._ended_after(version, datetime.min, view_columns("valid_to")),
        ]

    def load_times(self) -> list[datetime]:
        """Return the timestamps of all merged loads, oldest first."""
        return sorted(_read_audit_records(self.table.current()))

    def merge(self, batch: FactBatch, **marks: Any) -> None:
        """End the versions whose checked measures changed and open versions for changed and new keys.

        Unchanged versions keep all their original values, and keys missing from the batch stay open. ``marks`` is
        metadata committed atomically with the rows.
        """
        commit = self.prepare_merge(batch, **marks)
        commit()

    def prepare_merge(self, batch: FactBatch, **marks: Any) -> CommitCallback:
        """Stage the result of :meth:`merge` and return a callback that commits it."""
        if not batch.load_times:
            return lambda: None
        version = self.table.current()
        merged_loads = _read_audit_records(version)
        if merged_loads and min(batch.load_times) <= max(merged_loads):
            raise StaleLoadError(
                f"the load of {min(batch.load_times)} isn't later than that of {max(merged_loads)}"
            )
        first_load_time = timestamp_literal(min(batch.load_times))
        overlaps_history = bool(batch.quarters & set(_list_open_quarters(version)))
        incoming = as_open_versions(batch.keyed, BUCKET_COLUMN).withColumn(
            "written_in", F.lit(None).cast("bigint")
        )
        candidates = (
            _with_open_versions(incoming, version, batch)
            if overlaps_history
            else incoming
        )
        history = build_scd2_versions(
            candidates, with_bucket_key(FACT_KEY_BY_WEEK), CHECKED_MEASURES
        ).drop(BUCKET_COLUMN)
        changed = history.where(F.coalesce("valid_to", "valid_from") >= first_load_time)
        rows = changed.unionByName(
            as_open_versions(batch.unkeyed), allowMissingColumns=True
        )
        tombstone_flags = F.when(
            F.col("valid_from") < first_load_time, F.lit([False, True])
        ).otherwise(F.lit([False]))
        audit_records = _serialize_audit_records(merged_loads | batch.audit_records())
        max_new_rows = _estimate_max_new_rows(version, batch.sizes)
        rows = rows.withColumn("is_tombstone", F.explode(tombstone_flags))
        return self._prepare(
            version,
            rows,
            None if _should_write_per_bucket(batch) else max_new_rows,
            loads=audit_records,
            **marks,
        )

    def backfill(
        self,
        loads: LoadBatch,
        late_load_time: datetime,
        source_system: str = DEFAULT_SOURCE_SYSTEM,
    ) -> None:
        """Merge the late-arriving load at ``late_load_time`` into the history as if it had arrived in order.

        ``loads`` must also contain all later merged loads. One of them may have repeated a value that the late load
        changes; that repeat was never stored, but must now open a version. Only the late load's keys are repaired.
        Backfilling an already merged load is a no-op.
        """
        version = self.table.current()
        merged_loads = _read_audit_records(version)
        if late_load_time in merged_loads:
            return
        _require_not_archived(version, late_load_time)
        replay_times = {late_load_time} | {
            load_time for load_time in merged_loads if load_time > late_load_time
        }
        replay_loads = loads.at(*replay_times)
        if missing := replay_times - set(replay_loads.times()):
            raise MissingLoadsError(
                f"the backfill needs the raw loads of {', '.join(map(str, sorted(missing)))}"
            )

        late_batch = FactBatch.of_loads(loads.at(late_load_time), source_system)
        late_keys = loads.at(late_load_time).sales.select(*SALES_KEY).distinct()
        replayed = build_observations(
            replace(
                replay_loads,
                sales=lookup(replay_loads.sales, late_keys, SALES_KEY, how="semi"),
            )
        )
        open_versions = lookup(
            _read_open_versions_for_batch(version, late_batch),
            late_batch.keys.distinct(),
            FACT_KEY,
            how="semi",
        )
        replaced_partitions = _list_ended_partitions(
            version, lambda end: end > late_load_time
        )
        ended = lookup(
            version.read(replaced_partitions),
            late_batch.keys.distinct().withColumn("is_late", F.lit(True)),
            FACT_KEY,
        )
        stored = (
            ended.where("is_late")
            .drop("is_late")
            .union(open_versions)
            .drop("written_in")
        )
        rebuilt = build_scd2_versions(
            stored.union(as_open_versions(replayed)), FACT_KEY_BY_WEEK, CHECKED_MEASURES
        )
        to_write = rebuilt.union(
            ended.where("is_late IS NULL").select(*VERSIONED_FACT.names)
        )
        max_new_rows = _estimate_max_new_rows(
            version, dict.fromkeys(replay_times, late_batch.sizes[late_load_time])
        )
        max_new_rows += _count_rows_by_partition(
            version.read(replaced_partitions), _ended_partition_name()
        )
        self._repair(
            version,
            to_write,
            open_versions,
            replaced_partitions,
            merged_loads | late_batch.audit_records(),
            max_new_rows,
        )

    def roll_back(self, as_of: datetime) -> DataFrame:
        """Restore the history to its state at ``as_of``, using only the stored versions.

        Returns the affected versions as they were before the rollback, with the ``action`` taken: ``removed`` or
        ``reopened``. Stored files are already clustered, so the result is written without repartitioning.
        """
        version = self.table.current()
        _require_not_archived(version, as_of)
        replaced_partitions = [
            UNKEYED_PARTITION,
            *_list_ended_partitions(version, lambda end: end > as_of),
        ]
        is_opened_later = F.col("valid_from") > timestamp_literal(as_of)
        replaced_rows = version.read(replaced_partitions)
        to_retract = read_view(_select_open_versions(version, STORED_FACT.names)).where(
            is_opened_later
        )
        merged_loads = _read_audit_records(version)
        if any(load_time > as_of for load_time in merged_loads):
            restored = replaced_rows.where(~is_opened_later).withColumn(
                "valid_to", F.lit(None).cast("timestamp_ntz")
            )
            self._repair(
                version,
                restored,
                to_retract,
                replaced_partitions,
                {
                    load_time: merged_loads[load_time]
                    for load_time in merged_loads
                    if load_time <= as_of
                },
            )
        affected = to_retract.union(
            replaced_rows.where(is_opened_later | F.col("valid_to").isNotNull())
        ).drop("written_in")
        return affected.withColumn(
            "action", F.when(is_opened_later, "removed").otherwise("reopened")
        )

    def archive(self, cutoff: datetime) -> None:
        """Move the versions that ended at or before ``cutoff`` to the archive table.

        The archive is written first, but is only read up to the cutoff recorded in the live table, so an interrupted
        run is safe to retry. The live table only drops partitions; no rows are rewritten.
        """
        live_version = self.table.current()
        expired = _list_ended_partitions(live_version, lambda end: end <= cutoff)
        if expired:
            archive_version = self.archive_table.current()
            staged = self.archive_table.stage(
                live_version.read(expired), _ended_partition_name(), clustered=True
            )
            archive_version.commit(
                staged,
                drop=_list_ended_partitions(
                    archive_version, lambda end: end > _get_archive_cutoff(live_version)
                ),
            )
            self.commit(
                live_version,
                {},
                drop=expired,
                archived_through=max(map(_parse_end_time, expired)).isoformat(),
            )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Apply tombstones to their quarter partitions and compact small files, without changing the history."""
        version = self.table.current()
        tombstoned_quarters = [
            quarter
            for quarter in _list_open_quarters(version)
            if TOMBSTONE_PREFIX + quarter in version.partitions
        ]
        rewrites = {
            OPEN_PREFIX
            + quarter: _exclude_tombstoned(version, STORED_FACT.names, [quarter])
            for quarter in tombstoned_quarters
        }
        compact_table(
            self,
            version,
            target_bytes,
            STORAGE_ORDER,
            rewrites,
            F.expr(BLOCK_WRITE_HASH),
        )

    def _archived(
        self,
        live_version: TableVersion,
        columns: Sequence[str],
        after: datetime = datetime.min,
    ) -> Selection:
        archive_version = self.archive_table.current()
        archived_partitions = _list_ended_partitions(
            archive_version,
            lambda end: after < end <= _get_archive_cutoff(live_version),
        )
        return Selection(
            self.archive_table, archive_version.folders(archived_partitions), columns
        )

    def _ended_after(
        self, live_version: TableVersion, after: datetime, columns: Sequence[str]
    ) -> list[Selection]:
        not_archived = Selection(
            self.table,
            live_version.folders(
                _list_ended_partitions(live_version, lambda end: end > after)
            ),
            columns,
        )
        return [not_archived, self._archived(live_version, columns, after)]

    def _repair(
        self,
        version: TableVersion,
        to_write: DataFrame,
        to_retract: DataFrame,
        replaced_partitions: list[str],
        audit_records: AuditRecords,
        max_new_rows: Counter[str] | None = None,
    ) -> None:
        """Add ``to_write``, tombstone ``to_retract`` and drop ``replaced_partitions``; see :meth:`_prepare`."""
        rows = to_retract.withColumn("is_tombstone", F.lit(True)).unionByName(
            to_write.withColumn("is_tombstone", F.lit(False)), allowMissingColumns=True
        )
        marks = {
            "loads": _serialize_audit_records(audit_records),
            "repairs": get_repair_count(version) + 1,
        }
        commit = self._prepare(
            version, rows, max_new_rows, drop=replaced_partitions, **marks
        )
        commit()

    def _prepare(
        self,
        version: TableVersion,
        rows: DataFrame,
        max_new_rows: Counter[str] | None,
        **commit_kwargs: Any,
    ) -> CommitCallback:
        """Stage ``rows`` and return a commit callback. Rows flagged ``is_tombstone`` keep only their keys.

        ``max_new_rows`` is an upper bound on the rows added to each partition, used to repartition so that no task
        gets more rows than it can sort. If it is None, the rows are written without repartitioning.
        """
        is_version = ~F.col("is_tombstone")
        columns = {
            name: F.when(is_version, F.col(name))
            for name in (*FACT_VALUES, *VALIDITY_COLUMNS)
        }
        columns["written_in"] = F.when(is_version, version.number + 1).otherwise(
            F.col("written_in")
        )
        output = rows.withColumns(columns).withColumn("home", _partition_name())
        partition = F.col("home")
        if max_new_rows is not None:
            file_counts = {
                name: -(-count // ROWS_PER_TASK) for name, count in max_new_rows.items()
            }
            output = repartition_for_write(
                output, partition, file_counts, F.expr(BLOCK_WRITE_HASH)
            )
        staged = self.table.stage(
            output, partition, clustered=True, order=STORAGE_ORDER
        )
        if tombstone_folders := [
            folder
            for name, folder in staged.items()
            if name.startswith(TOMBSTONE_PREFIX)
        ]:
            commit_kwargs["tombstones"] = (
                _get_tombstone_count(version)
                + self.table.read_folders(tombstone_folders).count()
            )
        return partial(self.commit, version, staged, **commit_kwargs)


def get_repair_count(version: TableVersion) -> int:
    """Return the number of backfills and rollbacks applied. Derived tables use it to detect rewritten history."""
    return version.marks.get("repairs", 0)


def _select_open_versions(
    version: TableVersion, columns: Sequence[str], quarters: Iterable[str] | None = None
) -> list[Selection]:
    """Return two selections of open keyed versions: quarters without tombstones (no join needed), then the rest."""
    quarters = sorted(_list_open_quarters(version) if quarters is None else quarters)
    tombstoned_quarters = [
        quarter
        for quarter in quarters
        if TOMBSTONE_PREFIX + quarter in version.partitions
    ]
    tombstone_free_folders = version.folders(
        OPEN_PREFIX + quarter
        for quarter in quarters
        if quarter not in tombstoned_quarters
    )
    return [
        Selection(version.table, tombstone_free_folders, columns),
        _exclude_tombstoned(version, columns, tombstoned_quarters),
    ]


def _exclude_tombstoned(
    version: TableVersion, columns: Sequence[str], quarters: Sequence[str]
) -> Selection:
    spark = version.table.spark
    tombstone_count = _get_tombstone_count(version)
    can_broadcast = fits_broadcast(spark, tombstone_count, len(FACT_KEY) + 1)
    task_count = (
        None
        if can_broadcast
        else max(
            estimate_task_count(spark, tombstone_count), get_shuffle_parallelism(spark)
        )
    )
    folders = version.folders(TOMBSTONE_PREFIX + quarter for quarter in quarters)
    tombstones = Tombstones(
        folders,
        TOMBSTONE_JOIN_CONDITION,
        TOMBSTONE_FILTER,
        BLOCK_WRITE_HASH,
        task_count,
    )
    return Selection(
        version.table,
        version.folders(OPEN_PREFIX + quarter for quarter in quarters),
        columns,
        tombstones,
    )


def _read_open_versions_for_batch(version: TableVersion, batch: FactBatch) -> DataFrame:
    """Read the open versions of the batch's keys, filtering before any shuffle. May include a few false positives."""
    return read_view(
        _select_open_versions(version, STORED_FACT.names, batch.quarters),
        _build_key_filter(batch.keys),
    )


def _build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    return partial(possibly_among, keys=keys, group=F.expr(QUARTER_OF_DATE_ID))


def _build_adaptive_key_filter(
    keys: DataFrame, stored: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Like :func:`_build_key_filter`, but bypass the Bloom filter for dense dates.

    A date is dense if its key count is at least half its ``stored`` row count. Such keys would saturate the filter
    and let their whole quarter through. Finding dense dates collects one row for each to the driver.
    """
    weighted = keys.selectExpr("date_id", "2 AS weight").union(
        stored.selectExpr("date_id", "-1 AS weight")
    )
    dense_dates = (
        weighted.groupBy("date_id")
        .agg(F.sum("weight").alias("weight"))
        .where("weight >= 0")
        .collect()
    )
    is_dense_date = F.col("date_id").isin([row.date_id for row in dense_dates])
    return lambda rows: rows.where(is_dense_date).union(
        KEY_FILTER.sift(rows.where(~is_dense_date), keys.where(~is_dense_date))
    )


def _with_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", F.expr(BLOCK_HASH))


def _with_open_versions(
    incoming: DataFrame, version: TableVersion, batch: FactBatch
) -> DataFrame:
    """Return the already bucketed ``incoming`` rows, each co-located with its key's stored open version, if any.

    If a row from the batch's first load only repeats that version, both are dropped, as nothing would open or end.
    """
    buckets = batch.by_week
    state_columns = [*FACT_VALUES, *VALIDITY_COLUMNS, "written_in"]
    join_inputs = [
        version.read(prefix + quarter for quarter in sorted(batch.quarters))
        for prefix in (OPEN_PREFIX, TOMBSTONE_PREFIX)
    ]
    key_filter = _build_adaptive_key_filter(batch.keys, join_inputs[0])
    commit_number = F.zeroifnull("written_in")
    open_rows, tombstones = (buckets.place(key_filter(df)) for df in join_inputs)
    stored = open_rows.select(
        *with_bucket_key(FACT_KEY),
        commit_number.alias("_commit"),
        F.struct(*state_columns).alias("_stored"),
    )
    tombstone_keys = tombstones.select(
        *with_bucket_key(FACT_KEY),
        commit_number.alias("_commit"),
        F.lit(True).alias("_hidden"),
    )
    still_open = buckets.lookup(
        stored, tombstone_keys, [*FACT_KEY_BY_WEEK, "_commit"], hint="merge"
    ).where("_hidden IS NULL")
    joined = buckets.lookup(incoming, still_open, FACT_KEY_BY_WEEK, hint="merge")
    is_unchanged = F.isnotnull("_stored") & F.expr(
        " AND ".join(f"{name} <=> _stored.{name}" for name in CHECKED_MEASURES)
    )
    candidates = joined.where(
        ~is_unchanged | (F.col("valid_from") > timestamp_literal(min(batch.load_times)))
    )
    exploded = candidates.select(
        *with_bucket_key(FACT_KEY),
        explode_structs([F.col("_stored"), F.struct(*state_columns)]),
    )
    return exploded.where(F.col("valid_from").isNotNull())


def _should_write_per_bucket(batch: FactBatch) -> bool:
    """Return whether buckets are large enough to write directly. Each writes one file per load that ends versions."""
    task_count = batch.by_week.tasks
    row_count = sum(quarter_counts.total() for quarter_counts in batch.sizes.values())
    return (
        bool(task_count)
        and row_count >= task_count * len(batch.load_times) * MIN_ROWS_PER_FILE
    )


def _count_rows_by_partition(rows: DataFrame, partition: Column) -> Counter[str]:
    return Counter(dict(rows.groupBy(partition).count().collect()))


def _estimate_max_new_rows(
    version: TableVersion, row_counts: LoadRowCounts
) -> Counter[str]:
    """Return an upper bound on the rows added to each partition by loads with the given row counts."""
    max_new_rows = Counter()
    for load_time, quarter_counts in row_counts.items():
        for quarter, count in quarter_counts.items():
            max_new_rows[
                OPEN_PREFIX + quarter if quarter else UNKEYED_PARTITION
            ] += count
            partition_exists = quarter and OPEN_PREFIX + quarter in version.partitions
            if partition_exists:
                max_new_rows[TOMBSTONE_PREFIX + quarter] += count
            if partition_exists or (quarter and load_time > min(row_counts)):
                max_new_rows[ENDED_PREFIX + format_time_label(load_time)] += count
    return max_new_rows


def _get_tombstone_count(version: TableVersion) -> int:
    return (
        version.marks["tombstones"]
        if any(name.startswith(TOMBSTONE_PREFIX) for name in version.partitions)
        else 0
    )


def _partition_name() -> Column:
    quarter = quarter_label_from_key("date_id")
    return (
        F.when(~all_not_null(FACT_KEY), UNKEYED_PARTITION)
        .when(F.col("is_tombstone"), F.concat(F.lit(TOMBSTONE_PREFIX), quarter))
        .when(F.col("valid_to").isNull(), F.concat(F.lit(OPEN_PREFIX), quarter))
        .otherwise(_ended_partition_name())
    )


def _ended_partition_name() -> Column:
    return F.concat(F.lit(ENDED_PREFIX), time_label(F.col("valid_to")))


def _list_open_quarters(version: TableVersion) -> list[str]:
    return [
        name.removeprefix(OPEN_PREFIX)
        for name in version.partitions
        if name.startswith(OPEN_PREFIX)
    ]


def _quarter_of(day: date) -> tuple[int, ...]:
    return day.year, (day.month + 2) // 3


def _parse_quarter(quarter: str) -> tuple[int, ...]:
    return tuple(map(int, quarter.split("Q")))


def _parse_end_time(partition: str) -> datetime:
    return datetime.fromisoformat(partition.removeprefix(ENDED_PREFIX))


def _list_ended_partitions(
    version: TableVersion, predicate: Callable[[datetime], bool] = lambda _: True
) -> list[str]:
    return [
        name
        for name in version.partitions
        if name.startswith(ENDED_PREFIX) and predicate(_parse_end_time(name))
    ]


def _read_audit_records(version: TableVersion) -> AuditRecords:
    return {
        datetime.fromisoformat(iso_time): labels
        for iso_time, labels in version.marks.get("loads", {}).items()
    }


def _serialize_audit_records(records: AuditRecords) -> dict[str, dict[str, str]]:
    return {load_time.isoformat(): records[load_time] for load_time in sorted(records)}


def _get_archive_cutoff(version: TableVersion) -> datetime:
    return datetime.fromisoformat(
        version.marks.get("archived_through", datetime.min.isoformat())
    )


def _require_not_archived(version: TableVersion, timestamp: datetime) -> None:
    if timestamp < _get_archive_cutoff(version):
        raise ArchivedHistoryError(
            f"versions that ended through {_get_archive_cutoff(version)} are archived"
        )
