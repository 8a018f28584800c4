"""Compact the small files that repeated loads leave in a table, without changing its data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import Table, TableVersion, repartition_for_write
from tallyhouse.sources.views import PublishedTable, Selection

TARGET_FILE_BYTES = 256 << 20


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted rows do not match the original rows. The original files remain in use."""


def compact_table(
    published_table: PublishedTable,
    version: TableVersion,
    target_bytes: int,
    sort_columns: Sequence[str],
    tombstoned_partitions: Mapping[str, Selection] | None = None,
    bucket_hash: Column | None = None,
) -> None:
    """Rewrite each partition's small files and all ``tombstoned_partitions`` in a single pass and commit.

    Folders whose files average at least half the target size are skipped, and a second run is a no-op. The new files
    are sorted by ``sort_columns`` and committed only if their row count and checksum match the originals. Rows with
    the same ``bucket_hash`` are written to the same file.
    """
    table = version.table
    tombstoned = dict(tombstoned_partitions or {})
    tombstone_folders = [
        folder for source in tombstoned.values() for folder in source.tombstones.folders
    ]
    sources = (
        _find_small_files(version, target_bytes, skipped=tombstone_folders) | tombstoned
    )
    if not sources:
        return
    file_sizes = {
        name: _get_file_sizes(table, source.folders) for name, source in sources.items()
    }
    file_counts = {
        name: min(len(sizes), -(-sum(sizes) // target_bytes))
        for name, sizes in file_sizes.items()
    }
    df = reduce(
        DataFrame.union,
        (
            source.read().withColumn("home", F.lit(name))
            for name, source in sources.items()
        ),
    )
    partition_col = F.col("home")
    checksum = _checksum(table.schema.names)
    observation = Observation()
    bucket_hash = F.hash(*sort_columns) if bucket_hash is None else bucket_hash
    repartitioned = repartition_for_write(
        df.observe(observation, *checksum), partition_col, file_counts, bucket_hash
    )
    staged = table.stage(
        repartitioned, partition_col, clustered=True, order=sort_columns
    )
    staged_checksum = table.read_folders(staged.values()).agg(*checksum).first()
    # Re-executed tasks are double-counted in observed metrics, so confirm a mismatch by re-reading the original files.
    if (
        not (staged and staged_checksum.asDict() == observation.get)
        and staged_checksum != df.agg(*checksum).first()
    ):
        raise CompactionMismatchError(table.path)
    replaced = [
        folder for source in sources.values() for folder in source.folders
    ] + tombstone_folders
    compacted = (
        set(version.marks.get("compacted", []))
        .intersection(version.folders())
        .difference(replaced)
    )
    published_table.commit(
        version,
        staged,
        drop_folders=replaced,
        compacted=sorted([*compacted, *staged.values()]),
    )


def count_data_files(table: Table) -> int:
    """Count the table's data files in storage, including unreferenced ones."""
    data_folder = Folder(table.spark, f"{table.path}/data")
    return len(
        data_folder.file_sizes("*/*.parquet")
        + data_folder.file_sizes("*/part=*/*.parquet")
    )


def _find_small_files(
    version: TableVersion, target_bytes: int, skipped: Sequence[str]
) -> dict[str, Selection]:
    table, candidates = version.table, {}
    for partition, folders in version.partitions.items():
        file_sizes = {
            folder: _get_file_sizes(table, [folder])
            for folder in folders
            if folder not in skipped
        }
        small_folders = [
            folder
            for folder, sizes in file_sizes.items()
            if 2 * sum(sizes) < target_bytes * len(sizes)
        ]
        has_uncompacted = not set(small_folders) <= set(
            version.marks.get("compacted", [])
        )
        if (
            has_uncompacted
            and sum(len(file_sizes[folder]) for folder in small_folders) > 1
        ):
            candidates[partition] = Selection(table, small_folders, table.schema.names)
    return candidates


def _get_file_sizes(table: Table, folders: Sequence[str]) -> list[int]:
    return [
        size
        for name in folders
        for size in Folder(table.spark, f"{table.path}/{name}").file_sizes("*.parquet")
    ]


def _checksum(columns: Sequence[str]) -> list[Column]:
    """Return row count and checksum aggregates. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return [
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("digest"),
    ]
