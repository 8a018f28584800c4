"""Versioned Parquet tables with atomic commits and snapshot isolation.

Spark writes rows to a new folder under ``data/``; a numbered JSON manifest under ``versions/`` then lists the
folders that make up the table. Writes never overwrite or delete files, so a failed write leaves the table
unchanged, and a DataFrame keeps reading the version it was created from.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.rows import complex_literal
from tallyhouse.schemas import enforce_schema
from tallyhouse.sources.files import CODEC, Folder, escape_glob

# Written but uncommitted data: maps each partition to its folder, relative to the table path.
StagedPartitions = dict[str, str]
# Commits a prepared write, making its rows visible to readers.
CommitCallback = Callable[[], object]

UNPARTITIONED = "all"
BUNDLED = "bundled"
APPENDS_PER_BUNDLE = 100


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this writer read the table."""


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path`` with a declared schema. It reads as empty until the first commit."""

    spark: SparkSession
    path: str
    schema: StructType
    _own_writes: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @cached_property
    def version_folder(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions")

    def version(self, number: int) -> TableVersion:
        """Return the table snapshot at version ``number``."""
        if number == 0:
            return TableVersion(self, 0)
        return TableVersion(
            self,
            number,
            **json.loads(self.version_folder.read_text(_version_file_name(number))),
        )

    def current(self) -> TableVersion:
        """Return the latest version. Uses binary search to avoid listing the many versions a stream creates."""

        def is_missing(number: int) -> bool:
            return not self.version_folder.holds(_version_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.version(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.current().read()

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data folders, whether committed or only staged."""
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        if not paths:
            return self.spark.sql(build_empty_query(self.schema))
        return self.spark.read.schema(self.schema).parquet(*paths)

    def overwrite(self, rows: DataFrame, **marks: Any) -> TableVersion:
        """Replace the whole table with ``rows``."""
        return self.current().replace(self.stage(rows), **marks)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders unreferenced by the latest ``keep_versions`` versions: superseded data and failed writes.

        They are safe to delete once no write is in progress and no reader is using an older version.
        """
        latest = self.current().number
        retained_versions = range(max(latest - keep_versions, 0) + 1, latest + 1)
        referenced = {
            folder
            for number in retained_versions
            for folder in self.version(number).folders()
        }
        candidates = []
        for write_dir in (
            f"data/{name}" for name in Folder(self.spark, f"{self.path}/data").names()
        ):
            if any(folder.startswith(f"{write_dir}/") for folder in referenced):
                candidates += [
                    f"{write_dir}/{name}"
                    for name in Folder(self.spark, f"{self.path}/{write_dir}").names()
                ]
            else:
                candidates.append(write_dir)
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]

    def remove_own_unused_folders(self) -> None:
        """Delete the :meth:`unused_folders` written by this instance, leaving those of other runs untouched."""
        for path in self.unused_folders():
            if path.partition("/part=")[0] in self._own_writes:
                Folder(self.spark, path).remove()

    def stage(
        self,
        rows: DataFrame,
        partition_expr: Column | None = None,
        *,
        clustered: bool = False,
        order: Sequence[str] = (),
    ) -> StagedPartitions:
        """Write ``rows`` to a new folder that is invisible to readers until committed.

        ``partition_expr`` assigns each row to a partition that can be read and replaced independently. Unless they are
        already ``clustered``, rows are rebalanced into well-sized files per partition. Each partition's files are
        sorted by ``order``.
        """
        folder = f"data/{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        self._own_writes.add(target)
        conformed_df = enforce_schema(rows, self.schema)
        if partition_expr is None:
            conformed_df.write.parquet(target)
            return {UNPARTITIONED: folder}
        labelled_df = rows.withColumn("part", partition_expr).selectExpr(
            *self.schema.names, "part"
        )
        clustered_df = (
            labelled_df if clustered else labelled_df.hint("rebalance", "part")
        )
        clustered_df.sortWithinPartitions("part", *order).write.partitionBy(
            "part"
        ).parquet(target, compression=CODEC)
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in Folder(self.spark, target).names()
        }


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the folders of each partition, plus commit metadata (``marks``) tracking writer progress."""

    table: Table
    number: int
    partitions: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List the folders of the given partitions (all by default), relative to the table path."""
        names = self.partitions if partitions is None else partitions
        return [folder for name in names for folder in self.partitions.get(name, [])]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        return self.table.read_folders(self.folders(partitions))

    def commit(
        self,
        staged: StagedPartitions,
        *,
        drop: Iterable[str] = (),
        drop_folders: Iterable[str] = (),
        **marks: Any,
    ) -> TableVersion:
        """Atomically drop the given partitions or folders, add the staged data and update the commit metadata."""
        dropped = {*self.folders(drop), *drop_folders}
        remaining = {
            name: [folder for folder in paths if folder not in dropped]
            for name, paths in self.partitions.items()
        }
        partitions = {name: folders for name, folders in remaining.items() if folders}
        for name, folder in staged.items():
            partitions[name] = [*partitions.get(name, []), folder]
        manifest = {"partitions": partitions, "marks": {**self.marks, **marks}}
        try:
            self.table.version_folder.write_once(
                _version_file_name(self.number + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.table.path} is no longer at version {self.number}"
            ) from error
        return TableVersion(self.table, self.number + 1, **manifest)

    def append(
        self,
        rows: DataFrame,
        *,
        appends_per_bundle: int = APPENDS_PER_BUNDLE,
        **marks: Any,
    ) -> TableVersion:
        """Append rows to an unpartitioned table. Small appends are periodically compacted, rewriting each row once."""
        if len(self.folders([UNPARTITIONED])) + 1 < appends_per_bundle:
            return self.commit(self.table.stage(rows), **marks)
        uncompacted_df = self.read([UNPARTITIONED]).union(
            enforce_schema(rows, self.table.schema)
        )
        return self.commit(
            self.table.stage(uncompacted_df, F.lit(BUNDLED)),
            drop=[UNPARTITIONED],
            **marks,
        )

    def replace(self, staged: StagedPartitions, **marks: Any) -> TableVersion:
        """Replace the whole table with the staged data."""
        return self.commit(staged, drop=self.partitions, **marks)


def repartition_for_write(
    rows: DataFrame,
    partition_expr: Column,
    file_counts: Mapping[str, int],
    cluster_hash: Column,
) -> DataFrame:
    """Cluster rows for :meth:`Table.stage`, with one task per file and ``file_counts`` files per partition.

    Within a partition, rows with the same ``cluster_hash`` are written to the same file.
    """
    ranges = {
        name: [offset, count]
        for (name, count), offset in zip(
            file_counts.items(), accumulate([0, *file_counts.values()])
        )
    }
    file_range = F.col("_files")
    with_range_df = rows.withColumn(
        "_files",
        F.try_element_at(
            complex_literal(ranges, "map<string, array<int>>"), partition_expr
        ),
    )
    file_id = F.coalesce(
        file_range[0] + F.pmod(cluster_hash, file_range[1]), cluster_hash % (1 << 30)
    ).cast("int")
    with_file_id_df = with_range_df.withColumn("_file", file_id).drop("_files")
    return with_file_id_df.repartitionById(
        max(sum(file_counts.values()), 1), "_file"
    ).drop("_file")


def build_empty_query(schema: StructType) -> str:
    """Build SQL for an empty relation with the given schema, which the optimizer prunes from any plan."""
    columns = ", ".join(
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
        for column in schema
    )
    return f"SELECT {columns} WHERE false"


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
