"""Named SQL views over stored tables."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import BloomFilter
from tallyhouse.sources.files import Folder, escape_glob
from tallyhouse.sources.tables import (
    StagedPartitions,
    Table,
    TableVersion,
    build_empty_query,
)


@dataclass(frozen=True)
class Tombstones:
    """Merge-on-read delete markers, applied by anti-joining ``stored`` rows to ``tombstone`` rows on ``matches``.

    Tombstones are broadcast unless ``tasks`` sets a partition count for a shuffle join. In that case, only stored rows
    that pass the ``suspects`` Bloom filter are shuffled. The shuffle key is ``block``, a hash shared by a few rows that
    are adjacent in storage, because they compress far better together than when scattered.
    """

    folders: Sequence[str]
    matches: str
    suspects: BloomFilter
    block: str
    tasks: int | None

    def hide(self, stored_df: DataFrame, tombstones_df: DataFrame) -> DataFrame:
        """Return the stored rows that have no matching tombstone."""
        if not self.tasks:
            return stored_df.alias("stored").join(
                F.broadcast(tombstones_df).alias("tombstone"),
                F.expr(self.matches),
                "anti",
            )
        unaffected_df, candidates_df = (
            self.suspects.sift(stored_df, tombstones_df, how)
            for how in ("anti", "semi")
        )
        build_side_df = (
            self._place(tombstones_df).hint("shuffle_hash").alias("tombstone")
        )
        unmatched_df = (
            self._place(candidates_df)
            .alias("stored")
            .join(build_side_df, F.expr(self._in_block), "anti")
        )
        return unaffected_df.union(unmatched_df.drop("_block"))

    def hide_query(self, stored_sql: str, tombstones_sql: str, columns: str) -> str:
        """Build the SQL equivalent of :meth:`hide`, selecting ``columns``."""
        if not self.tasks:
            join_sql = f"{stored_sql} stored ANTI JOIN {tombstones_sql} tombstone ON {self.matches}"
            return f"SELECT /*+ broadcast(tombstone) */ {columns} FROM {join_sql}"
        unaffected_sql, candidates_sql = (
            self.suspects.sift_query(stored_sql, tombstones_sql, how)
            for how in ("anti", "semi")
        )
        join_sql = f"{self._place_query(candidates_sql)} stored ANTI JOIN {self._place_query(tombstones_sql)} tombstone"
        unmatched_sql = f"SELECT /*+ shuffle_hash(tombstone) */ {columns} FROM {join_sql} ON {self._in_block}"
        return (
            f"SELECT {columns} FROM {unaffected_sql} stored UNION ALL {unmatched_sql}"
        )

    @property
    def _in_block(self) -> str:
        """Per-block join condition. ``IS TRUE`` stops Spark from using equalities in ``matches`` as shuffle keys."""
        return f"stored._block = tombstone._block AND ({self.matches}) IS TRUE"

    def _place(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.block} AS _block").repartition(
            self.tasks, "_block"
        )

    def _place_query(self, source: str) -> str:
        return f"(SELECT /*+ repartition({self.tasks}, _block) */ *, {self.block} AS _block FROM {source})"


@dataclass(frozen=True)
class Selection:
    """A projection of SQL expressions over a subset of a table's data folders."""

    table: Table
    folders: Sequence[str]
    expressions: Sequence[str]
    tombstones: Tombstones | None = None

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the selection. ``key_filter`` optionally filters stored rows and tombstones by key before the join."""

        def read_filtered(folders: Sequence[str]) -> DataFrame:
            source_df = self.table.read_folders(folders)
            return key_filter(source_df) if key_filter and folders else source_df

        df = read_filtered(self.folders)
        if tombstones := self.tombstones:
            df = tombstones.hide(df, read_filtered(tombstones.folders))
        return df.selectExpr(*self.expressions)

    def query(self) -> str:
        """Build the SQL equivalent of :meth:`read`."""
        columns = ", ".join(self.expressions)
        tombstones = self.tombstones
        if not tombstones:
            return f"SELECT {columns} FROM {self._source(self.folders)} stored"
        return tombstones.hide_query(
            self._source(self.folders), self._source(tombstones.folders), columns
        )

    def _source(self, folders: Sequence[str]) -> str:
        if not folders:
            return f"({build_empty_query(self.table.schema)})"
        root = escape_glob(Folder(self.table.spark, self.table.path).qualified())
        return "parquet." + quoted(f"{root}/{{{','.join(folders)}}}")


class PublishedTable(ABC):
    """A table that can be published as named views, which are refreshed on every commit."""

    table: Table

    @abstractmethod
    def selections(self, version: TableVersion) -> list[Selection]:
        """Return the selections that define the view for a table version."""

    def publish(self, view_name: str) -> None:
        """Publish the table as a view; see :func:`publish_view`. An up-to-date view is left unchanged."""
        version = self.table.current()
        publish_view(view_name, self.selections(version))
        views = version.marks.get("views", [])
        if view_name not in views:
            version.commit({}, views=[*views, view_name])

    def commit(
        self, version: TableVersion, staged: StagedPartitions, **changes: Any
    ) -> None:
        """Call :meth:`TableVersion.commit`, then refresh views, skipping any whose database isn't in this catalog."""
        committed = version.commit(staged, **changes)
        for view_name in committed.marks.get("views", []):
            database = view_name.rpartition(".")[0]
            if not database or self.table.spark.catalog.databaseExists(
                quote_identifier(database)
            ):
                publish_view(view_name, self.selections(committed))


def read_view(
    selections: Sequence[Selection],
    key_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the union of ``selections``."""
    return reduce(
        DataFrame.union,
        (
            selection.read(key_filter)
            for selection in _prune_empty_selections(selections)
        ),
    )


def publish_view(name: str, selections: Sequence[Selection]) -> None:
    """Register the result of :func:`read_view` as the SQL view ``name``, without copying data.

    A qualified name, such as ``gold.fact_view``, creates a catalog view visible to other sessions and to applications
    that share the metastore. An unqualified name creates a session-scoped temporary view.
    """
    if "." not in name:
        read_view(selections).createOrReplaceTempView(name)
        return
    spark = selections[0].table.spark
    query = build_view_query(selections)
    digest = hashlib.sha256(query.encode()).hexdigest()
    if _get_published_digest(spark, quote_identifier(name)) != digest:
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(name)} TBLPROPERTIES (query_digest = '{digest}') AS {query}"
        )


def build_view_query(selections: Sequence[Selection]) -> str:
    """Build a SQL equivalent of :func:`read_view` that depends only on the table's files."""
    return " UNION ALL ".join(
        selection.query() for selection in _prune_empty_selections(selections)
    )


def quoted(identifier: str) -> str:
    """Escape and backtick-quote a string as a single SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated name for safe use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def _prune_empty_selections(selections: Sequence[Selection]) -> Sequence[Selection]:
    return [selection for selection in selections if selection.folders] or selections[
        :1
    ]


def _get_published_digest(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get("query_digest")
