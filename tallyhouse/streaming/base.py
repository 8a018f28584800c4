"""Base class and shared helpers for the streaming jobs.

Job state is as large as the sales history and never expires, because corrections can arrive for any past week.
It is therefore kept in tables that each micro-batch merges into, rather than in Spark's state store: the merges
pre-aggregate before shuffling, benefit from adaptive query execution, and can be resized between runs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.files import escape_glob
from tallyhouse.sources.tables import Table, TableVersion


def read_inbox(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or its subfolders."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(escape_glob(input_dir))
    )


def start_query(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that resumes from the checkpoint in ``folder``.

    It runs at ``trigger_interval``, such as ``"5 minutes"``. Without one, it processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def is_new_batch(version: TableVersion, batch_id: int) -> bool:
    """Return whether a micro-batch is not yet in the table. Its ``batch_id`` is committed atomically with its rows."""
    return version.marks.get("batch_id", -1) < batch_id


def append_batch_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it was already committed before a restart."""
    version = table.current()
    if is_new_batch(version, batch_id):
        version.append(df, batch_id=batch_id)


class TableStream(ABC):
    """Base class for jobs that merge a stream into tables. The tables and checkpoint are stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job; see :func:`start_query`."""
        return start_query(
            stream_df.writeStream.foreachBatch(self.process),
            self.folder,
            trigger_interval,
        )

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, because Spark replays the batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output committed so far."""
