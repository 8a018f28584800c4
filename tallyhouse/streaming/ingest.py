"""Ingest CSV files as they land, quarantining invalid lines instead of rejecting the whole upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import LANDING_LINES
from tallyhouse.sources.archive import upload_time
from tallyhouse.sources.landing import SALES_FILE, FileLayout
from tallyhouse.sources.tables import build_empty_query
from tallyhouse.streaming.base import start_query

LOADED = "loaded"
QUARANTINED = "quarantined"
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class LandingIngest:
    """Appends each line of the files under ``landing_root`` to a raw table or a quarantine table.

    Both are partitions of one Parquet sink, so its metadata log commits them atomically and exactly once, and each
    file is parsed only once. ``uploaded_at`` comes from the ``upload=<time>`` folder in the file's path.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_root: str,
        folder: str,
        layout: FileLayout = SALES_FILE,
    ):
        self.spark = spark
        self.landing_root = landing_root
        self.folder = folder
        self.layout = layout

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume ingestion. New folders prefixed with ``_`` or ``.`` are discovered on the next start.

        By default, Spark lists files with one task per folder and file. If the session does not set the listing
        parallelism, it is capped at one task per core.
        """
        if not self.spark.conf.get(LISTING_PARALLELISM_CONF, None):
            self.spark.conf.set(
                LISTING_PARALLELISM_CONF, self.spark.sparkContext.defaultParallelism
            )
        lines = self._outcomes(
            self.layout.read(self.spark, self.landing_root, streaming=True)
        )
        writer = lines.writeStream.format("parquet").partitionBy("outcome")
        return start_query(
            writer.option("path", f"{self.folder}/lines"), self.folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the raw table, with one typed row per valid data line."""
        return self._stored(LOADED).select(*self.layout.schema.names, "uploaded_at")

    def read_quarantine(self) -> DataFrame:
        """Return one row per invalid line, with its file path, raw field ``text`` and validation ``failures``."""
        return self._stored(QUARANTINED).select("uploaded_at", "bad_line.*")

    def _outcomes(self, parsed_df: DataFrame) -> DataFrame:
        layout = self.layout
        return parsed_df.select(
            *layout.schema.names,
            upload_time(F.col("file_path")).alias("uploaded_at"),
            F.when(
                layout.is_bad,
                F.struct("file_path", "text", layout.failures.alias("failures")),
            ).alias("bad_line"),
            F.when(layout.is_bad, QUARANTINED).otherwise(LOADED).alias("outcome"),
        )

    def _stored(self, outcome: str) -> DataFrame:
        empty_df = self.layout.parse_lines(
            self.spark.sql(build_empty_query(LANDING_LINES))
        )
        schema = self._outcomes(
            empty_df.withColumnRenamed("folder", "file_path")
        ).schema
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/lines")
            .where(F.col("outcome") == outcome)
        )
