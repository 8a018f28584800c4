"""State table of amounts per sales key, for streams that need the previous value of an updated row."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, quarter_label, quarter_number
from tallyhouse.operators.dedup import deduplicate_per_load, deduplicate_to_latest
from tallyhouse.operators.joins import possibly_among
from tallyhouse.schemas import SALES_KEY, schema_of
from tallyhouse.sources.tables import Table, TableVersion

LEDGER_SCHEMA = schema_of(*SALES_KEY, "weekly_sales", "loaded_at")
MAX_ENTRIES_PER_QUARTER = 8


class AmountLedger:
    """Stores the amounts that loads reported for each non-null key, partitioned by the quarter of the sales week.

    A few corrections can touch every partition, so batches are append-only to keep the write cost proportional to
    the batch size. A key's current amount is the maximum in its latest load, so out-of-order and duplicate rows
    are safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_entries: int = MAX_ENTRIES_PER_QUARTER
    ):
        self.table = Table(spark, path, LEDGER_SCHEMA)
        self.max_entries = max_entries

    @contextmanager
    def adding(self, sales: DataFrame) -> Iterator[DataFrame]:
        """Stage the maximum amount per key and load in ``sales``, and commit once the ``with`` block succeeds.

        Yields the staged rows, flagged ``is_new``, plus a superset of the existing rows for the same keys. If the
        application crashes inside the block, the retry receives the same rows.
        """
        version = self.table.current()
        staged = self.table.stage(
            deduplicate_per_load(sales.select(*LEDGER_SCHEMA.names), SALES_KEY),
            quarter_label("dt"),
        )
        new_df = self.table.read_folders(staged.values())
        existing_df = possibly_among(
            version.read(staged.keys()),
            new_df.select(*SALES_KEY),
            quarter_number(date_key("dt")),
        )
        yield existing_df.withColumn("is_new", F.lit(False)).unionByName(
            new_df.withColumn("is_new", F.lit(True))
        )
        self._compact(version.commit(staged))

    def _compact(self, version: TableVersion) -> None:
        """Compact the partitions that exceed ``max_entries``, keeping only each key's current amount."""
        quarters_to_compact = [
            quarter
            for quarter, entries in version.partitions.items()
            if len(entries) > self.max_entries
        ]
        if quarters_to_compact:
            latest_df = deduplicate_to_latest(
                version.read(quarters_to_compact), SALES_KEY
            )
            version.commit(
                self.table.stage(latest_df, quarter_label("dt")),
                drop=quarters_to_compact,
            )
