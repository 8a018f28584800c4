"""Validity interval integrity checks for any table with ``valid_from`` and ``valid_to``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rows import explode_structs, make_struct
from tallyhouse.schemas import VALIDITY_COLUMNS


def audit_intervals(
    versions: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per key and problem with its number of ``occurrences``. Valid keys are omitted.

    * ``overlap``: versions that start before the previous version ends, or while it is still open.
    * ``gap``: versions that start after the previous version ends.
    * ``no_open`` and ``many_open``: the key has no open version, or more than one.

    Versions with identical intervals are aggregated first, so the window sees each interval only once. For
    pre-aggregated input, ``weight`` names the column holding the number of versions each row represents.

    Input already partitioned on a subset of the keys by :func:`repartition_by_keys` needs no additional shuffle.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    version_count = F.col("copies")
    key_window = Window.partitionBy(*keys).orderBy(start, end.asc_nulls_last())
    intervals = (
        versions.groupBy(*keys, *VALIDITY_COLUMNS)
        .agg(F.sum(weight or F.lit(1)).alias("copies"))
        .withColumns(
            {
                "follows": F.row_number().over(key_window) > 1,
                "previous_end": F.lag(end).over(key_window),
            }
        )
    )
    previous_end = F.col("previous_end")
    overlaps_previous = F.col("follows") & (
        previous_end.isNull() | (start < previous_end)
    )
    overlapping_duplicates = F.when(
        end.isNull() | (start < end), version_count - 1
    ).otherwise(0)
    per_key = intervals.groupBy(*keys).agg(
        (F.count_if(overlaps_previous) + F.sum(overlapping_duplicates)).alias(
            "overlaps"
        ),
        F.count_if(start > previous_end).alias("gaps"),
        F.sum(F.when(end.isNull(), version_count).otherwise(0)).alias("open"),
    )
    open_count = F.col("open")
    problem_counts = {
        "overlap": F.col("overlaps"),
        "gap": F.col("gaps"),
        "no_open": (open_count == 0).cast("bigint"),
        "many_open": F.when(open_count > 1, open_count),
    }
    problems = explode_structs(
        make_struct(problem=name, occurrences=count)
        for name, count in problem_counts.items()
    )
    return per_key.select(*keys, problems).where(F.col("occurrences") > 0)
