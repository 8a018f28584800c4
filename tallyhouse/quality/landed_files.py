"""Data quality checks for landed files and their archived lines. Fields are parsed exactly as in the load."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StructField

from tallyhouse.functions.money import total
from tallyhouse.functions.parsing import HOLIDAY_TEXT, REGULAR_TEXT, has_digits_beyond
from tallyhouse.functions.rows import all_not_null, explode_structs, make_struct
from tallyhouse.operators.joins import join_calendar
from tallyhouse.operators.totals import sum_counters
from tallyhouse.schemas import SALES_KEY
from tallyhouse.sources.landing import (
    LAYOUTS,
    SALES_FILE,
    FileLayout,
    field_text,
    is_data_line,
)

FILE_KEY = ["uploaded_at", "folder", "file_name"]
LINES_PER_BLOCK = 2048
FILES_PER_BATCH = 1024
LISTING_SCHEMA = (
    "uploaded_at timestamp_ntz, folder string, file_name string, "
    "size_bytes bigint, md5_hex string, line_count bigint, data_lines bigint"
)


def list_files(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Return the size, MD5 digest and line counts of each file, treating every line as LF-terminated.

    Blocks of lines are sorted, concatenated and counted in parallel. MD5 cannot be parallelized, so each file's
    blocks are then streamed through a single digest; no task needs to hold a whole file in memory.
    """
    ordered_lines = F.sort_array(
        F.collect_list(F.struct("line_no", "line_text"))
    ).line_text
    blocks = lines.groupBy(
        *FILE_KEY, F.floor(F.col("line_no") / lines_per_block).alias("block")
    ).agg(
        F.concat(F.array_join(ordered_lines, "\n"), F.lit("\n"))
        .cast("binary")
        .alias("content"),
        F.count("*").alias("line_count"),
        F.count_if(is_data_line()).alias("data_lines"),
    )
    return (
        blocks.repartition(*FILE_KEY)
        .sortWithinPartitions(*FILE_KEY, "block")
        .mapInArrow(_digest_files, LISTING_SCHEMA)
    )


def _digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    summaries = (
        _summarize_file(*group)
        for group in groupby(
            blocks, lambda block: {name: block[name] for name in FILE_KEY}
        )
    )
    while summary_batch := list(islice(summaries, FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(summary_batch)


def _summarize_file(file_key: dict, blocks: Iterator[dict]) -> dict:
    digest = hashlib.md5(usedforsecurity=False)
    size = line_count = data_lines = 0
    for block in blocks:
        digest.update(block["content"])
        size += len(block["content"])
        line_count += block["line_count"]
        data_lines += block["data_lines"]
    return dict(
        file_key,
        size_bytes=size,
        md5_hex=digest.hexdigest(),
        line_count=line_count,
        data_lines=data_lines,
    )


def validate_uploads(lines: DataFrame) -> DataFrame:
    """Count files, data lines and invalid lines per upload and file type, and flag uploads that would be accepted."""
    keys = ["uploaded_at", "file_name"]
    expected_names = F.explode(
        F.array(*(F.lit(layout.file_name) for layout in LAYOUTS))
    ).alias("expected")
    file_counts = (
        lines.select(*FILE_KEY)
        .distinct()
        .select("*", expected_names)
        .selectExpr(
            "uploaded_at",
            "expected AS file_name",
            "int(file_name = expected) AS file_count",
        )
    )

    def count_lines(layout: FileLayout, parsed: DataFrame) -> DataFrame:
        return parsed.select(
            *keys,
            F.lit(1).alias("data_lines"),
            layout.is_bad.cast("int").alias("bad_lines"),
        )

    counts = sum_counters([file_counts, _for_each_layout(lines, count_lines)], keys)
    return counts.withColumn(
        "upload_accepted",
        F.sum("bad_lines").over(Window.partitionBy("uploaded_at")) == 0,
    )


def find_invalid_fields(lines: DataFrame) -> DataFrame:
    """Return one row per field that would fail a load, with the reason and the full line."""

    def explode_failures(layout: FileLayout, parsed: DataFrame) -> DataFrame:
        return parsed.select(*lines.columns, F.inline(layout.failures))

    return _for_each_layout(lines, explode_failures)


def find_invalid_fields_in_folder(
    spark: SparkSession, landing_folder: str
) -> DataFrame:
    """Like :func:`find_invalid_fields`, but for files not yet archived. Each line is returned as JSON in ``fields``."""
    per_layout = [
        layout.read(spark, landing_folder).select(
            "file_path", F.inline(layout.failures), F.to_json("text").alias("fields")
        )
        for layout in LAYOUTS
    ]
    return reduce(DataFrame.unionByName, per_layout)


def get_valid_sales(lines: DataFrame) -> DataFrame:
    """Return the parsed sales lines that are valid and have no null key columns, with their ``uploaded_at``."""
    is_valid = ~SALES_FILE.is_bad & all_not_null(SALES_KEY)
    # Avoid a filter here: predicate pushdown would duplicate all the parsing expressions.
    valid_row = F.when(
        is_valid, F.array(F.struct("uploaded_at", *SALES_FILE.schema.names))
    )
    return SALES_FILE.parse_lines(lines).select(F.inline(valid_row))


def compute_rejected_backlog(lines: DataFrame) -> DataFrame:
    """Summarize, per rejected upload and store, the valid sales not superseded by a later upload.

    A single invalid line rejects the whole upload. Its other keys are ``missing`` if no accepted upload contains them, and
    ``outdated`` if the latest accepted amount differs. ``sales_change`` is the net change from loading them.
    """
    upload_status = (
        validate_uploads(lines).select("uploaded_at", "upload_accepted").distinct()
    )
    record = F.struct("uploaded_at", "weekly_sales")
    latest_per_key = (
        join_calendar(get_valid_sales(lines), upload_status, "uploaded_at")
        .groupBy(*SALES_KEY)
        .agg(
            F.max(record).alias("sent"),
            F.max(F.when(F.col("upload_accepted"), record)).alias("loaded"),
        )
    )
    new_sales = F.col("sent.weekly_sales")
    old_sales = F.col("loaded.weekly_sales")
    is_missing = F.col("loaded").isNull()
    return (
        latest_per_key.where(is_missing | ~new_sales.eqNullSafe(old_sales))
        .groupBy("sent.uploaded_at", "store_id")
        .agg(
            F.count_if(is_missing).alias("missing_keys"),
            F.count_if(~is_missing).alias("outdated_keys"),
            total(F.zeroifnull(new_sales) - F.zeroifnull(old_sales)).alias(
                "sales_change"
            ),
        )
    )


def count_silent_losses(lines: DataFrame) -> DataFrame:
    """Count the fields that are missing, null tokens or altered by parsing, per upload, file and column."""
    field_count = F.size(F.split(F.regexp_replace("line_text", '"[^"]*+"', ""), ","))
    keys = ["uploaded_at", "file_name"]

    def profile_columns(layout: FileLayout, parsed: DataFrame) -> DataFrame:
        agg_exprs = []
        for position, field in enumerate(layout.schema):
            is_missing = F.col("field_count") <= position
            counts = make_struct(
                column_name=field.name,
                data_lines=F.count("*"),
                missing_fields=F.count_if(is_missing),
                null_tokens=F.count_if(~is_missing & field_text(field.name).isNull()),
                altered=F.count_if(_is_altered(field)),
            )
            agg_exprs.append(counts.alias(field.name))
        with_count = parsed.withColumn("field_count", field_count)
        return (
            with_count.groupBy(*keys)
            .agg(*agg_exprs)
            .select(*keys, explode_structs(map(F.col, layout.schema.names)))
        )

    return _for_each_layout(lines, profile_columns)


def _is_altered(field: StructField) -> Column:
    text = field_text(field.name)
    value = F.col(field.name)
    if isinstance(field.dataType, NumericType):
        return value.isNotNull() & has_digits_beyond(
            text, getattr(field.dataType, "scale", 0)
        )
    if isinstance(field.dataType, DateType):
        return value.isNull() & text.isNotNull()
    if isinstance(field.dataType, BooleanType):
        return ~text.isin(HOLIDAY_TEXT, REGULAR_TEXT)
    return F.lit(False)


def _for_each_layout(
    lines: DataFrame, audit_fn: Callable[[FileLayout, DataFrame], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (audit_fn(layout, layout.parse_lines(lines)) for layout in LAYOUTS),
    )
