"""Layouts of the three landing CSV files, and parsing of their lines into typed rows.

Fields map to columns by position; the header line is always skipped. Missing fields are null and extra fields are
ignored. A line is *bad* if a numeric column contains non-numeric text or a value that overflows the column's type.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tallyhouse import schemas
from tallyhouse.functions.parsing import is_number, parse_field, nullify_tokens
from tallyhouse.functions.rows import any_of, make_struct
from tallyhouse.session import ensure_parallelism
from tallyhouse.sources.files import Folder

CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
FIELD_PATTERN = '(?:"(?:[^"]++|"")*+")?+[^,]*+'
# Matches lines of printable ASCII with no double quotes.
PLAIN_LINE_PATTERN = r"\A[ !#-~]*+\z"
# By default, a file stream ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileLayout:
    """The file name and positional schema of one type of landing file."""

    subject: str
    file_name: str
    schema: StructType

    @property
    def _text_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.schema.names)

    def _is_own(self, path: Column) -> Column:
        """Check whether a path has this file name or is a part file in the matching ``file_name=...`` partition."""
        is_part_file = F.substring_index(path, "/", -2).startswith(
            f"file_name={self.file_name}/"
        )
        return is_part_file | path.endswith(f"/{self.file_name}")

    def read(
        self, spark: SparkSession, folder: str, *, streaming: bool = False
    ) -> DataFrame:
        """Recursively read and parse this layout's files under ``folder``, including hidden subfolders.

        Returns one row per data line with ``file_path``, a ``text`` struct of raw fields and the typed columns. Files
        are read as text because Spark's CSV reader treats the first non-blank line as the header and skips other blank
        lines.
        """
        reader = (
            spark.readStream.option("maxFileAge", MAX_FILE_AGE)
            if streaming
            else spark.read
        )
        lines_df = (
            reader.text(
                Folder(spark, folder).with_hidden_folders(), recursiveFileLookup=True
            )
            .where(self._is_own(F.col("_metadata.file_path")))
            .selectExpr(
                "_metadata.file_path",
                "value AS line_text",
                "_metadata.file_block_start = 0 AS opens",
            )
        )
        data_lines_df = lines_df.mapInArrow(
            _drop_header_lines, lines_df.schema[:2]
        ).where(F.col("line_text") != "")
        return self._typed(data_lines_df).drop("line_text")

    def parse_lines(self, lines_df: DataFrame) -> DataFrame:
        """Parse this layout's data lines from the line archive, adding ``text`` and the typed columns."""
        return self._typed(
            ensure_parallelism(
                lines_df.where((F.col("file_name") == self.file_name) & is_data_line())
            )
        )

    def _typed(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines, splitting unquoted printable ASCII on commas and using the much slower CSV parser otherwise.

        The parser's column limit also counts ignored fields, so each line is truncated after its last declared field.
        """
        line = F.col("line_text")
        names = self.schema.names
        truncated = F.regexp_extract(
            line, rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,{len(names) - 1}}}", 0
        )
        fields = F.struct(
            *(
                F.nullif(F.get("_fields", i), F.lit("")).alias(name)
                for i, name in enumerate(names)
            )
        )
        text = F.when(
            F.isnull("_fields"), F.from_csv(truncated, self._text_schema, CSV_DIALECT)
        ).otherwise(fields)
        split_df = lines_df.withColumn(
            "_fields",
            F.when(line.rlike(PLAIN_LINE_PATTERN), F.split(line, ",", len(names) + 1)),
        )
        return (
            split_df.withColumn("text", text).drop("_fields").select("*", *self._values)
        )

    @cached_property
    def _values(self) -> list[Column]:
        return [
            parse_field(F.col(f"text.{field.name}"), field.dataType).alias(field.name)
            for field in self.schema
        ]

    @property
    def _number_columns(self) -> list[str]:
        return [
            field.name
            for field in self.schema
            if isinstance(field.dataType, NumericType)
        ]

    @cached_property
    def is_bad(self) -> Column:
        """Predicate matching parsed lines in which any numeric field failed to parse."""
        return any_of(_is_parse_error(name) for name in self._number_columns)

    @cached_property
    def failures(self) -> Column:
        """Array of a parsed line's errors (``column_name``, ``raw_value``, ``reason``), or null if it has none."""
        return F.when(
            self.is_bad,
            F.array_compact(
                F.array(*(_parse_error_details(name) for name in self._number_columns))
            ),
        )


# File names are set by the source system.
STORES_FILE = FileLayout("stores", "stores.csv", schemas.RAW_STORES)
SALES_FILE = FileLayout("sales", "department.csv", schemas.RAW_SALES)
ECONOMICS_FILE = FileLayout("economics", "fact.csv", schemas.RAW_ECONOMICS)
LAYOUTS = (STORES_FILE, SALES_FILE, ECONOMICS_FILE)


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the path, size and modification time of each non-empty file under ``folder`` without opening it."""
    files_df = spark.read.load(
        Folder(spark, folder).with_hidden_folders(),
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.selectExpr(
        "path AS file_path", "length AS size_bytes", "modificationTime AS modified_at"
    )


def is_data_line() -> Column:
    """Return a predicate that excludes headers and empty lines from the line archive."""
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def field_text(column: str) -> Column:
    """Return a field's unquoted text from a parsed line, or null if it is missing or a null token."""
    return nullify_tokens(F.col(f"text.{column}"))


def _drop_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop each file's header. Tasks read a split's lines in order, and ``opens`` flags a file's first split."""
    seen_paths = {None}
    for batch in batches:
        path_runs = pc.run_end_encode(
            pc.if_else(batch["opens"], batch["file_path"], None)
        )
        run_ends = path_runs.run_ends.to_pylist()
        for path, start, end in zip(
            path_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield batch.drop_columns("opens")[start + (path not in seen_paths) : end]
            seen_paths.add(path)


def _is_parse_error(column: str) -> Column:
    return F.col(column).isNull() & field_text(column).isNotNull()


def _parse_error_details(column: str) -> Column:
    text = F.col(f"text.{column}")
    reason = F.when(is_number(text), "overflow").otherwise("not_a_number")
    return F.when(
        _is_parse_error(column),
        make_struct(column_name=column, raw_value=text, reason=reason),
    )
