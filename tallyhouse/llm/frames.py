"""DataFrame helpers for the corpus operators: applying Arrow functions and materialising intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.texts import Texts
from tallyhouse.session import temporary_folder, create_work_folder
from tallyhouse.sources.files import escape_glob

Store = Callable[[DataFrame], DataFrame]

BLOCK_BYTES = 1 << 20
BUCKETS_PER_TASK = 8
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkerCachedBroadcast:
    """A broadcast value of bounded size that each Python worker unpickles once and caches across tasks.

    Unlike a plain broadcast, the value's class is serialised with it, so executors don't need this package installed.
    """

    def __init__(self, spark: SparkSession, value: object):
        self.broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self.broadcast.value
        if "pickled" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose text sorts last.

    Ties are broken by the other columns cast to string, so task retries are deterministic. Ids are checked for
    duplicates first, to avoid shuffling the text when they are already unique.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    sort_key = F.struct("text", F.struct("*").dropFields("text").cast("string"))
    return (
        docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def columns_to_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert NumPy arrays, lists or Arrow arrays to a record batch with the given schema."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema: pa.Schema,
    *inputs: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns returned by ``func(texts, *inputs)``, which is called on blocks of whole texts."""

    def process_batch(text: pa.Array, *input_arrays: pa.Array) -> pa.Array:
        batches = [
            columns_to_batch(
                func(texts, *(column[rows] for column in input_arrays)), schema
            )
            for rows, texts in Texts.of(text).blocks(block_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF as non-deterministic so that a filter on its result does not evaluate it a second time.
    text_udf = F.arrow_udf(
        process_batch, from_arrow_schema(schema)
    ).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    with_result = docs.withColumn(
        result_col, text_udf(F.col("text").cast("string"), *inputs)
    )
    return with_result.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the number of buckets needed for ``total_size``, rounded up to a multiple of the shuffle partitions."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(1, -(-total_size // (bucket_size * n_partitions)))


def map_buckets(
    df: DataFrame,
    n_buckets: int,
    func: Callable[[pa.Table], Sequence],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to the rows of each ``bucket`` (an id below ``n_buckets``), assigned to partitions round-robin."""

    def process_bucket(table: pa.Table) -> pa.Table:
        # Workers are reused, and NumPy can't use memory that Arrow's allocator has retained from earlier steps.
        pa.default_memory_pool().release_unused()
        return pa.table(columns_to_batch(func(table), schema))

    n_partitions = min(
        n_buckets,
        max(get_shuffle_partitions(df.sparkSession), n_buckets // BUCKETS_PER_TASK),
    )
    return (
        df.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, from_arrow_schema(schema))
    )


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in the shared folder and read it back. The table lasts until the application ends."""
    return _write(df, create_work_folder(df.sparkSession, "corpus"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialise` whose tables are deleted when the context exits."""
    with temporary_folder(spark, "corpus") as folder:
        yield lambda df: _write(df, folder)


def _write(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, eagerly cleaning up its shuffle files since nothing reads them again."""
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A single row can be several megabytes, so check the Parquet page size from the first row.
        df.write.option("parquet.page.size.row.check.min", 1).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
