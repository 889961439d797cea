"""Small helpers shared by the text operators: tables, safe names, batch sizes and saved steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import checkpoint_dir

#: Rows in one Arrow batch handed to Python. Texts average a few kB, so a batch stays in the tens of MB.
BATCH_ROWS = 1000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Bound the Arrow batches of this session, so that long texts do not fill a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def save_step(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the shared checkpoint folder and read it back.

    Later steps restart from these files when an executor is lost, and the
    columns that they do not need are never read.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_columns(df: DataFrame, inputs: list[Column], make: Callable[[], Callable[..., list[pa.Array]]], added: list[tuple[str, T.DataType]]) -> DataFrame:
    """`df` with columns that Python computes from `inputs`, batch by batch, without a shuffle.

    `make` runs once in each task and returns the function of a batch. All
    columns of `df` pass through unread, whatever their names; an added column
    replaces one of the same name.
    """
    small_batches(df.sparkSession)
    names = {n.lower() for n, _ in added}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    packed = df.select(*[F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(kept)], *[c.alias(f"i{i}") for i, c in enumerate(inputs)])
    schema = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(kept)] + [T.StructField(f"a{i}", t) for i, (_, t) in enumerate(added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, columns, batch = make(), None, None
        for batch in batches:
            columns = [*batch.columns[: len(kept)], *compute(*batch.columns[len(kept) :])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        del columns, batch
        # the worker goes on to other tasks: give back what this one no longer uses
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return packed.mapInArrow(run, schema).toDF(*[f.name for f in kept], *[n for n, _ in added])
