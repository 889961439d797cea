"""Session helpers shared by the jobs: checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import json
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Iterative jobs cut their lineage there so a lost executor only costs the
    current step. The folder must be on storage every executor can reach, so
    it is only invented for a session on one machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.split("[")[0] == "local":
        # one machine: driver and tasks share its disk
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared folder before running iterative jobs"
    )


def saved_folder(spark: SparkSession, name: str, tables_dir: str, tables: list[str], params: object) -> str:
    """A folder under the shared checkpoint location for outputs saved by one job.

    The name carries the job, its parameters and the data files of the input
    tables with their sizes and times, so a table rewritten in place or a
    changed parameter leads to a fresh folder instead of stale results.
    """
    files = []
    for table in tables:
        try:
            read = spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")
        except Exception as exc:  # an absent optional table leaves the name unchanged
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            continue
        file = read.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        files.append(file.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first())
    key = hashlib.sha1(json.dumps([name, tables_dir.rstrip("/"), files, params], sort_keys=True, default=str).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/models/{name}-{key}"


def saved_output_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a job finished writing `folder`: its completion marker reads 'done'."""
    try:
        row = spark.read.parquet(f"{folder}/_COMPLETE").first()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return False
    return row is not None and row["state"] == "done"


def mark_complete(spark: SparkSession, folder: str, state: str = "done") -> None:
    """Write the marker read by `saved_output_exists`: 'running' before a job writes, 'done' after."""
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").parquet(f"{folder}/_COMPLETE")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and return the reloaded frame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger inputs keep a shuffle join.

    Used for lookup tables and other dimension-sized inputs whose size is not
    bounded by construction. The count is one cheap job over a small table.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row.

    The single row is broadcast and joined on a constant key, so the plan
    holds the aggregate once however often its columns are used.
    """
    key = "_one_row_key"
    return df.withColumn(key, F.lit(0)).join(
        F.broadcast(one_row.withColumn(key, F.lit(0))), key
    ).drop(key)
