"""Helpers for running jobs safely on a cluster: shared scratch space, size checks, parallelism."""

import math
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_ROWS_PER_TASK = 2_500
MAX_ROWS_PER_TASK = 1_000_000
TASKS_PER_SPLIT = 8
FILES_PER_TASK = 2

_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                not current_dir
                or posixpath.normpath(urlparse(configured_dir).path or "/")
                not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Use this instead of ``checkpoint_dataframe`` for large tables that benefit from column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_for_aggregation(df: DataFrame, name: str) -> DataFrame:
    """Like ``materialize_parquet``, but limit the files read per task regardless of table size.

    Narrow rows compress so well that a single scan would assign dozens of files to one task, which
    would hold all their groups in memory. Instead, union several scans of a few files per core.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    read_parquet = spark.read.schema(df.schema).parquet
    full_df = read_parquet(path)
    files_per_scan = FILES_PER_TASK * spark.sparkContext.defaultParallelism
    files = sorted(
        f"{path}/{posixpath.basename(file)}" for file in full_df.inputFiles()
    )
    if len(files) <= files_per_scan:
        return full_df
    return reduce(
        DataFrame.union,
        (read_parquet(*batch) for batch in batched(files, files_per_scan)),
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit:,} {description}")
    return rows


def iter_row_batches(df: DataFrame, size: int) -> Iterator[tuple[Row, ...]]:
    """Fetch rows to the driver in batches, for tables that are usually small but may be large."""
    return batched(df.toLocalIterator(), size)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python tasks in its plan."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks to use for processing ``rows`` rows with NumPy.

    Adaptive query execution sizes partitions by bytes, leaving CPU-bound stages too few tasks.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, math.ceil(rows / MAX_ROWS_PER_TASK))


def ensure_parallelism(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` if the scan has so few partitions that most cores would be idle."""
    n_partitions = df.rdd.getNumPartitions()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < n_partitions <= n_cores / 2:
        return df
    return df.repartition(min(n_cores, TASKS_PER_SPLIT * n_partitions), *key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent chains of Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
