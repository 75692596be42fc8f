"""Skew-aware deduplication for data in which a single row may have many duplicates."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.runtime import MAX_ROWS_PER_TASK, task_count

# Number of rows sampled per task for skew detection.
PROBES_PER_TASK = 200
# A row is skewed if its duplicates exceed this fraction of a task's row limit.
SKEW_THRESHOLD = 0.05


def distinct_rows(frame: DataFrame, at_most: int | None = None) -> DataFrame:
    """Deduplicate a batch or stream. See ``deduplicate_with_counts`` for ``at_most``."""
    if frame.isStreaming:
        return _preaggregate_duplicates(frame).drop("copies").dropDuplicates()
    return deduplicate_with_counts(frame, at_most).drop("copies")


def deduplicate_with_counts(frame: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return the distinct rows of a batch DataFrame, with their occurrence counts in ``copies``.

    Spark's aggregation holds all distinct rows of a file split or shuffle partition in memory, so
    large inputs are first repartitioned according to their row count. Pass an upper bound on the
    row count as ``at_most`` to skip counting.
    """
    columns = frame.columns
    n_rows = frame.count() if at_most is None else at_most
    if n_rows <= MAX_ROWS_PER_TASK:
        return frame.groupBy(columns).agg(F.count("*").alias("copies"))
    count_expr = F.count("*")
    if _has_skewed_row(frame):
        frame = _preaggregate_duplicates(frame)
        count_expr = F.sum("copies")
    repartitioned = frame.repartition(task_count(frame.sparkSession, n_rows), *columns)
    return repartitioned.groupBy(columns).agg(count_expr.alias("copies"))


def repartition_for_grouping(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a materialised DataFrame into enough partitions to group by ``keys``.

    Uses the shortest key prefix without skew, so that coarser aggregations can reuse the shuffle.
    If even the full key is skewed, the input is returned unchanged for map-side aggregation.
    """
    n_rows = frame.count()
    if n_rows > MAX_ROWS_PER_TASK:
        for prefix_len in range(1, len(keys) + 1):
            if not _has_skewed_row(frame.select(*keys[:prefix_len])):
                return frame.repartition(
                    task_count(frame.sparkSession, n_rows), *keys[:prefix_len]
                )
    return frame


def _has_skewed_row(frame: DataFrame) -> bool:
    """Check a sample for a row frequent enough to cause skew. This only affects performance."""
    sample = frame.sample(min(1.0, PROBES_PER_TASK / MAX_ROWS_PER_TASK), seed=0)
    counts = sample.groupBy(F.xxhash64(*frame.columns)).count()
    return not counts.filter(
        F.col("count") > SKEW_THRESHOLD * PROBES_PER_TASK
    ).isEmpty()


def _preaggregate_duplicates(frame: DataFrame) -> DataFrame:
    """Collapse duplicates within each Arrow batch into a ``copies`` count to limit shuffle skew."""
    return frame.mapInArrow(
        _count_duplicates_per_batch, frame.selectExpr("*", "0L AS copies").schema
    )


def _count_duplicates_per_batch(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunks:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        counts = groups.aggregate([([], "count_all")])
        yield from counts.rename_columns([*batch.column_names, "copies"]).to_batches()
