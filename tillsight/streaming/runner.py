"""Write a stream to a versioned table with exactly-once semantics across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.reporting import log
from tillsight.runtime import create_small_dataframe
from tillsight.sources.versioned import VersionedTable

# Defaults, applied only to keys that are not already set on the session.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    updates: DataFrame,
    save: Callable[[DataFrame, int], object],
    table: VersionedTable,
    interval: str | None = None,
) -> None:
    """Call ``save`` with each micro-batch of new or updated rows and the table version to commit.

    After a crash, the last batch is replayed with the same version, making the write idempotent. The
    query runs until all available input is processed or, with an ``interval``, until it is stopped.
    Its checkpoint and state are stored next to ``table``, which ``save`` writes to.
    """
    spark = updates.sparkSession
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: save(batch_df, batch_id + 1))
        .option("checkpointLocation", f"{table.path}_progress")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONF[key])
        query = writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        log.warning("No input has arrived for %s; saving it empty", table.path)
        save(create_small_dataframe(spark, [], updates.schema), 0)
