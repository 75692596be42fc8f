"""Read and write tables in a job's output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.reporting import log
from tillsight.runtime import new_scratch_path
from tillsight.sources.versioned import (
    SnapshotTable,
    VersionedTable,
    read_current_snapshot,
)


class Outputs:
    """Named tables under ``output_dir``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = output_dir or new_scratch_path(spark, "outputs")

    def path(self, table_name: str) -> str:
        """Return the table's root path."""
        return f"{self.folder}/{table_name}"

    def location(self, table_name: str) -> str:
        """Return the directory of the table's current snapshot, for external readers."""
        return SnapshotTable(self.spark, self.path(table_name)).location()

    def has(self, table_name: str) -> bool:
        """Return whether the table has a committed version."""
        return VersionedTable(self.spark, self.path(table_name)).exists()

    def read(self, table_name: str) -> DataFrame:
        """Read the current snapshot of a table written by a batch or streaming job."""
        return read_current_snapshot(self.spark, self.path(table_name))

    def save(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet, replacing any previous output, and return the saved rows."""
        log.info("Saving %s", self.path(table_name))
        return SnapshotTable(self.spark, self.path(table_name), partition_by).replace(
            df
        )

    def export(self, table_name: str, df: DataFrame) -> DataFrame:
        """Like ``save``, but write CSV with a header, for manual review and spreadsheets."""
        log.info("Saving %s", self.path(table_name))
        return SnapshotTable(self.spark, self.path(table_name), delimited=True).replace(
            df
        )
