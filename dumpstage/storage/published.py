"""A table that is fully overwritten on each write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dumpstage.storage.folders import FolderAllocator
from dumpstage.storage.journal import Journal
from dumpstage.storage.paths import Location


class PublishedTable:
    """A table with atomic overwrites. Readers see the previous snapshot until a write commits."""

    def __init__(self, spark: SparkSession, root: Location):
        self._folders = FolderAllocator(spark, root)
        self._journal = Journal(f"{self._folders.root}/journal")

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and read it back. ``partition_by`` enables partition pruning."""
        version, previous_state = self._journal.latest()
        folder = self._folders.new("rows")
        # Rebalance to avoid small files within each partition and to split skewed partitions.
        output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        output_df.write.partitionBy(*partition_by).parquet(self._folders.uri(folder))
        self._journal.commit(
            version, {"folder": folder, "schema": rows.schema.jsonValue()}
        )
        if previous_state:
            self._folders.discard(previous_state["folder"])
        return self.read()

    def location(self) -> str | None:
        """Return the URI of the latest snapshot's Parquet directory, or None if there is none."""
        _, state = self._journal.latest()
        return self._folders.uri(state["folder"]) if state else None

    def read(self) -> DataFrame:
        """Read the latest published snapshot."""
        _, state = self._journal.latest()
        if not state:
            raise FileNotFoundError(
                f"nothing has been published at {self._folders.root}"
            )
        schema = StructType.fromJson(state["schema"])
        return self._folders.read(schema, state["folder"], partitioned=True)
