"""Output and scratch directories. The library only deletes data that the current run created."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dumpstage.storage.paths import Location, locate, qualify_path, verbatim

# URIs of all directories that this process has created and not yet deleted.
_made_in_this_run: set[str] = set()


class FolderAllocator:
    """Allocates unique Parquet directories under ``root`` and tracks them for cleanup."""

    def __init__(self, spark: SparkSession, root: Location):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._made: set[str] = set()

    def new(self, label: str) -> str:
        """Allocate a unique directory name. ``label`` is only a human-readable prefix."""
        name = f"{re.sub('[^a-z0-9]+', '_', label).strip('_')[:60]}-{uuid.uuid4().hex[:16]}"
        self._made.add(name)
        _made_in_this_run.add(self.uri(name))
        return name

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of a directory."""
        return f"{self.root}/{name}"

    def write(
        self,
        rows: DataFrame,
        label: str,
        *,
        partition_by: str | None = None,
        **metrics: str,
    ) -> tuple[str, dict]:
        """Write ``rows`` to a new directory and return its name and the observed ``metrics``."""
        name, observation = self.new(label), Observation()
        if metrics:
            rows = rows.observe(
                observation, *(F.expr(sql).alias(key) for key, sql in metrics.items())
            )
        rows.write.parquet(self.uri(name), partitionBy=partition_by)
        return name, observation.get if metrics else {}

    def read(
        self, schema: StructType | str, *names: str, partitioned: bool = False
    ) -> DataFrame:
        """Read zero or more directories. Columns missing from a directory are read as null.

        Partition discovery is enabled only if ``partitioned`` is true.
        """
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", not partitioned
        )
        return reader.parquet(*(verbatim(self.uri(name)) for name in names))

    def discard(self, *names: str) -> None:
        """Delete the given directories, skipping any that this run did not create."""
        for name in names:
            self.discard_within(name, "")
            self._made.discard(name)
            _made_in_this_run.discard(self.uri(name))

    def discard_within(self, name: str, *entries: str) -> None:
        """Delete the given files and subdirectories of a directory, if this run created it."""
        if self.uri(name) not in _made_in_this_run:
            return
        for entry in entries:
            if ".." in entry.split("/"):
                raise ValueError(f"{entry!r} does not lie within its folder")
            file_system, path = locate(f"{self.uri(name)}/{entry}".rstrip("/"))
            is_file = file_system.get_file_info(path).type == arrow_fs.FileType.File
            with suppress(FileNotFoundError):
                (file_system.delete_file if is_file else file_system.delete_dir)(path)

    @contextmanager
    def undone_on_failure(self) -> Iterator[None]:
        """Roll back on failure by deleting the directories created inside the block."""
        existing_folders = set(self._made)
        try:
            yield
        except BaseException:
            self.discard(*self._made - existing_folders)
            raise


class ScratchSpace(FolderAllocator):
    """Materializes intermediate DataFrames in the cluster's shared checkpoint directory.

    Materializing a DataFrame truncates its lineage, protects it from executor loss, and gives Spark
    accurate size statistics for later joins. Exiting a ``with`` block deletes everything written.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, _get_checkpoint_dir(spark))
        self._kept: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.clear()

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` and return a DataFrame that reads them back from storage."""
        return self.measure(rows, label)[0]

    def measure(
        self, rows: DataFrame, label: str, **metrics: str
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` like ``keep`` and compute ``metrics`` in the same pass."""
        name, observed_metrics = self.write(rows, label, **metrics)
        materialized_df = self.read(rows.schema, name)
        self._kept[materialized_df] = name
        return materialized_df, observed_metrics

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files behind DataFrames returned by ``keep`` or ``measure``."""
        self.discard(*(self._kept.pop(df) for df in dfs if df in self._kept))

    def clear(self) -> None:
        """Delete everything written by this instance."""
        self.discard(*list(self._made))


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Allocate a directory under the shared checkpoint directory and return its URI."""
    scratch = ScratchSpace(spark)
    return scratch.uri(scratch.new(label))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dumpstage-"))
    return sc.getCheckpointDir()
