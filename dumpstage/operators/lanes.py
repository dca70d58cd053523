"""Size-based partitioning of data files, similar to Spark's built-in file sources."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds on uncompressed bytes per task, and the estimated cost in bytes of opening a data file.
MIN_TASK_BYTES = 4 << 20
MAX_TASK_BYTES = 256 << 20
_OPEN_COST_BYTES = 16 << 10

# Decompression is about twelve times as fast as parsing and writing. Any additional lanes would be
# bottlenecked on the deflate stream, which must be decompressed from the beginning.
MAX_STREAM_LANES = 16

_FILES_PER_SCHEDULING_TASK = 100_000

# Aggregations over catalogue rows that produce the fields of a ``DataVolume``.
VOLUME_AGGS = {
    "n_files": "count(data_bytes)",
    "n_bytes": "coalesce(sum(data_bytes), 0)",
}


@dataclass(frozen=True)
class DataVolume:
    """File count and total size of a set of data files, as listed in their ZIP directories."""

    n_files: int
    n_bytes: int

    @property
    def work(self) -> int:
        """Return the estimated cost of reading the files, in bytes."""
        return self.n_bytes + self.n_files * _OPEN_COST_BYTES


def partition_into_lanes(
    files: DataFrame, volume: DataVolume, total_volume: DataVolume
) -> DataFrame:
    """Split data files into lanes and assign them to tasks round-robin, largest first.

    ``volume`` describes ``files``, and ``total_volume`` describes everything being read
    concurrently. Most files get a single lane. A file large enough to cause a straggler task is
    exploded into several rows, one per ``lane`` of its ``n_lanes``. Only these metadata rows are
    shuffled, never the records.
    """
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    half_bytes_per_core = total_volume.work // (2 * n_cores) + 1
    task_bytes = min(max(half_bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)
    n_tasks = min(
        math.ceil(volume.work / task_bytes), volume.n_files * MAX_STREAM_LANES
    )
    files = files.coalesce(volume.n_files // _FILES_PER_SCHEDULING_TASK + 1)
    if n_tasks <= 1:
        return files.selectExpr("*", "1 AS n_lanes", "0 AS lane")
    # Each extra lane decompresses the stream from the start, so split only if records are needed.
    size_ratio_expr = f"data_bytes / {max(task_bytes, half_bytes_per_core)}"
    n_lanes_expr = f"""least({min(n_cores, MAX_STREAM_LANES)}, CASE wanted
        WHEN 'none' THEN 1 WHEN 'suspect' THEN floor({size_ratio_expr} / 2) ELSE round({size_ratio_expr}) END)"""
    lanes = files.selectExpr("*", f"int(greatest({n_lanes_expr}, 1)) AS n_lanes")
    lanes = lanes.selectExpr("*", "explode(sequence(0, n_lanes - 1)) AS lane")
    # The sort has no ties, so a retry assigns the same lanes to the same tasks.
    sort_keys = (F.expr("-data_bytes / n_lanes"), "path", "data_file", "lane")
    partition_id = F.expr(f"int(monotonically_increasing_id() % {n_tasks})")
    return lanes.sortWithinPartitions(*sort_keys).repartitionById(n_tasks, partition_id)
