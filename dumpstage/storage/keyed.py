"""A table with one row per key, maintained by batch upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dumpstage.frames import aliased_columns
from dumpstage.storage.folders import FolderAllocator
from dumpstage.storage.journal import Journal
from dumpstage.storage.paths import Location


class KeyedTable:
    """A merge-on-read table that aggregates each non-key column by key using ``merge_exprs``.

    The aggregates must be independent of how rows are split into batches, like ``sum`` and
    ``max_by``. Each batch is written as its own layer, and layers are compacted once the newer ones
    together reach the size of an older one. The amortized cost of a write therefore scales with the
    batch size rather than the table size, and a read merges a logarithmic number of layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        keys: Sequence[str],
        merge_exprs: Mapping[str, str],
    ):
        self._folders = FolderAllocator(spark, root)
        self._journal = Journal(f"{self._folders.root}/journal")
        self._keys, self._merges = keys, merge_exprs

    def marks(self) -> dict[str, int]:
        """Return the progress markers committed by previous merges."""
        return self._journal.latest()[1].get("marks", {})

    def merge(
        self, batch_df: DataFrame, marks: Mapping[str, int] | None = None
    ) -> None:
        """Upsert a batch, committing its rows and the progress ``marks`` atomically."""
        version, state = self._journal.latest()
        layers: dict[str, int] = state.get("layers", {})
        sizes = list(layers.values())
        compactable_indices = [
            i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])
        ]
        layers_to_compact = list(layers)[min(compactable_indices, default=len(sizes)) :]
        if layers_to_compact:
            existing_df = self._folders.read(
                StructType.fromJson(state["schema"]), *layers_to_compact
            )
            batch_df = batch_df.unionByName(existing_df)
        merged_df = self._combined(batch_df)
        new_layer, metrics = self._folders.write(merged_df, "layer", n_rows="count(1)")
        retained_layers = {
            name: size for name, size in layers.items() if name not in layers_to_compact
        }
        self._journal.commit(
            version,
            {
                "schema": merged_df.schema.jsonValue(),
                "layers": {**retained_layers, new_layer: metrics["n_rows"]},
                "marks": {**state.get("marks", {}), **(marks or {})},
            },
        )
        self._folders.discard(*layers_to_compact)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        _, state = self._journal.latest()
        if not state:
            raise FileNotFoundError(
                f"nothing has been merged into {self._folders.root}"
            )
        df = self._folders.read(StructType.fromJson(state["schema"]), *state["layers"])
        return df if len(state["layers"]) == 1 else self._combined(df)

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*aliased_columns(**self._merges))
