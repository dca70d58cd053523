"""Catalogue a set of archives, then validate and read their data files."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from dumpstage.operators.catalogue import (
    IS_READABLE,
    UNIT_KEY,
    build_catalogue,
    find_archives,
)
from dumpstage.operators.lanes import VOLUME_AGGS, DataVolume, partition_into_lanes
from dumpstage.operators.records import parse_typed_rows, validate_records
from dumpstage.settings import Columns, LoadRules
from dumpstage.sources.archives import Decryptor, unlocked, with_blocks, with_members
from dumpstage.sources.files import write_files_lazily
from dumpstage.storage.folders import ScratchSpace

_DATA_FILE_COLUMNS = (
    "uri",
    "data_file",
    "data_bytes",
    "data_crc",
    "header",
    "field_types",
)


def with_validation_results(
    units: DataFrame, results: DataFrame, key: Sequence[str] = UNIT_KEY
) -> DataFrame:
    """Join record validation ``results`` to catalogue rows and set their final ``defect``.

    ``n_records`` and ``n_malformed`` are set for scannable units and null otherwise.
    """
    defect_expr = """CASE
        WHEN damaged THEN 'damaged'
        WHEN defect IS NOT NULL THEN defect
        WHEN n_malformed > 0 THEN 'bad_record'
        WHEN n_misfits > 0 THEN 'bad_value' END"""
    return units.join(results, list(key), "left").selectExpr(
        *(name for name in units.columns if name != "defect"),
        "if(defect IS NULL AND NOT damaged, n_records, NULL) AS n_records",
        "if(defect IS NULL AND NOT damaged, n_malformed, NULL) AS n_malformed",
        f"{defect_expr} AS defect",
    )


@dataclass(frozen=True)
class Delivery:
    """A set of archives and their materialized catalogue, which is deleted on exiting a ``with`` block.

    ``unversioned`` is the path of an archive whose name has no version, if there is one.
    """

    rules: LoadRules
    catalogue: DataFrame
    volume: DataVolume
    unversioned: str | None
    scratch: ScratchSpace
    unlock: Decryptor
    opened_at: float

    def __enter__(self) -> Delivery:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.scratch.clear()

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame derived from the delivery so that it survives the delivery's cleanup."""
        return ScratchSpace(df.sparkSession).keep(df, "result")

    def narrowed(self, units: DataFrame) -> Delivery:
        """Return a copy of the delivery restricted to the given catalogue rows."""
        catalogue, metrics = self.scratch.measure(units, "catalogue", **VOLUME_AGGS)
        return replace(self, catalogue=catalogue, volume=DataVolume(**metrics))

    def blocks(
        self,
        units: DataFrame,
        passthrough_cols: Sequence[str] = (),
        volume: DataVolume | None = None,
        wanted: str = "'all'",
        fields: Sequence[tuple[str, str]] = (),
    ) -> DataFrame:
        """Read the data blocks of the given units, including the unit columns in ``passthrough_cols``.

        ``volume`` is the data volume of those units, if known. See ``with_blocks`` for the meaning
        of the ``wanted`` expression and ``fields``.
        """
        columns = dict.fromkeys((*UNIT_KEY, *_DATA_FILE_COLUMNS, *passthrough_cols))
        files = units.selectExpr(*columns, f"{wanted} AS wanted")
        lanes = partition_into_lanes(files, volume or self.volume, self.volume)
        return with_blocks(lanes, self.rules.format, self.unlock, fields)

    def intact(self, units: DataFrame) -> DataFrame:
        """Return the units whose decompressed data file matches its checksum, without parsing records."""
        corrupt_units = (
            self.blocks(units, wanted="'none'").filter("damaged").select(*UNIT_KEY)
        )
        return units.join(corrupt_units, list(UNIT_KEY), "left_anti")

    def scannable(self) -> DataFrame:
        """Return the units whose records can be read, even if some records are invalid."""
        return self.intact(self.catalogue.filter("defect IS NULL"))

    def validate(self) -> DataFrame:
        """Validate every record and field, and return the catalogue ``with_validation_results``."""
        readable_units = self.catalogue.filter(IS_READABLE)
        blocks = self.blocks(
            readable_units, wanted="if(defect IS NULL, 'suspect', 'none')"
        )
        return with_validation_results(
            self.catalogue, validate_records(blocks, self.rules.format)
        )

    def sound(self) -> DataFrame:
        """Return the units with no defects, materialized so that validation runs only once."""
        return self.scratch.keep(
            self.validate().filter("defect IS NULL"), "sound units"
        )

    def rows(
        self, units: DataFrame, columns: Columns, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Parse valid units into typed rows of ``passthrough_cols``, ``record_no`` and ``columns``."""
        blocks = self.blocks(units, passthrough_cols)
        return parse_typed_rows(
            blocks, self.rules.format, columns, (*passthrough_cols, "record_no")
        )


def materialize_archives(archives: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the archives with a ``uri``, repartitioned across all cores.

    Archives supplied as a binary column are lazily written to ``scratch``. Each later pass needs
    only a few members, which can be read from a file without loading the whole archive.
    """
    if "content" in archives.columns:
        archives = write_files_lazily(archives, scratch.uri(scratch.new("landed")))
    return archives.repartition(archives.sparkSession.sparkContext.defaultParallelism)


def open_delivery(
    listing: DataFrame, rules: LoadRules, decryptor: Decryptor = unlocked
) -> Delivery:
    """Catalogue the archives in a listing, reading only their directories, manifests and headers."""
    scratch = ScratchSpace(listing.sparkSession)
    opened_at = time.monotonic()
    archives = materialize_archives(find_archives(listing, rules.format), scratch)
    catalogue = build_catalogue(
        with_members(archives, rules.format, rules.parents, decryptor), rules
    )
    catalogue, metrics = scratch.measure(
        catalogue.selectExpr("*", "monotonically_increasing_id() AS unit_no"),
        "catalogue",
        unversioned="min(if(version IS NULL, path, NULL))",
        **VOLUME_AGGS,
    )
    unversioned_path = metrics.pop("unversioned")
    return Delivery(
        rules,
        catalogue,
        DataVolume(**metrics),
        unversioned_path,
        scratch,
        decryptor,
        opened_at,
    )
