"""Load deliveries into a warehouse.

Every load first catalogues the archives and defines the tables, which may reject the run. It then
validates every record and writes the rows of valid units to new folders, one job per version table.
Finally, it commits the folders and the report in a single registry transaction, so each unit loads
atomically and a failed run changes nothing. Validation and writing share one pass over the data
files, except in loads that need all validation results to decide what to write.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpstage.errors import LoadRefused
from dumpstage.frames import aliased_columns
from dumpstage.functions.sql import lookup_map
from dumpstage.operators.catalogue import RECENCY_ORDER, UNIT_KEY
from dumpstage.operators.delivery import open_delivery
from dumpstage.operators.lanes import VOLUME_AGGS, DataVolume
from dumpstage.operators.maintenance import delete_matching_rows
from dumpstage.operators.records import get_rejected_records
from dumpstage.operators.schemas import Evolution
from dumpstage.operators.storing import (
    LINEAGE_EXPRS,
    LoadResult,
    validate_and_store,
    run_per_version_table,
    prepare_tables,
    store_units,
    with_outcome,
)
from dumpstage.settings import DEFAULT_TYPE_MAPS, Columns, DumpFormat, LoadRules
from dumpstage.sources.archives import Decryptor, unlocked, with_members
from dumpstage.sources.encrypted import make_decryptor, list_encrypted
from dumpstage.sources.files import list_folder
from dumpstage.storage.paths import Location
from dumpstage.storage.warehouse import REJECT_SCHEMA, Warehouse

# Target uncompressed bytes per wave (committed batch) of a resumable refresh.
WAVE_BYTES = 1 << 40


def ingest(
    spark: SparkSession,
    folder: Location,
    warehouse_path: Location,
    parents: Mapping[str, Columns],
    type_maps: Mapping[str, Mapping[str, str]] = DEFAULT_TYPE_MAPS,
    fmt: DumpFormat = DumpFormat(),
    *,
    report_only: bool = False,
) -> LoadResult:
    """Refresh the parent tables at ``warehouse_path`` from the ZIP dumps in ``folder``.

    A failed unit does not block the others. Failures are raised as ``UnitsFailed`` after all units
    have been processed, unless ``report_only`` is set.
    """
    rules = LoadRules(parents, type_maps, fmt)
    result = refresh(
        list_folder(spark, folder), Warehouse(spark, warehouse_path), rules
    )
    return result if report_only else result.raise_for_failures()


def ingest_encrypted(
    folder: Location, warehouse: Warehouse, rules: LoadRules, encryption_key: bytes
) -> LoadResult:
    """Refresh a warehouse from the encrypted dumps in ``folder``.

    A tampered dump is reported as ``unreadable``, or with defects in the affected units. If the
    key decrypts none of the dumps, it is assumed to be wrong and ``LoadRefused`` is raised.
    """
    listing = list_encrypted(warehouse.spark, folder)
    decryptor = make_decryptor(encryption_key)
    readable_archives = with_members(listing, rules.format, unlock=decryptor).filter(
        "members IS NOT NULL"
    )
    if readable_archives.isEmpty() and not listing.isEmpty():
        raise LoadRefused(f"the key opens no dump in {folder}")
    return refresh(listing, warehouse, rules, unlock=decryptor)


def create_tables(listing: DataFrame, warehouse: Warehouse, rules: LoadRules) -> None:
    """Create any missing parent tables and empty version tables that a delivery needs."""
    with open_delivery(listing, rules) as delivery, warehouse.change() as draft:
        prepare_tables(draft, delivery)


def refresh(
    listing: DataFrame,
    warehouse: Warehouse,
    rules: LoadRules,
    *,
    unlock: Decryptor = unlocked,
) -> LoadResult:
    """Overwrite the parents and all their version tables. Readers see the old data until commit."""
    with open_delivery(listing, rules, unlock) as delivery, warehouse.change() as draft:
        draft.purge(rules.parents)
        prepare_tables(draft, delivery)
        return validate_and_store(warehouse, draft, delivery)


def refresh_with_quarantine(
    listing: DataFrame, warehouse: Warehouse, rules: LoadRules
) -> LoadResult:
    """Run a ``refresh`` that quarantines invalid records and loads the rest of their files.

    Use ``replay.replay_quarantine`` to load the quarantined records after correcting the rules.
    """
    with open_delivery(listing, rules) as delivery, warehouse.change() as draft:
        draft.purge(rules.parents)
        prepare_tables(draft, delivery)
        units = delivery.scratch.keep(delivery.validate(), "units")
        reject_folders = []

        def quarantine_records(
            table_name: str, invalid_units: DataFrame, volume: DataVolume
        ) -> None:
            blocks = delivery.blocks(invalid_units, volume=volume, wanted="'suspect'")
            folder, _ = warehouse.folders.write(
                get_rejected_records(blocks, rules.format), "rejects"
            )
            draft.tables[table_name].rejects.append(folder)
            reject_folders.append(folder)

        run_per_version_table(
            units.filter("defect IN ('bad_record', 'bad_value')"), quarantine_records
        )
        reject_counts = (
            warehouse.folders.read(REJECT_SCHEMA, *reject_folders)
            .groupBy(*UNIT_KEY)
            .agg(*aliased_columns(n_rejected="count_if(piece_no = 1)"))
        )
        outcomes = units.join(reject_counts, list(UNIT_KEY), "left").selectExpr(
            "*",
            "coalesce(defect, 'loaded') AS status",
            "coalesce(n_records, 0) - coalesce(n_rejected, 0) AS rows_loaded",
        )
        result = store_units(warehouse, draft, delivery, outcomes, skip_faulty=True)
        draft.replayable.append(draft.reports[-1])
        return result


def append(
    listing: DataFrame,
    warehouse: Warehouse,
    rules: LoadRules,
    *,
    evolution: Evolution = Evolution.NONE,
    marks: Mapping[str, int] | None = None,
) -> LoadResult:
    """Append a delivery to the warehouse, creating tables for new versions.

    A unit fails as ``new_column`` if it has a column that ``evolution`` does not allow its table to
    add. With ``Evolution.SIDE_BY_SIDE``, conflicting types are both stored, and unversioned
    archives are only reported. ``marks`` are committed in the same transaction as the rows.
    """
    with open_delivery(listing, rules) as delivery, warehouse.change() as draft:
        prepare_tables(draft, delivery, evolution)
        draft.marks.update(marks or {})
        stored_types = lookup_map(
            "version_table",
            {name: table.fields for name, table in draft.tables.items()},
        )
        has_new_column = f"""exists(arrays_zip(header, field_types),
            field -> field.field_types <> 'binary' AND {stored_types}[field.header] IS NULL)"""
        status_if_valid = f"if({has_new_column}, 'new_column', 'loaded')"
        return validate_and_store(warehouse, draft, delivery, status_if_valid)


def refresh_in_waves(
    listing: DataFrame,
    warehouse: Warehouse,
    rules: LoadRules,
    run_id: str,
    *,
    min_waves: int = 1,
    stop_after: int | None = None,
) -> bool:
    """Run a resumable refresh that commits in waves, so an interruption loses at most one wave.

    Rerunning with the same ``run_id`` loads the units missing from the ledger and retries failed
    units whose archive has since changed. ``stop_after`` limits the number of waves to run.
    Returns whether the whole delivery has been processed.
    """
    marks = {f"refresh of {name}": run_id for name in rules.parents}
    with open_delivery(listing, rules) as delivery:
        with warehouse.change() as draft:
            if not marks.items() <= draft.marks.items():
                draft.purge(rules.parents)
            prepare_tables(draft, delivery, Evolution.WIDEN)
            draft.marks.update(marks)
        is_processed = F.expr("""done.path = unit.path AND done.manifest = unit.manifest
            AND (done.status = 'loaded' OR done.modified_at = unit.modified_at)""")
        pending = delivery.catalogue.alias("unit").join(
            warehouse.ledger().alias("done"), is_processed, "left_anti"
        )
        pending, metrics = delivery.scratch.measure(
            pending, "pending", n_units="count(1)", **VOLUME_AGGS
        )
        n_waves = min(
            max(math.ceil(metrics["n_bytes"] / WAVE_BYTES), min_waves),
            metrics["n_units"],
        )
        for wave in range(n_waves):
            if wave == stop_after:
                return False
            wave_filter = f"pmod(xxhash64(path, manifest), {n_waves}) = {wave}"
            wave_delivery = delivery.narrowed(pending.filter(wave_filter))
            with warehouse.change() as draft:
                validate_and_store(warehouse, draft, wave_delivery)
    return True


def keep_latest(
    listing: DataFrame, warehouse: Warehouse, rules: LoadRules
) -> LoadResult:
    """Load a delivery, keeping only the latest valid unit per app and table across all deliveries.

    Valid units that are not the latest are reported as ``superseded``.
    """
    dedup_key = ["app", "table_name"]
    with open_delivery(listing, rules) as delivery, warehouse.change() as draft:
        prepare_tables(draft, delivery, Evolution.WIDEN)
        units = delivery.scratch.keep(delivery.validate(), "units")
        loaded_units = warehouse.ledger().filter("rows_loaded > 0 OR status = 'loaded'")
        incoming = units.filter("defect IS NULL").selectExpr(
            *dedup_key, f"{RECENCY_ORDER} AS offered"
        )
        existing = loaded_units.selectExpr(*dedup_key, f"{RECENCY_ORDER} AS held")
        latest_units = (
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy(*dedup_key)
            .agg(*aliased_columns(offered="max(offered)", held="max(held)"))
            .filter("offered > held OR held IS NULL")
            .selectExpr(
                *dedup_key, "offered.path", "offered.manifest", "true AS is_newest"
            )
        )
        outdated_keys = loaded_units.join(
            latest_units, dedup_key, "left_semi"
        ).selectExpr(*LINEAGE_EXPRS)
        delete_matching_rows(warehouse, draft.tables.values(), outdated_keys)
        units = units.join(latest_units.drop(*dedup_key), list(UNIT_KEY), "left")
        outcomes = with_outcome(units, "if(is_newest, 'loaded', 'superseded')")
        return store_units(warehouse, draft, delivery, outcomes)
