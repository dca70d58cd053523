"""Streaming ingestion and schema drift monitoring for incoming dumps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dumpstage.frames import aliased_columns
from dumpstage.operators.catalogue import IS_UNIT, build_catalogue, find_archives
from dumpstage.operators.loads import append
from dumpstage.operators.schemas import Evolution
from dumpstage.plans.inputs import (
    MAIN_FOLDER,
    LATE_FOLDER,
    resolve_target_folder,
    open_warehouse,
)
from dumpstage.settings import LoadRules
from dumpstage.sources.archives import with_members
from dumpstage.sources.tables import filter_by_folders, read_rules
from dumpstage.storage.keyed import KeyedTable
from dumpstage.storage.warehouse import Warehouse
from dumpstage.streaming.runtime import (
    make_upsert_writer,
    make_idempotent_writer,
    replay_as_stream,
    start,
)

_COLUMN_KEY = ("version_table", "column_name", "target_type")
_COLUMN_REGISTRY_MERGES = {
    "n_units": "sum(n_units)",
    "first": "min(first)",
    "last_seen": "max(last_seen)",
}


def start_ingest(
    listing_df: DataFrame,
    warehouse: Warehouse,
    rules: LoadRules,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming dump exactly once, creating version tables and evolving their schemas.

    Bad input never fails the stream. Load failures are recorded in the warehouse ledger, and a
    column with a conflicting type is stored alongside the original as ``<column> as <type>``.
    """

    def write_batch(batch_df: DataFrame, marks: Mapping[str, int]) -> None:
        append(
            batch_df, warehouse, rules, evolution=Evolution.SIDE_BY_SIDE, marks=marks
        )

    writer = make_idempotent_writer(
        listing_df, lambda: warehouse.registry().marks, write_batch
    )
    return start(
        warehouse.spark, writer, f"{warehouse.root}/checkpoint", trigger_interval
    )


def stream_ingest_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: Sequence[str] = (MAIN_FOLDER, LATE_FOLDER),
    target: str | None = None,
) -> DataFrame:
    """Ingest dumps as a stream, then count loaded units, failed units and rows per version table."""
    warehouse = open_warehouse(spark, target)
    listing_df = filter_by_folders(
        replay_as_stream(spark, data_dir, "dump_files", warehouse.root), *folders
    )
    start_ingest(listing_df, warehouse, read_rules(spark, data_dir)).awaitTermination()
    unit_counts_df = (
        warehouse.ledger()
        .filter(IS_UNIT)
        .groupBy("version_table")
        .agg(
            *aliased_columns(
                n_loaded_units="count_if(status = 'loaded')",
                n_failed_units="count_if(status <> 'loaded')",
            )
        )
    )
    return unit_counts_df.join(
        warehouse.row_counts().drop("table_name"), "version_table", "left"
    ).fillna(0)


def open_column_registry(spark: SparkSession, target: str) -> KeyedTable:
    """Open the table maintained by ``start_schema_watch``."""
    return KeyedTable(spark, f"{target}/table", _COLUMN_KEY, _COLUMN_REGISTRY_MERGES)


def start_schema_watch(
    listing_df: DataFrame,
    rules: LoadRules,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Record every column declared in an incoming manifest that is not in its parent schema."""

    def extract_extra_columns(batch_df: DataFrame) -> DataFrame:
        archives_df = with_members(
            find_archives(batch_df, rules.format), rules.format, rules.parents
        )
        units_df = build_catalogue(archives_df, rules)
        return units_df.selectExpr(
            "*", "inline(filter(columns, c -> NOT c.is_inherited))"
        ).selectExpr(
            *_COLUMN_KEY,
            "1L AS n_units",
            "struct(modified_at, path) AS first",
            "modified_at AS last_seen",
        )

    writer = make_upsert_writer(
        open_column_registry(listing_df.sparkSession, target),
        listing_df,
        extract_extra_columns,
    )
    return start(
        listing_df.sparkSession, writer, f"{target}/checkpoint", trigger_interval
    )


def stream_schema_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: Sequence[str] = (MAIN_FOLDER, LATE_FOLDER),
    target: str | None = None,
) -> DataFrame:
    """Track the columns not in the parent schemas, with when and where each was first seen."""
    target = resolve_target_folder(spark, target, "column register")
    listing_df = filter_by_folders(
        replay_as_stream(spark, data_dir, "dump_files", target), *folders
    )
    start_schema_watch(
        listing_df, read_rules(spark, data_dir), target
    ).awaitTermination()
    column_registry_df = open_column_registry(spark, target).read()
    return column_registry_df.selectExpr(
        *_COLUMN_KEY,
        "n_units",
        "first.modified_at AS first_seen",
        "last_seen",
        "first.path AS first_path",
    )
