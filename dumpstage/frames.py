"""Small DataFrame helpers shared by all layers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_METADATA_ROWS = 500_000
MAX_CONCURRENT_JOBS = 16


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword argument name."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that they are evaluated once, however often they are referenced.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not inline generator output, so the values go through single-element arrays.
    """
    if len(expressions) == 1:
        ((name, sql),) = expressions.items()
        return df.selectExpr("*", f"explode(array({sql})) AS {name}")
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def all_not_null(columns: Iterable[str]) -> str:
    """Build a SQL predicate that checks that all of the columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping the plan depth logarithmic."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large if it has no statistics."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def collect_metadata(
    df: DataFrame, description: str, bound: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect settings or table definitions. Raises rather than truncates above ``bound`` rows."""
    rows = df.take(bound + 1)
    if len(rows) > bound:
        raise ValueError(f"more than {bound} {description}")
    return rows


def create_metadata_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or table definitions whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small tables share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
