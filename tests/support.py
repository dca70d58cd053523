"""Test helpers for comparing results and building small inputs."""

import io
import json
import math
import zipfile
from importlib import resources
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dumpstage.sources.tables import SCHEMAS


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    df = df.selectExpr(*columns) if columns else df
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows):
    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates.

    Row order is ignored, and floats are compared with a small relative tolerance.
    """
    actual = collect_sorted_rows(df)
    expected = sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_glob)).to_view(path.stem)
    return connection


def read_job_sql(job):
    package = job.__module__.rpartition(".")[0]
    return (resources.files(package) / "sql" / f"{job.__name__}.sql").read_text()


def assert_matches_sql(df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def write_tables(folder, **tables):
    """Write input tables to Parquet from lists of dicts. Omitted tables are written empty.

    Requires an active SparkSession.
    """
    for name, ddl in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def manifest(**columns):
    return json.dumps(
        [{"column_name": name, "column_type": dtype} for name, dtype in columns.items()]
    )


def build_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from a mapping of member name to content. Strings are encoded as Latin-1."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(
                name, data.encode("latin-1") if isinstance(data, str) else data
            )
    return buffer.getvalue()


def write_files(folder, files):
    """Write files from a mapping of file name to either raw bytes or a dict of ZIP members."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            build_zip(content) if isinstance(content, dict) else content
        )
    return folder
