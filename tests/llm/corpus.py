"""Small synthetic corpora and plain Python reference implementations for the operator tests."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dumpstage.frames import create_metadata_df
from dumpstage.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc score size block node content kept spans origin first shard position head start
    n_tokens weight target matches leader cell vector payload row_no trains n_links""".split()


def random_text(n_words, seed, vocab_size=3_000):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def apply_random_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def edge_case_documents():
    """Return rows with nulls, empty, very long and non-ASCII texts, and duplicate ids and rows."""
    typical_text = random_text(150, "usual")
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "One"),
        (9005, "one"),
        (9006, "ÉCOLE école no-break 日本語 😀 nul\x00byte end"),
        (9007, random_text(60_000, "long", 50_000)),
        (9008, "z" * 30_000),
        (9009, typical_text),
        (9009, typical_text),
        (9009, random_text(120, "same id")),
        (None, typical_text),
        (None, random_text(130, "no id")),
        (None, None),
        (-(2**63), typical_text.upper()),
        (2**63 - 1, "a b " * 400),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from ``rows`` and add every column in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(create_metadata_df(spark, rows, schema))


def read_stored_rows(data_dir, table_name, *columns):
    rows = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_corpus(folder, **tables):
    """Write tables from lists of tuples; omitted ones are empty. Requires an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(
        pattern, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def min_ids_by_component(ids, edges):
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]
