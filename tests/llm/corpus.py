"""Small synthetic corpora and plain Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two Words  ",
    "\n\nÉCOLE école İstanbul K ß ẞ \x00 \x1c \x85 \xa0 \u2003 \u3000 end\n",
    "😀 𝒳 日本語の文章 😀😀 it's   we'll  \n \n",
    "a a a a a a a",
    "x" * 5000,
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "etaoinshrdlu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or intermediate columns.

    Also add one column whose name requires escaping.
    """
    return df.withColumns({name: F.lit("mine") for name in (*names, "a.b `c`")})


def query_documents(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def compute_expected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    neighbors = {node: set() for node in ids}
    for left, right in edges:
        neighbors[left].add(right)
        neighbors[right].add(left)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = root
                stack += neighbors[current]
    return {node: (len(neighbors[node]), component_ids[node]) for node in ids}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
