"""Synthetic texts, DataFrame builders and reference implementations shared across tests."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.workspace import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "Ünï çödé İ K 日本語 🙂🙂",
]
EDGE_CASE_TEXTS += ["a\xa0b\x1cc\x85d\x00e", "it's\n\n  <|endoftext|> "]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "id key score kept start words bytes spans row doc rest turn places text_hash token_ids _salt".split()


def prose(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate a text of random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a three-partition DataFrame of texts, with IDs starting at 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return create_small_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or require quoting."""
    return df.withColumns(
        {name: F.lit("other") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    """Run DuckDB SQL on the named tables."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))
