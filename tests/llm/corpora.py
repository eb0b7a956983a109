"""Edge-case texts and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  Two\nWORDS ",
    "no\N{NO-BREAK SPACE}break\x1cseparator\x00nul",
    "İstanbul ÉCOLE straße 東京都 🫠 e\N{COMBINING ACUTE ACCENT}",
    "12345 !!! ¶",
    "long " * 60_000,
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id` and `text`, with a dummy column for each name in `clashing`."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns(dict.fromkeys(clashing.split(), F.lit("extra")))


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(query).fetchall()


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def brute_force_components(
    ids: Sequence[int | None], has_edge
) -> list[tuple[int | None, int | None, int]]:
    """Return (id, smallest id in its connected component, degree) per row. `has_edge` takes two row indices."""
    neighbours = [
        [b for b in range(len(ids)) if a != b and has_edge(a, b)]
        for a in range(len(ids))
    ]
    component_ids, previous_ids = list(ids), None
    while component_ids != previous_ids:
        previous_ids = list(component_ids)
        for node, adjacent in enumerate(neighbours):
            component_ids[node] = min(
                component_ids[other] for other in [node, *adjacent]
            )
    return list(zip(ids, component_ids, map(len, neighbours), strict=True))
