"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources.tables import table_path
from tests.support import make_dataframe

# Column names the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "salt",
    "shard",
    "leader",
    "start",
    "label",
    "found",
    "odd.name",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_dataframe(spark, rows, "doc_id BIGINT, text STRING")


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add COLLIDING_COLUMNS and any extra columns, each with its own name as the value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def generate_text(seed: int, n_words: int, n_distinct: int = 5_000) -> str:
    """Generate random words, about 10% of which end with a full stop."""
    rng = random.Random(seed)
    words = (f"w{rng.randrange(n_distinct)}" for _ in range(n_words))
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using pairwise edge checks."""
    component_ids = {}
    for root in sorted(ids):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbours = [
                other
                for other in ids
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids |= dict.fromkeys(neighbours, root)
            frontier += neighbours
    return component_ids


def run_corpus_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the corpus tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings", "conversations"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()
