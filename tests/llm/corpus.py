"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slatemill.llm.tables import SCHEMAS
from slatemill.sources.tables import table_path
from tests.support import assert_same_rows, frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "a\x00b c d",
    "ÀÉ İß 入門 🙂",
    "y" * 5000,
    "la " * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block chunk count draw epoch id identity kept position row shard size slot target weight _key _salt _section"
).split()


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = "ka lo mi ter un sa vel or ni do pe ra".split(),
) -> str:
    """Generate text from synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 4, 4])))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(rng.getrandbits(32), 2).replace(" ", "")
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text, ...) tuples, with extra columns to expose name collisions."""
    return with_conflicting_columns(frame(spark, SCHEMAS["documents"], rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    return list(enumerate(EDGE_CASE_TEXTS, first_id))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def select(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = select(sql, data_dir)
    assert_same_rows(result.select(expected.column_names), expected)
