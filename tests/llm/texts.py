"""Synthetic documents and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugewell.sources.storage import create_small_df

# Column names the operators use themselves; added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "score kept count key start end ids n_words label digest fingerprint set identity row leads shard draw content "
    "node root host path rule verdict address payload sha1 holder lang_pred prediction measured _salt"
)

Row = tuple[int | None, str | None]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra so ti ve zu"
) -> str:
    """Generate random pseudo-words, determined by the seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[Row]:
    """Return rows with null, empty, blank, unusual and very long texts, duplicate rows, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "x",
        "two words",
        "12345 67890 !!!",
        "nul\x00byte nul\x00 nul and\u00a0no-break\u2003spaces \u00a0x \u2028 y\x1c z \x85",
        "Ünïcödé İ ß 漢字かな 🙂👩‍👩‍👧 e\u0301 it's we'll <|endoftext|>",
        "a a a a a a\na a a a a a\n\n  \n\na a a a a a\r\n  ",
        "w" * 70_000 + " " + "🙂-" * 20_000,
        " " * 40_000 + "end",
        generate_text(1, 110_000),
    ]
    duplicate_row = (first_id - 1, generate_text(2, 60))
    id_edge_cases = [
        duplicate_row,
        duplicate_row,
        (first_id - 1, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (None, None),
    ]
    return [*enumerate(texts, first_id), *id_edge_cases]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMN_NAMES.split()
            if name not in df.columns
        }
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from tuples and add all the conflicting columns."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return with_conflicting_columns(
        create_small_df(spark, [dict(zip(column_names, row)) for row in rows], schema)
    )


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def get_min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
