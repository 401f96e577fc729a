"""Helpers for generating small test corpora. All words and documents are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()
FUNCTION_WORDS = "the of and to in a is it".split()
# Column names that the operators use internally.
CLASHING_NAMES = (
    "id row key size count score digest fingerprint start offset number copies kept bucket term part verdict toxic"
).split()


def random_word(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(FUNCTION_WORDS)
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))


def random_sentence(rng: random.Random) -> str:
    return (
        " ".join(random_word(rng) for _ in range(rng.randint(4, 14))).capitalize() + "."
    )


def random_text(rng: random.Random, n_sentences: int) -> str:
    return " ".join(random_sentence(rng) for _ in range(n_sentences))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns to check that operators handle name collisions."""
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null ids, a duplicate row and a duplicate id."""
    rng = random.Random(first_id)
    duplicate_row = (first_id + 4, random_text(rng, 6))
    texts = [None, "", " \t\n", random_text(rng, 9_000)]
    null_id_rows = [(None, random_text(rng, 6)), (None, None)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *null_id_rows,
        *((first_id + 5, random_text(rng, 6)) for _ in range(2)),
    ]
