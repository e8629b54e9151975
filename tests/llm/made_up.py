"""Synthetic text data for tests. The nonsense words and edge-case rows are intentional."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Column names the operators use themselves, for testing name collisions.
CLASHING_NAMES = """
    score size draw copies doc values features probability prediction label weight node block row
    fingerprint id_hash host path shape template rule verdict is_bad step restart part end length
    offset sequence_id is_target is_query chunk shard vector kept col
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ß".split()


def words(draw: random.Random, count: int) -> list[str]:
    return [
        "".join(draw.choices(_SYLLABLES, k=draw.choice([1, 1, 2, 3])))
        for _ in range(count)
    ]


def prose(draw: random.Random, count: int) -> str:
    tokens = words(draw, count)
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, count, 9))
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows and ids."""
    rng = random.Random(9)
    duplicate_row = (9004, prose(rng, 40), "a")
    return [
        (9000, None, "a"),
        (9001, "", None),
        (9002, " \t\r\n\x0b\x0c", "only blanks"),
        (9003, prose(rng, 60_000), "b"),
        duplicate_row,
        duplicate_row,
        (9005, prose(rng, 30), None),
        (9005, prose(rng, 31), "b"),
        (None, prose(rng, 32), "a"),
        (None, None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit("mine")))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text, source) DataFrame with extra columns to test name collisions."""
    return with_clashing_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
