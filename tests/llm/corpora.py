"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_dataframe

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "kept",
    "digest",
    "score",
    "leaks",
    "content",
    "n_bytes",
    "shard_id",
    "_hash",
    "_word",
)

Document = tuple[int | None, str | None]


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko mi tu re sa lo né vi da"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Replace `n_changes` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "12 + 34 = ?"),
    (9005, "İstanbul 🙂 \x00 日本語"),
    (9006, generate_text(9006, 30_000)),
    (9007, generate_text(9007, 90)),
    (9007, generate_text(9007, 90)),
    (9008, generate_text(9008, 90)),
    (9008, generate_text(9009, 90)),
    (None, generate_text(9008, 90)),
    (None, generate_text(9010, 90)),
    (None, None),
    (-(2**63), "lowest"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame in up to three partitions, with extra columns to test for name collisions."""
    documents_df = create_dataframe(spark, "doc_id long, text string", rows).coalesce(3)
    return documents_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def add_extra_columns(rows: Iterable[Document]) -> list[tuple]:
    """Append the extra column values that `create_documents_df` adds to each row."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
