"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import create_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "rank",
    "copies",
    "kept",
    "size",
    "score",
    "content",
    "terms",
    "spans",
    "ids",
    "a.b",
]


def random_words(n_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    syllables = "ka lo mi ter an und sch é ra pen ist ou the re in".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(n_words: int, seed: object) -> str:
    return " ".join(random_words(n_words, seed))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with unique words."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows covering nulls, empty and very long text, and duplicate rows and ids."""
    shared_text = random_text(80, "shared")
    return [
        (1, shared_text, "web"),
        (1, shared_text, "web"),
        (2, shared_text.replace(" ", " \t\n", 3), None),
        (3, None, "web"),
        (4, "", "books"),
        (5, " \r\n", None),
        (6, random_text(60_000, "long"), "books"),
        (7, "naïve 😀 text\u00a0with\u2003wide \x00 spaces", "web"),
        (7, random_text(30, "reused"), "code"),
        (-8, "One", "code"),
        (2**62, "x" * 3000, "web"),
        (None, shared_text, "books"),
        (None, random_text(50, "unnamed"), None),
    ]


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns that exercise column name collisions."""
    docs = create_df(
        spark, "doc_id long, text string, source string", rows
    ).repartition(n_partitions)
    return docs.withColumns(
        {"n_chars": length("text")} | {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
