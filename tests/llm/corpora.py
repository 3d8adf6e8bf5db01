"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wardrisk.llm.frames import WORD
from wardrisk.sources.tables import create_small_table

# Covers null, empty and blank text, all ASCII whitespace, Unicode whitespace, and 2- to 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a\tb\x0bc\x0cd\re f",
    "x\u00a0y\u2003z\u0085",
]
EDGE_CASE_TEXTS += ["Ünï 漢字 😀 İ\n\n😀\n", "\x00 \x00"]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_small_table(spark, enumerate(texts), "doc_id long, text string")


def prose(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"w{rng.randrange(10**6)}"
    return " ".join(tokens)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns ordered by ``doc_id``, as plain values for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def reference_component_labels(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
