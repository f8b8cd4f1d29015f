"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from txnscore.runtime import create_small_dataframe

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "spans",
    "position",
    "count",
    "found",
    "root",
    "length",
    "a.b",
)

# Covers nulls, blank texts, a duplicate row, an id with two texts, null ids, and non-ASCII letters and whitespace.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "Twice the very same row"),
    (904, "Twice the very same row"),
    (904, "Another text under that id"),
    (None, "A text without an id"),
    (None, None),
    (-7, "École ÉCOLE\u00a0école 未知の 言葉\u2003\U0001f600 İ\x00x\x1cy"),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(spark, rows, n_partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding each conflicting column with its name as the value."""
    ddl = ", ".join(
        [
            "doc_id bigint, text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return create_small_dataframe(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], ddl
    ).repartition(n_partitions)


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the smallest id in each row's connected component, with edges defined by ``has_edge(i, j)``."""
    components: list[set[int]] = []
    for row in range(len(ids)):
        adjacent = [
            component
            for component in components
            if any(has_edge(row, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{row}.union(*adjacent)]
    component_ids = {
        row: min({ids[member] for member in component} - {None}, default=None)
        for component in components
        for row in component
    }
    return [component_ids[row] for row in range(len(ids))]
