"""Small synthetic corpora for tests."""

import random

SYLLABLES = [
    "an",
    "ber",
    "co",
    "dé",
    "el",
    "fu",
    "gor",
    "hi",
    "in",
    "jo",
    "ka",
    "lü",
    "the",
    "ing",
]
# Column names the operators use internally, filled with dummy values to expose name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "spans",
    "score",
    "ids",
    "node",
    "label",
    "key",
    "offset",
    "range",
    "cut",
    "document",
)


def generate_text(seed, n_words):
    """Generate deterministic sentences with `n_words` synthetic words in total."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + ("." if rng.random() < 0.08 else "")
        for _ in range(n_words)
    )


def make_documents_df(spark, rows, partitions=3):
    """Create a DataFrame of (doc_id, text) rows or texts numbered from 0, plus CONFLICTING_COLUMNS."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        partitions
    )
    return docs_df.selectExpr(
        "*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "one"),
    (None, generate_text("no id", 90)),
    (None, None),
    (904, generate_text("twice", 120)),
    (904, generate_text("twice", 120)),
    (905, generate_text("same id", 100)),
    (905, generate_text("other text", 100)),
    (906, "数据 管道。😀 é   ﻿\x00 end"),
    (-(2**63), generate_text("long", 40_000)),
    (2**63 - 1, "a" * 30_000),
]


def to_sorted_tuples(rows):
    """Convert rows to sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
