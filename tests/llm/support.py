"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa

from macroledger.llm.ragged import Ragged

# Names the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "key",
    "id",
    "variant",
    "line",
    "size",
    "content",
    "node",
    "first",
    "entry",
    "digest",
    "locator",
    "score",
    "spans",
    "kept",
    "host",
    "rule",
    "matches",
    "token_ids",
    "count",
    "_found",
    "_result",
    "_stays",
    "_salt",
    "_hits",
    "_winner",
    "_locator",
    "_metadata",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with short frequent words and longer rare ones."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "an", "to", "is"])
        return "".join(
            rng.choice("bdfklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    return " ".join(
        generate_word() + ("." if rng.random() < 0.1 else "") for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return null, empty, blank, non-ASCII and very long texts, with null or negative ids and duplicate ids and rows."""
    shared_text = generate_text(1, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, shared_text),
        (4, shared_text),
        (5, f"{generate_text(2, 30)}\n{shared_text}"),
        (5, generate_text(3, 30)),
        (None, shared_text),
        (None, None),
        (None, generate_text(4, 25)),
        (-7, "Ünï 漢字 🙂 \x00 ÉTÉ " * 9),
        (2**62, f"{generate_text(5, 60_000)}\n{shared_text}"),
    ]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with three partitions from the rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


def with_clashing_columns(df):
    """Add each column in `CLASHING_COLUMNS`, with its own name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in CLASHING_COLUMNS))


def assert_other_columns_kept(rows, *replaced):
    """Assert that the clashing columns are unchanged, except those the operator replaces."""
    assert rows and all(
        row[name] == name
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in replaced
    )


def to_multiset(rows, *columns) -> Counter:
    """Convert collected rows to a multiset of tuples of the given columns."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def to_ragged(texts: list) -> Ragged:
    """Convert texts to the ragged byte array that a task receives."""
    return Ragged.from_binary(pa.array(texts, pa.binary()))
