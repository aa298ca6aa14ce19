"""Small synthetic text corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ne su tra vé ön ßa ñu qui zo the of 語 ры".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "  leading and trailing   ",
    "nul\x00byte and\xa0no-break\u2003spaces\x1c\x85here",
    "ÉCOLE école e\u0301cole J\u030c. İ, ΟΔΟΣ. \u0958.",
    "emoji 👩‍👩‍👧 and 日本語のテキスト。한국어",
    "▁ a literal ▁▁ low block▁",
    "<s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|>, a<|startoftext|>.",
    "it's 3.14, they'll say.., A.B,C 1,000.",
    " " * 70 + "x" + " " * 33,
    "a" * 700,
    "ab" * 300,
    "line;\r\nline\r\r\r\n\ufeff\ufffd",
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate text from synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word replacements to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(1, rng.random())
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return rows_of(spark, list(enumerate(texts)))


def rows_of(
    spark: SparkSession, rows: list[tuple], schema="doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    return spark.createDataFrame(rows, schema).coalesce(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values in ``doc_id`` order, as scalars for one column or tuples for several."""
    rows = sorted(
        df.collect(), key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )
    values = [tuple(row[name] for name in columns) for row in rows]
    return values if len(columns) > 1 else [value for (value,) in values]
