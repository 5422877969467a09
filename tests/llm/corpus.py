"""Small synthetic test documents and shared pure-Python reference implementations."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonewatch.session import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "node",
    "key",
    "size",
    "score",
    "ids",
    "kept_0",
    "sent_0",
    "a.b",
    "c`d",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two words,\r\nand ÉÜ ΣΑΣ 漢字 🙂\n\n",
    "nul\x00byte ▁ mark▁▁ ﻿� <s> </s> <0x41>",
    "x" * 5_000,
    " ".join(f"w{i % 977}" for i in range(30_000)),
]


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWERCASE_TABLE)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = create_literal_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def reference_components(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the smallest non-null id in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for row in list(components[dst]):
                components[row] = components[src]
    return [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
