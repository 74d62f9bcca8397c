"""Synthetic documents and pure-Python reference implementations for testing the operators."""

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row key ticket count copy copies rank bucket block weight label score clauses kept mask"
    " text_hash fingerprint latent payload content original spans phrase word found n_words a.b"
).split()


def make_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Build a (doc_id, text, source) DataFrame with extra columns to expose name collisions."""
    return with_colliding_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def assert_extra_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, result_rows: list
) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == "extra" for row in result_rows for name in COLLIDING_COLUMNS
    )


def generate_words(seed: object, n_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(10**7)}" for _ in range(n_words)]


def replace_random_words(
    words: list[str], seed: object, n_replacements: int
) -> list[str]:
    positions = random.Random(str(seed)).sample(range(len(words)), n_replacements)
    return [
        f"edit{seed}-{i}" if i in positions else word for i, word in enumerate(words)
    ]


def generate_templated_page(seed: object, n_values: int = 50) -> list[str]:
    """Generate a 300-word page from a fixed template with 16 fields of cardinality ``n_values``."""
    rng = random.Random(str(seed))
    words = generate_words("form", 300)
    for field in range(16):
        words[9 + 18 * field] = f"field{field}-{rng.randrange(n_values)}"
    return words


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text or ""))
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def reassemble_documents(sequences: Iterable[Row]) -> Counter:
    """Reassemble each packed document copy from its chunks and count (doc_id, content) pairs."""
    chunks_by_copy = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row.token_start):
        content = tuple(row.content) if isinstance(row.content, list) else row.content
        chunks_by_copy[row.doc_id, row["copy"]].append(content)
    return Counter(
        (doc_id, reduce(add, chunks)) for (doc_id, _), chunks in chunks_by_copy.items()
    )
