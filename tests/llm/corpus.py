"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    *(
        "row",
        "document",
        "host",
        "kept",
        "carried",
        "hash",
        "start",
        "removed",
        "spans",
        "value",
    ),
    *(
        "position",
        "serial",
        "root",
        "anchor",
        "tokens",
        "size",
        "length",
        "_slice",
        "a.b",
        "c`d",
    ),
)

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\r\n\x0b\x0c",
        "one",
        "One  TWO\tthree\n",
        "\x00",
        "é" * 3000,
    ),
    *(
        "a\u00a0b \u2003 c\u3000 d\u0085 e",
        "İstanbul \u212a ẞ",
        "😀 😀 😀 😀 😀",
        "x\r\nx\r\nx",
    ),
)


def generate_text(seed: int, n_words: int, per_line: int = 12) -> str:
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (
            doc_id,
            text,
            None,
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return create_local_df(spark, full_rows, SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_extra_columns_preserved(rows: list, docs: DataFrame) -> None:
    assert rows and all(list(row.asDict()) == docs.columns for row in rows)
    assert all(row[name] == name for row in rows for name in CLASHING_NAMES)
