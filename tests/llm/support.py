"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor bucket count digest first group id kept label line lines n_rows n_words position"
    " removed row score size spans start term words"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text that is unlikely to share word n-grams with other seeds."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeéinorstu語", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def make_edge_case_rows() -> Rows:
    """Build rows with nulls, empty and long texts, unusual whitespace, and duplicate texts and IDs."""
    base_text = generate_text(1, 120)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 40_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "Ünï  cödé  x  y \x00 z \x1f\U0001f600 <|endoftext|> İΣ.",
        base_text,
        base_text,
        replace_words(base_text, 60),
        base_text.replace(" ", " \n", 30),
        f"{generate_text(4, 50)}\n{passage}\n\n---\n{generate_text(5, 50)}\n",
        f"{passage}\n---\n{generate_text(6, 30)}",
        f"{generate_text(7, 45)}\n{generate_text(7, 45)}",
        "a" * 201,
        "b" * 200,
        "ha " * 36,
        "ho " * 35,
        "tic tac toe " * 3_000,
        long_text,
        replace_words(long_text, 20_000),
        "x" * 300_000,
    ]
    duplicate_id_rows = [
        (50, generate_text(8, 80)),
        (50, generate_text(8, 80)),
        (51, "lesser"),
        (51, "more"),
        (51, None),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, base_text),
        (-7, generate_text(9, 20)),
        (2**62, passage),
    ]


def resolve_documents(rows: Rows) -> dict[int, str]:
    """Return one text per non-null document ID, ordered by ID.

    Null texts become empty strings, and duplicate IDs keep the lexicographically greatest text.
    """
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def make_df(
    spark: SparkSession, rows: list, schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to expose name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(rows, schema).coalesce(3).withColumns(extra_columns)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns from a Parquet table without Spark."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
