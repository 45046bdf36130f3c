"""Corpus table access, and the document and label normalisation shared by all operators."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.sources.tables import table_path

# Listing characters individually enables a regex table lookup; ranges are tested sequentially.
_ASCII_DELIMITERS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if not (chr(code).islower() or chr(code).isdigit())
)

# SQL regex literals that match a word. Words are delimited either by ASCII whitespace or by any
# ASCII character other than lowercase letters and digits.
NON_WHITESPACE_PATTERN = r"r'[^\x20\x09-\x0D]+'"
ALNUM_WORD_PATTERN = f"r'[^{_ASCII_DELIMITERS}]+'"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark`` from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop null keys and deduplicate by ``key``, keeping the row with the maximum ``content_column``.

    The duplicate check reads only the key column, so a table without duplicates is not shuffled.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).agg(F.expr("count(*) AS n_rows")).where("n_rows > 1").isEmpty():
        return df
    row_structs = df.select(F.struct("*").alias("row"))
    max_row = F.expr(f"max_by(row, struct(row.{content_column}, to_json(row))) AS row")
    return row_structs.groupBy(f"row.{key}").agg(max_row).select("row.*")


def documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` and apply ``deduplicate_by_id``. Null text becomes empty."""
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(CAST(text AS STRING), '') AS text"
    )
    return deduplicate_by_id(texts)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow table, unique on ``doc_id``, using a shuffle hash join to avoid sorting text."""
    return docs.join(annotations.hint("shuffle_hash"), "doc_id", how)


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    return (
        labels.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", f"boolean({column}) AS label"
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("min(label) AS label"), F.expr("min(label) = max(label) AS agreed"))
        .where("agreed")
        .drop("agreed")
    )


def sample_by_hash(ids: DataFrame, n_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``n_rows`` rows, based on a hash of ``doc_id``."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_rows)


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases A-Z only, using the much faster ``lower`` for pure ASCII text."""
    translate_sql = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translate_sql})"


def split_words(text: str, pattern: str = NON_WHITESPACE_PATTERN) -> str:
    """Return SQL that splits ``text`` into an array of words."""
    return f"regexp_extract_all({text}, {pattern}, 0)"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    A plain column is not enough: the optimizer may inline it into a lambda, where it would be
    re-evaluated for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
