"""A positional inverted index in Parquet, built and searched using only Spark SQL functions.

The index is partitioned by document: each file holds the postings of one task's documents, sorted
by term. Building it therefore needs no shuffle, and a common word's posting list is spread across
all files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidmeter.llm.corpus import ALNUM_WORD_PATTERN, ascii_lower, documents, split_words
from raidmeter.llm.staging import stage, write_table
from raidmeter.scaling.joins import with_join_hint
from raidmeter.scaling.scratch import Measured, checkpoint_with_stats

# SQL expression that tokenizes ``text`` into the words to index.
INDEXED_WORDS = split_words(ascii_lower("text"), ALNUM_WORD_PATTERN)

_MATCH_COLUMNS = ["phrase_id", "doc_id", "start", "n_words"]


@dataclass(frozen=True)
class PhraseIndex:
    """An index whose ``postings`` hold a ``term`` (64-bit hash), ``doc_id`` and ``position`` per word.

    Every document ends with an empty-string sentinel posting, whose position is the document length.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index every word of ``documents(docs)`` and write the index to a new directory."""
        words = documents(docs).selectExpr(
            "doc_id",
            f"posexplode(concat({INDEXED_WORDS}, array(''))) AS (position, word)",
        )
        postings = words.selectExpr("xxhash64(word) AS term", "doc_id", "position")
        return cls(write_table(postings.sortWithinPartitions("term"), path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every document."""
        sentinels = self.postings.where("term = xxhash64('')")
        return sentinels.selectExpr("doc_id", "bigint(position) AS n_words")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, each with a unique ``phrase_id`` and a ``words`` array.

        Returns ``phrase_id``, ``doc_id``, ``start`` and ``n_words``. Each position of a phrase's
        rarest word, minus that word's offset, is a candidate start. It matches if every other word
        occurs within ``slop`` of its expected position, so 0 requires the exact phrase. Frequency
        ties are broken in favor of the earlier word. An empty phrase matches nothing.
        """
        terms = self._ranked_terms(phrases)
        candidates = self.postings.join(with_join_hint(terms.where("rank = 1")), "term")
        matches = candidates.withColumn("start", F.expr("position - offset")).select(
            *_MATCH_COLUMNS
        )
        matches = _intersect_postings(
            matches, terms, self.postings, slop, first_rank=2, last_rank="2"
        )
        # Few candidates match both rarest words, so the long posting lists are needed for few documents.
        candidate_postings = _filter_postings(self.postings, matches, "doc_id")
        return _intersect_postings(
            matches, terms, candidate_postings, slop, first_rank=3, last_rank="n_words"
        )

    def _ranked_terms(self, phrases: DataFrame) -> Measured:
        """Return each phrase's terms with their ``offset`` and frequency ``rank``, rarest first."""
        terms = phrases.selectExpr(
            "phrase_id", "size(words) AS n_words", "posexplode(words) AS (offset, word)"
        ).selectExpr("phrase_id", "n_words", "offset", "xxhash64(word) AS term")
        term_counts = (
            _filter_postings(self.postings, terms, "term").groupBy("term").count()
        )
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        with_counts = terms.join(term_counts, "term", "left")
        return checkpoint_with_stats(
            with_counts.withColumn("rank", F.row_number().over(frequency_window)).drop(
                "count"
            )
        )


def _filter_postings(
    postings: DataFrame, keys_df: DataFrame, join_key: str
) -> DataFrame:
    distinct_keys = checkpoint_with_stats(keys_df.select(join_key).distinct())
    return postings.join(with_join_hint(distinct_keys), join_key, "left_semi")


def _intersect_postings(
    matches: DataFrame,
    terms: Measured,
    postings: DataFrame,
    slop: int,
    *,
    first_rank: int,
    last_rank: str,
) -> DataFrame:
    """Keep the matches that have a posting within ``slop`` for every phrase term in the rank range."""
    terms = terms.where(f"rank BETWEEN {first_rank} AND {last_rank}")
    term_postings = _filter_postings(postings, terms.rows, "term")
    if slop:
        slop_positions = F.expr(
            f"explode(sequence(position - {slop:d}, position + {slop:d}))"
        )
        term_postings = term_postings.withColumn("position", slop_positions)
    confirmed = (
        matches.join(with_join_hint(terms), ["phrase_id", "n_words"])
        .withColumn("position", F.expr("start + offset"))
        .join(term_postings, ["doc_id", "position", "term"], "left_semi")
        .groupBy(*_MATCH_COLUMNS)
        .count()
        .where(f"count = {last_rank} - {first_rank} + 1")
    )
    return stage(
        confirmed.select(*_MATCH_COLUMNS).union(
            matches.where(f"n_words < {first_rank}")
        )
    )
