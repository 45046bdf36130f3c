"""Literal substring search for a table of terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.scaling.joins import skew_join
from raidmeter.scaling.limits import INLINE_TERMS
from raidmeter.scaling.repeats import build_line_bitmaps
from raidmeter.scaling.scratch import checkpoint_with_stats


class TermMatcher:
    """Finds which of the ``terms`` (``term_id``, ``term``) each text contains.

    There are no wildcards. Nulls never match, and the empty term matches any non-null text.
    A short term list, the usual case, is inlined into the scan. A long one is joined, so each
    term is checked only against texts that contain its first three characters.
    """

    def __init__(self, terms: DataFrame):
        self._terms = terms.where("term IS NOT NULL").select("term_id", "term")
        limit = INLINE_TERMS.of(terms.sparkSession)
        first_terms = self._terms.take(limit + 1)
        self._inline = first_terms if len(first_terms) <= limit else None

    def matches(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return each row once per term found in ``text_col``, with the matching ``term_id``."""
        if self._inline is None:
            return self._join_terms(df, text_col)
        # Encode terms as hex literals so that they never need SQL escaping.
        matches_sql = ", ".join(
            f"IF(contains({text_col}, string(X'{term.encode().hex()}')), {term_id:d}L, NULL)"
            for term_id, term in self._inline
        )
        term_id_sql = f"explode(CAST(array({matches_sql}) AS ARRAY<BIGINT>)) AS term_id"
        return df.selectExpr("*", term_id_sql).where("term_id IS NOT NULL")

    def _join_terms(self, df: DataFrame, text_col: str) -> DataFrame:
        char_ngrams_sql = """array_distinct(flatten(transform(chars, (c, i) -> array(
            '', c, c || get(chars, i + 1), c || get(chars, i + 1) || get(chars, i + 2)))))"""
        with_join_key = df.selectExpr(
            "*", f"split({text_col}, '') AS chars"
        ).selectExpr(*df.columns, f"explode({char_ngrams_sql}) AS anchor")
        terms = checkpoint_with_stats(
            self._terms.selectExpr("*", "left(term, 3) AS anchor")
        )
        candidates = skew_join(with_join_key, terms, ["anchor"])
        return candidates.where(f"contains({text_col}, term)").select(
            *df.columns, "term_id"
        )

    def count_lines(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Count matching lines as ``n_lines`` per ``term_id``, log and ``keys``, ignoring duplicates."""
        bitmaps = build_line_bitmaps(self.matches(lines, "line"), ["term_id", *keys])
        return bitmaps.groupBy("term_id", "log_id", *keys).agg(
            F.expr("sum(bit_count(bits)) AS n_lines")
        )


def count_term_matches(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the lines and logs that contain each term."""
    per_log = TermMatcher(terms).count_lines(lines)
    counts = per_log.groupBy("term_id").agg(
        F.expr("sum(n_lines) AS n_lines"), F.expr("count(*) AS n_logs")
    )
    return terms.join(counts, "term_id", "left").fillna(0, ["n_lines", "n_logs"])


def match_watched_actors(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each row once per ``watch_id`` whose ``fragment`` appears in the actor's name.

    Matching is case-insensitive. Empty fragments never match.
    """
    fragments = watchlist.where("fragment <> ''").selectExpr(
        "watch_id AS term_id", "lower(fragment) AS term"
    )
    matches = TermMatcher(fragments).matches(
        df.selectExpr("*", "lower(actor) AS name"), "name"
    )
    return matches.selectExpr(*df.columns, "term_id AS watch_id")
