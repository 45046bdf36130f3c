"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

The join uses prefix filtering: under any global shingle ordering, two sufficiently similar sets
must share a shingle within their *prefixes*. Since this holds for every ordering, candidate pairs
are filtered under several before their full sets are compared:

1. Shingles unique to one document first. Most documents have enough of these to fill the prefix,
   which can be proven by counting only a fraction of the hash range.
2. Rarest shingles first. The remaining documents are joined on their prefixes in this ordering.
3. Independent random orderings. Each candidate pair's prefixes must overlap in all of them.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.llm.corpus import (
    ascii_lower,
    documents,
    join_annotations,
    let,
    split_words,
)
from raidmeter.llm.linking import PairVerifier, every_link, linked_groups
from raidmeter.llm.staging import join_aggregate, stage, staged

# Fraction of the hash range to sample, as a multiple of the ratio of prefix size to set size.
_COUNTED_PER_PREFIX = Fraction(8, 5)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_random_orders: int = 2,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the component) for
    each document. Two documents are connected if the Jaccard similarity of their shingle sets is at
    least ``threshold``. Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle.

    Null texts and texts without words have an empty set and match nothing. Long texts are not
    truncated. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    maximum text. Other columns are ignored. Empty input returns an empty result.
    ``n_random_orders`` affects only performance.
    """
    prefiltered, components = _similarity_join(
        docs, shingle_words, threshold, n_random_orders, linked_groups
    )
    return prefiltered.join(components, "id", "left").selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(group_id, id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_random_orders: int = 2,
) -> DataFrame:
    """Return the edges of ``find_near_duplicate_groups``: ``doc_id < other_id`` and ``similarity``.

    Exact duplicates are paired only with their canonical (minimum id) document, which represents
    them in all other pairs. Every similar pair of distinct texts is returned, so prefer
    ``find_near_duplicate_groups`` when a text may have a very large number of near-duplicates.
    """
    prefiltered, edges = _similarity_join(
        docs, shingle_words, threshold, n_random_orders, every_link
    )
    exact_duplicates = prefiltered.where("id != doc_id").selectExpr(
        "id", "doc_id", "1D"
    )
    return edges.union(exact_duplicates).toDF("doc_id", "other_id", "similarity")


def _similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    n_orders: int,
    link_fn: Callable[[DataFrame, str, PairVerifier], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``_prefilter_sets`` on all documents and ``link_fn`` on candidate buckets."""
    if not 0 < threshold <= 1 or min(shingle_words, n_orders) < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and the counts must be positive"
        )
    docs = documents(docs)
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    prefiltered = _prefilter_sets(_build_shingle_sets(docs, shingle_words), similarity)
    candidate_sets = _build_shingle_sets(
        join_annotations(docs, prefiltered.where("is_joined"), "left_semi"),
        shingle_words,
    )
    with staged(_with_random_prefixes(candidate_sets, similarity, n_orders)) as sets:
        with staged(_bucket_by_rarest_prefix(sets, similarity)) as prefixes:
            members = stage(_prune_bucket_members(prefixes, similarity))
        verify = partial(_verified, sets, similarity)
        return prefiltered, stage(
            link_fn(members, _positional_filter_sql(similarity), verify)
        )


def _build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``doc_id`` with its distinct hashed ``shingles`` and their count as ``size``."""
    hash_sql = f"xxhash64({', '.join(f'get(words, i + {offset})' for offset in range(shingle_words))})"
    starts_sql = f"sequence(0, greatest(size(words) - {shingle_words:d}, 0))"
    distinct_hashes_sql = f"IF(size(words) = 0, array(), array_distinct(transform({starts_sql}, i -> {hash_sql})))"
    shingles_sql = let("words", split_words(ascii_lower("text")), distinct_hashes_sql)
    sets = docs.selectExpr("doc_id", f"{shingles_sql} AS shingles")
    return sets.selectExpr("*", "bigint(size(shingles)) AS size")


def _prefix_size_sql(similarity: Fraction) -> str:
    """Return SQL for a set's prefix size: the maximum number of unmatched shingles, plus one."""
    return f"int(size * {(1 - similarity).numerator} DIV {(1 - similarity).denominator} + 1)"


def _meets_threshold_sql(n_shared: str, total_size: str, similarity: Fraction) -> str:
    """Return a SQL predicate for whether an overlap of ``n_shared`` meets the Jaccard threshold."""
    numerator, denominator = similarity.as_integer_ratio()
    return f"{numerator + denominator}L * {n_shared} >= {numerator}L * ({total_size})"


def _positional_filter_sql(similarity: Fraction) -> str:
    """Return a SQL predicate for whether sets ``a`` and ``b`` can still reach the threshold.

    Assumes that the current bucket is their first shared shingle.
    """
    return _meets_threshold_sql(
        "least(a.n_left, b.n_left)", "a.size + b.size", similarity
    )


def _prefilter_sets(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``doc_id``, ``size``, the canonical ``id`` among exact duplicates, and ``is_joined``.

    ``is_joined`` marks join candidates. It is false for non-canonical duplicates and for sets with
    enough shingles unique to that document to fill the prefix.
    """
    digest_sql = "struct(xxhash64(0, shingles), xxhash64(1, shingles)) AS digest"
    hash_cutoff = int(1024 * _COUNTED_PER_PREFIX * (1 - similarity))
    sample_sql = (
        f"filter(shingles, shingle -> (shingle & 1023) <= {hash_cutoff}) AS shingles"
    )
    with staged(sets.selectExpr("doc_id", "size", digest_sql, sample_sql)) as sampled:
        unique_counts = (
            sampled.selectExpr("doc_id", "explode(shingles) AS shingle")
            .groupBy("shingle")
            .agg(F.expr("min(doc_id) AS doc_id"), F.expr("count(*) AS n_docs"))
            .where("n_docs = 1")
            .groupBy("doc_id")
            .agg(F.expr("count(*) AS n_own"))
        )
        canonical_ids = (
            sampled.where("size > 0")
            .groupBy("digest")
            .agg(F.expr("min(doc_id) AS first"))
        )
        is_candidate_sql = (
            f"doc_id <=> first AND coalesce(n_own, 0) < {_prefix_size_sql(similarity)}"
        )
        output_columns = (
            "doc_id",
            "size",
            "coalesce(first, doc_id) AS id",
            f"{is_candidate_sql} AS is_joined",
        )
        with_canonical_ids = join_aggregate(sampled, canonical_ids, "digest", "left")
        return stage(
            with_canonical_ids.join(unique_counts, "doc_id", "left").selectExpr(
                *output_columns
            )
        )


def _with_random_prefixes(
    sets: DataFrame, similarity: Fraction, n_orders: int
) -> DataFrame:
    rehashed = (
        f"transform(shingles, s -> xxhash64({seed}, s))" for seed in range(n_orders)
    )
    prefixes = (
        f"slice(sort_array({hashes}), 1, {_prefix_size_sql(similarity)})"
        for hashes in rehashed
    )
    return sets.selectExpr("*", f"array({', '.join(prefixes)}) AS prefixes")


def _bucket_by_rarest_prefix(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Assign each set to one bucket per shared shingle in its rarest-first prefix.

    ``n_left`` counts the set's shingles from that position onwards, which is an upper bound on its
    overlap with any set whose first shared shingle is that one. Sets with the lowest proportion of
    rare shingles are preferred as pivots.
    """
    postings = sets.selectExpr("doc_id", "size", "explode(shingles) AS shingle")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.expr("count(*) AS n_sets"))
        .where("n_sets > 1")
    )
    n_in_prefix_sql = (
        f"int(greatest({_prefix_size_sql(similarity)} - (size - size(shared)), 0))"
    )
    return (
        join_aggregate(postings, shared_shingles, "shingle")
        .groupBy("doc_id", "size")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(n_sets, shingle))).shingle AS shared"
            )
        )
        .selectExpr(
            "*",
            "size(shared) AS n_shared",
            f"slice(shared, 1, {n_in_prefix_sql}) AS prefix",
        )
        .selectExpr(
            "doc_id", "size", "n_shared", "posexplode(prefix) AS (place, bucket)"
        )
        .selectExpr(
            "bucket",
            "struct(doc_id AS id, size, n_shared - place AS n_left) AS item",
            "(place - n_shared) / size AS priority",
        )
    )


def _prune_bucket_members(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep members that pass the positional filter for at least one set size in their bucket.

    Each size is tested with its maximum ``n_left``. Without this pruning, sets that mostly consist
    of one common passage but fall below the threshold would all be paired with one another.
    """
    by_size = members.groupBy("bucket", "item.size").agg(
        F.expr("max(item.n_left) AS n_left")
    )
    overlap_bounds = by_size.groupBy("bucket").agg(
        F.expr("collect_list(struct(size, n_left)) AS offers")
    )
    with_bounds = join_aggregate(members, overlap_bounds, "bucket").withColumn(
        "a", F.col("item")
    )
    return with_bounds.where(
        f"exists(offers, b -> {_positional_filter_sql(similarity)})"
    ).select(members.columns)


def _verified(sets: DataFrame, similarity: Fraction, pairs: DataFrame) -> DataFrame:
    """Return the pairs that pass every random-order prefix filter and the exact Jaccard check."""

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        for side in "ba":
            df = df.join(
                sets.selectExpr(f"doc_id AS {side}", f"{column} AS of_{side}"), side
            )
        return df

    all_overlap_sql = "array_min(zip_with(of_a, of_b, (x, y) -> arrays_overlap(x, y)))"
    candidates = (
        join_both_sides(pairs, "prefixes").where(all_overlap_sql).select("a", "b")
    )
    # Use the `inline` generator so that the filter does not recompute the intersection.
    counts_sql = "struct(size(array_intersect(of_a, of_b)) AS shared, size(of_a) + size(of_b) AS sizes)"
    overlaps = join_both_sides(candidates, "shingles").selectExpr(
        "a", "b", f"inline(array({counts_sql}))"
    )
    similar_pairs = overlaps.where(_meets_threshold_sql("shared", "sizes", similarity))
    return similar_pairs.selectExpr("a", "b", "shared / (sizes - shared) AS similarity")
