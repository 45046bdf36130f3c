"""Detect benchmark contamination in training documents using a phrase index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.llm.corpus import let
from raidmeter.llm.phrase_index import INDEXED_WORDS, PhraseIndex
from raidmeter.llm.staging import stage
from raidmeter.scaling.scratch import create_temporary_folder


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_overlap_ratio: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Run ``find_contamination_in_index`` on a temporary index that is deleted afterwards.

    Null or empty texts have no words, and long texts are not truncated. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the maximum text. Other columns are
    ignored. Empty input returns an empty result.
    """
    with create_temporary_folder(docs.sparkSession, "phrase-index") as temp_dir:
        index = PhraseIndex.build(docs, f"{temp_dir}/postings")
        return stage(
            find_contamination_in_index(
                index, benchmark, ngram_size, min_overlap_ratio, slop
            )
        )


def find_contamination_in_index(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_overlap_ratio: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Searches for every n-gram of ``ngram_size`` words in an item, or the whole item if it is shorter.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match), the sorted
    matching ``item_ids``, and ``contaminated``, which is true if ``n_hit`` is positive and at least
    ``min_overlap_ratio * n_words``. With ``slop``, hits are the positions the exact phrase would
    occupy.

    Items without words and empty benchmarks match nothing. Texts that share an id are attributed to
    the same item. Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    starts_sql = f"sequence(1, greatest(size(words) - {ngram_size:d} + 1, 1))"
    ngrams_sql = let(
        "words",
        INDEXED_WORDS,
        f"transform({starts_sql}, i -> slice(words, i, {ngram_size:d}))",
    )
    ngrams = stage(
        benchmark.select("item_id", "text")
        .selectExpr("item_id", f"explode({ngrams_sql}) AS words")
        .withColumn("phrase_id", F.xxhash64("words"))
        .where("size(words) > 0")
        .distinct()
    )
    matches = index.search(ngrams.select("phrase_id", "words").distinct(), slop)
    hit_positions = (
        matches.selectExpr(
            "doc_id", "explode(sequence(start, start + n_words - 1)) AS position"
        )
        .groupBy("doc_id")
        .agg(F.expr("collect_set(position) AS hits"))
    )
    matched_items = (
        matches.select("doc_id", "phrase_id")
        .distinct()
        .join(ngrams, "phrase_id")
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_set(item_id)) AS item_ids"))
    )
    in_bounds_hits_sql = "filter(hits, position -> position BETWEEN 0 AND n_words - 1)"
    return (
        index.lengths()
        .join(hit_positions, "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            f"coalesce(array_size({in_bounds_hits_sql}), 0L) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND n_hit >= {min_overlap_ratio:.6f}BD * n_words"),
        )
    )
