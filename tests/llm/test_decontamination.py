"""Tests for the phrase index and benchmark contamination detection."""

from hashlib import sha256

from raidmeter.llm import queries
from raidmeter.llm.decontamination import find_contamination
from raidmeter.llm.phrase_index import PhraseIndex
from tests.llm.brute_force import compute_contamination
from tests.llm.support import collect_by_id, make_df, generate_text, read_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def collect_results(result_df) -> dict:
    return collect_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = ["the RED fox, the red fox", "the old red fox", "the very old red fox"]
    texts.append("red the red the")
    PhraseIndex.build(make_df(spark, list(enumerate(texts))), str(tmp_path / "index"))
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    phrases = [(1, ["the", "red", "fox"]), (2, ["very"]), (3, ["the", "wolf"]), (4, [])]
    phrases = spark.createDataFrame(phrases, "phrase_id INT, words ARRAY<STRING>")

    def find_matches(slop: int) -> list:
        return sorted(row[:3] for row in index.search(phrases, slop).collect())

    assert find_matches(0) == [(1, 0, 0), (1, 0, 3), (2, 2, 1)]
    assert find_matches(1) == [(1, 0, 0), (1, 0, 3), (1, 1, 1), (2, 2, 1)]


def test_flags_contamination_at_five_percent_overlap(spark):
    item = generate_text(0, 13)
    rows = [
        (1, f"{item} {generate_text(1, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (3, generate_text(0, 12)),
    ]
    assert collect_results(
        find_contamination(
            make_df(spark, rows), make_df(spark, [(7, item)], ITEMS_SCHEMA)
        )
    ) == {
        1: (260, 13, [7], True),
        2: (261, 13, [7], False),
        3: (12, 0, [], False),
    }


def test_handles_edge_case_documents_and_benchmark_items(odd_docs, odd_texts):
    items = [
        (10, generate_text(2, 30)),
        (9, generate_text(2, 14)),
        (9, generate_text(2, 14)),
        (9, "One!"),
        (3, None),
    ]
    items += [
        (4, "?!"),
        (5, "toe tic"),
        (6, "ha " * 20),
        (None, generate_text(9, 13)),
        (8, "never seen"),
    ]
    result_df = find_contamination(
        odd_docs, make_df(odd_docs.sparkSession, items, ITEMS_SCHEMA)
    )
    assert collect_results(result_df) == compute_contamination(odd_texts, items)


def test_handles_empty_corpus_or_benchmark(spark, no_docs):
    assert (
        find_contamination(no_docs, make_df(spark, [(1, "a")], ITEMS_SCHEMA)).collect()
        == []
    )
    result_df = find_contamination(
        make_df(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_results(result_df) == {1: (2, 0, [], False)}


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    expected = {}
    for doc_id, (n_words, n_hit, item_ids, is_contaminated) in compute_contamination(
        sample_texts, items
    ).items():
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected[doc_id] = n_words, n_hit, len(item_ids), digest, is_contaminated
    result_df = queries.decontamination(spark, sample_dir)
    assert (
        collect_by_id(
            result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for *_, is_contaminated in expected.values())
