"""Tests for tokenization, the token store and sequence packing."""

import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from raidmeter.llm import queries, tokenizing
from raidmeter.llm.packing import FirstFitPacker, pack_documents, build_padded_sequences
from raidmeter.llm.token_store import read_document, read_token_store, write_token_store
from raidmeter.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.brute_force import tokenize_texts
from tests.llm.support import collect_by_id, make_df, generate_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\t\r.,!:'aZ7éΣİ語\x1f\x85\xa0́ 　", "  ", "'s", "<|endoftext|>"]


@cache
def loaded(file_name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(get_tokenizer_path(file_name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json, end_id=1)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("file_name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_piecewise_encoding_matches_full_text_encoding(file_name, texts):
    tokenizer, encoder = loaded(file_name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 500)
    tokenizer, encoder = loaded(BYTE_BPE)
    for seed in (0, 1, 0, 2, 1):
        ids, _ = encoder.encode(pa.array([generate_text(seed, 200)]))
        assert ids.tolist() == [*tokenizer.encode(generate_text(seed, 200)).ids, 1]


def test_encoder_falls_back_to_full_text_and_supports_32_bit_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer.to_str(), end_id=70_000).encode(
        pa.array(["Yes, so.\nNo"])
    )
    assert ids.tolist() == [*tokenizer.encode("Yes, so.\nNo").ids, 70_000]


def expected_token_store(texts: dict[int, str]) -> dict:
    encoded = tokenize_texts(texts, WORD_BPE, end_id=1)
    offsets = accumulate(map(len, encoded.values()), initial=0)
    return {
        doc_id: (next(offsets), len(ids), as_bytes(ids))
        for doc_id, ids in encoded.items()
    }


def test_edge_case_rows_round_trip_across_shards(odd_docs, odd_texts, tmp_path):
    spark = odd_docs.sparkSession
    store_dir = str(tmp_path / "a store")
    manifest_df = write_token_store(
        odd_docs, store_dir, get_tokenizer_path(WORD_BPE), 1, shard_bytes=500
    )
    assert manifest_df.count() > 5
    # Simulate a partial shard left behind by a lost task.
    Path(store_dir, "000000-lost.zids").write_bytes(b"half a shard")
    expected = expected_token_store(odd_texts)
    assert (
        collect_by_id(read_token_store(spark, store_dir), "start", "n_tokens", "ids")
        == expected
    )
    assert read_document(spark, store_dir, 5).tobytes() == expected[5][2]
    with pytest.raises(KeyError):
        read_document(spark, store_dir, -1)
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, store_dir, get_tokenizer_path(WORD_BPE), 1)


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, sample_texts, tmp_path
):
    short_texts = {
        doc_id: text for doc_id, text in sample_texts.items() if len(text) < 1_500
    }
    docs_df = make_df(spark, list(short_texts.items()))
    store_dir = str(tmp_path)
    write_token_store(
        docs_df, store_dir, get_tokenizer_path(WORD_BPE), 1, dictionary_bytes=4_096
    )
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes()))
        for ids in tokenize_texts(short_texts, WORD_BPE, 1).values()
    )
    assert (
        sum(shard.stat().st_size for shard in tmp_path.glob("*.zids"))
        < size_without_dictionary
    )
    (tmp_path / "dictionary").write_bytes(b"another")
    with pytest.raises(ValueError, match="another dictionary"):
        read_document(spark, store_dir, min(short_texts))


def test_token_store_handles_empty_input_and_null_text(spark, no_docs, tmp_path):
    write_token_store(no_docs, str(tmp_path / "none"), get_tokenizer_path(WORD_BPE), 1)
    assert read_token_store(spark, str(tmp_path / "none")).collect() == []
    write_token_store(
        make_df(spark, [(3, None)]),
        str(tmp_path / "one"),
        get_tokenizer_path(WORD_BPE),
        1,
    )
    assert read_token_store(spark, str(tmp_path / "one")).collect() == [
        (3, 0, 1, as_bytes([1]))
    ]


def test_token_query(spark, sample_dir, sample_texts):
    assert collect_by_id(
        queries.token_ids(spark, sample_dir), "start", "n_tokens", "ids_crc32"
    ) == {
        doc_id: (start, n_tokens, zlib.crc32(ids))
        for doc_id, (start, n_tokens, ids) in expected_token_store(sample_texts).items()
    }


@given(st.lists(st.integers(1, 10), max_size=200))
def test_first_fit_packer_matches_linear_scan(sizes):
    packer = FirstFitPacker(10)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 10
        )
        assert packer.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def check_packing_and_get_fill_ratio(
    chunks: list, encoded: dict[int, list[int]], sequence_length: int
) -> float:
    """Assert that chunks cover all documents and are packed contiguously; return the fill ratio."""
    next_start = dict.fromkeys(encoded, 0)
    next_offset = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = encoded[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (next_start[chunk.doc_id], len(ids))
        assert chunk.ids_crc32 == zlib.crc32(
            as_bytes(ids[chunk.start :][: chunk.length])
        )
        next_start[chunk.doc_id] += chunk.length
    assert next_start == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == next_offset[chunk.sequence_id]
        next_offset[chunk.sequence_id] += chunk.length
    assert max(next_offset.values()) <= sequence_length
    return sum(next_offset.values()) / len(next_offset) / sequence_length


def test_packing_edge_case_rows_is_independent_of_partitioning(odd_docs, odd_texts):
    def pack_and_collect(docs_df) -> list:
        chunks_df = pack_documents(
            docs_df, get_tokenizer_path(BYTE_BPE), 0, 256, group_documents=8
        )
        return sorted(
            chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32").collect()
        )

    chunks = pack_and_collect(odd_docs)
    assert (
        check_packing_and_get_fill_ratio(
            chunks, tokenize_texts(odd_texts, BYTE_BPE, 0), 256
        )
        > 0.98
    )
    assert pack_and_collect(odd_docs.repartition(2)) == chunks


def test_sequences_preserve_chunk_order_and_are_padded(spark):
    texts = {1: "a", 2: "one two three four five six seven", 3: "b c d e"}
    first, second, third = tokenize_texts(texts, BYTE_BPE, 0).values()
    chunks_df = pack_documents(
        make_df(spark, list(texts.items())), get_tokenizer_path(BYTE_BPE), 0, 6
    )
    assert sorted(build_padded_sequences(chunks_df, 70_000, 6).collect()) == [
        (0, as_bytes(second[:6]), 6, [2], [0]),
        (1, as_bytes([*third, 70_000]), 5, [3], [0]),
        (2, as_bytes([*first, *second[6:], 70_000, 70_000]), 4, [1, 2], [0, 2]),
    ]


def test_packing_empty_input(no_docs):
    chunks_df = pack_documents(no_docs, get_tokenizer_path(BYTE_BPE), 0)
    assert chunks_df.collect() == build_padded_sequences(chunks_df, 0).collect() == []


def test_packing_query(spark, sample_dir, sample_texts):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    assert (
        check_packing_and_get_fill_ratio(
            chunks, tokenize_texts(sample_texts, BYTE_BPE, 0), 1_024
        )
        > 0.99
    )
