"""Predefined corpus queries that run each operator on a full table and hash large output columns.

Each query takes a Spark session and the directory containing the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession

from raidmeter.llm.capture_index import add_capture_numbers, merge_captures
from raidmeter.llm.corpus import read_table
from raidmeter.llm.decontamination import find_contamination
from raidmeter.llm.jaccard_join import find_near_duplicate_groups
from raidmeter.llm.line_dedup import remove_repeated_lines
from raidmeter.llm.packing import pack_documents
from raidmeter.llm.quality_rules import apply_quality_rules, learn_quality_rules
from raidmeter.llm.substring_dedup import remove_repeated_passages
from raidmeter.llm.suffix_dedup import remove_repeated_bytes
from raidmeter.llm.token_store import read_token_store, write_token_store
from raidmeter.llm.tokenizing import get_tokenizer_path
from raidmeter.llm.toxicity import learn_toxicity, score_toxicity
from raidmeter.llm.warc import read_archives, write_archives
from raidmeter.scaling.scratch import create_scratch_folder

_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and summarize each document's result."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC files and return them with their merged index positions."""
    folder = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    index_df = merge_captures(read_archives(spark, folder, payloads=False))
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    history_cols = "url_key", "position", "capture_no", "n_captures"
    return add_capture_numbers(index_df).select(*record_cols, *history_cols)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to a compressed store and read them back."""
    docs = read_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark, "tokens")
    write_token_store(docs, folder, get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    tokens_df = read_token_store(spark, folder)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from quality labels and return each document's statistics and filter result."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = apply_quality_rules(docs, rules)
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule_no")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize each document's result."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    summary_exprs = "bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"
    return deduped_df.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = pack_documents(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    chunk_exprs = "doc_id", "start", "length", "crc32(ids) AS ids_crc32"
    return chunks_df.selectExpr(*chunk_exprs, "doc_tokens", "sequence_id", "offset")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs = read_table(spark, data_dir, "documents")
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ',')"
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=4, threshold=0.85)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first line of each near-duplicate group and summarize each document's result."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    summary_exprs = (
        "bigint(size(removed)) AS n_removed",
        "sha2(text, 256) AS kept_sha256",
    )
    return deduped_df.selectExpr("doc_id", "n_lines", *summary_exprs)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(
        docs, read_table(spark, data_dir, "labels").where(f"NOT ({_HELD_OUT})")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "to_json(spans) AS spans",
    )
