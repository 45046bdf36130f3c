"""Tests for writing and reading WARC files and merging their capture index."""

import base64
import gzip
import hashlib
import random
from datetime import datetime
from itertools import chain

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from raidmeter.llm import queries
from raidmeter.llm.capture_index import (
    add_capture_numbers,
    loser_tree_merge,
    merge_captures,
    url_key,
)
from raidmeter.llm.warc import read_archives, write_archives
from tests.llm.support import (
    collect_by_id,
    make_df,
    generate_text,
    read_rows,
    resolve_documents,
)

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RECORD_COLUMNS = "payload_bytes", "payload_digest", "record_type", "refers_to"

# Synthetic pages, including WARC header and record injection attempts.
EDGE_CASE_PAGES = [
    (5, "https://example.org/a", "<p>é</p>"),
    (2, "https://example.org/b", "<p>é</p>"),
    (2, "https://example.org/b", "<p>é</p>"),
    (3, None, None),
    (-4, "", ""),
    (
        6,
        "http://example.org/語 x\r\nWARC-Type: revisit",
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 1",
    ),
    (7, "not a url", generate_text(0, 200_000)),
    (7, "https://example.org/lesser", None),
    (None, "https://example.org/c", "no id"),
]


def expected_records(pages: dict[int, str], min_bytes: int = 0) -> dict:
    first_id_by_payload, records = {}, {}
    for page_id, html in pages.items():
        payload = html.encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records[page_id] = len(payload), digest, *type_and_ref
    return records


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_edge_case_pages_round_trip(tight_spark, tmp_path, min_bytes):
    pages_df = make_df(tight_spark, EDGE_CASE_PAGES, PAGE_SCHEMA)
    write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=min_bytes, archive_bytes=400
    )
    records_df = read_archives(tight_spark, str(tmp_path))
    html_by_id = resolve_documents(
        [(page_id, html) for page_id, _, html in EDGE_CASE_PAGES]
    )
    assert collect_by_id(
        merge_captures(records_df), *RECORD_COLUMNS
    ) == expected_records(html_by_id, min_bytes)
    for record in records_df.collect():
        gzip_member = (tmp_path / record.filename).read_bytes()[record.offset :][
            : record.length
        ]
        header_prefix = f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        assert gzip.decompress(gzip_member).startswith(header_prefix)
        is_response = record.record_type == "response"
        assert record.payload == (
            html_by_id[record.page_id].encode() if is_response else None
        )
        assert not set(record.url) & set(" \r\n")


def test_truncated_archive_raises(spark, tmp_path):
    write_archives(make_df(spark, EDGE_CASE_PAGES[:1], PAGE_SCHEMA), str(tmp_path))
    [archive] = tmp_path.glob("*.warc.gz")
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        add_capture_numbers(
            merge_captures(read_archives(spark, str(tmp_path)))
        ).collect()
        == []
    )


def test_captures_are_sorted_across_runs_and_key_ranges(spark, tmp_path):
    rng = random.Random(0)
    paths = [
        rng.choice(["hot", "hot", "é", str(rng.randrange(40))]) for _ in range(400)
    ]
    fetch_times = [datetime(2024, 1, rng.randint(1, 28)) for _ in paths]
    rows = [
        (i, f"https://example.org/{paths[i]}", "page", fetch_times[i])
        for i in range(400)
    ]
    pages_df = make_df(spark, rows, f"{PAGE_SCHEMA}, fetched TIMESTAMP_NTZ")
    write_archives(pages_df, str(tmp_path), "fetched", archive_bytes=20_000)
    index_df = add_capture_numbers(
        merge_captures(read_archives(spark, str(tmp_path)), range_rows=40)
    )
    expected_order = sorted(range(400), key=lambda i: (paths[i], fetch_times[i], i))
    sorted_paths = sorted(paths)
    result_df = index_df.orderBy("position").select(
        "page_id", "position", "capture_no", "n_captures"
    )
    assert result_df.collect() == [
        (
            i,
            position,
            position - sorted_paths.index(paths[i]) + 1,
            paths.count(paths[i]),
        )
        for position, i in enumerate(expected_order)
    ]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://www.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://guest@blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/x?": "org,example)/x",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], ["url"])
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(chain(*runs))


def test_warc_captures_query(spark, sample_dir):
    pages = resolve_documents(read_rows(sample_dir, "pages", "page_id", "html"))
    assert collect_by_id(
        queries.warc_captures(spark, sample_dir), *RECORD_COLUMNS
    ) == expected_records(pages)
