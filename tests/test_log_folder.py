"""Tests for writing uploads to log files and reading log folders."""

import gzip
from pathlib import Path

import pytest

from raidmeter.sources.log_folder import list_files, read_fields, read_lines
from raidmeter.sources.uploads import write_log_files
from tests.support import create_df, collect_sorted_rows, write_logs

BOM = "\N{BYTE ORDER MARK}"
EXPECTED_LINES_BY_TEXT = {
    None: [],
    "": [],
    BOM: [],
    "\n": [""],
    "a": ["a"],
    "a\n\n": ["a", ""],
    "a\r\nb\rc\n\rd": ["a", "b", "c", "", "d"],
    f"{BOM}é \n{BOM}霜\r": ["é ", f"{BOM}霜"],
    "a\N{LINE SEPARATOR}b\x85c\x0bd": ["a\N{LINE SEPARATOR}b\x85c\x0bd"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("uploads") / "with space")
    uploads_df = create_df(
        spark, enumerate(EXPECTED_LINES_BY_TEXT), "file_id BIGINT, file_text STRING"
    )
    write_log_files(uploads_df, path)
    return path


def test_uploads_are_stored_byte_for_byte(folder):
    text_by_filename = {
        path.name: path.read_bytes().decode() for path in Path(folder).iterdir()
    }
    assert text_by_filename == {
        f"{file_id}.log": text or ""
        for file_id, text in enumerate(EXPECTED_LINES_BY_TEXT)
    }


@pytest.mark.parametrize("whole_file_bytes", [0, 1_000])
def test_whole_file_and_split_reads_return_same_lines(spark, folder, whole_file_bytes):
    session = spark.newSession()
    session.conf.set("spark.raidmeter.wholeFileBytes", whole_file_bytes)
    assert collect_sorted_rows(read_lines(session, folder)) == [
        (file_id, line_no, line)
        for file_id, lines in enumerate(EXPECTED_LINES_BY_TEXT.values())
        for line_no, line in enumerate(lines)
    ]


def test_line_numbers_are_contiguous_across_input_splits(tight_spark, tmp_path):
    texts = [f"{i},{'x' * (i % 50)}" for i in range(10_000)]
    lines_df = read_lines(tight_spark, write_logs(tmp_path, {1: texts, 2: texts[:3]}))
    assert collect_sorted_rows(
        lines_df.where("file_id = 1"), "line_no", "line"
    ) == list(enumerate(texts))
    assert collect_sorted_rows(
        lines_df.where("file_id = 2"), "line_no", "line"
    ) == list(enumerate(texts[:3]))


def test_reads_arbitrarily_named_and_compressed_files(spark, tmp_path):
    (tmp_path / "raid night.txt.gz").write_bytes(gzip.compress(b"a\nb\n"))
    (tmp_path / "07.log").write_text("c")
    lines_df = read_lines(spark, str(tmp_path)).join(
        list_files(spark, str(tmp_path)), "file_id"
    )
    assert collect_sorted_rows(
        lines_df.selectExpr("right(path, 3)", "line_no", "line")
    ) == [
        (".gz", 0, "a"),
        (".gz", 1, "b"),
        ("log", 0, "c"),
    ]


def test_opens_only_requested_files(spark, tmp_path):
    write_logs(tmp_path, {1: ["a"], 2: ["b"]})
    # Deliberately invalid gzip file, so opening it would fail.
    (tmp_path / "broken.gz").write_text("not compressed at all")
    assert collect_sorted_rows(read_lines(spark, [str(tmp_path / "2.log")])) == [
        (2, 0, "b")
    ]


def test_unclosed_quote_does_not_span_lines(spark, tmp_path):
    lines = ["c0,c1", 'a,"b,c', "", "  ", "c0,c1", 'd,"', ",e," + "f," * 40]
    fields_df = read_fields(spark, write_logs(tmp_path, {1: lines}))
    assert collect_sorted_rows(fields_df, "c0", "c1", "c25") == [
        (None, "e", "f"),
        ("a", "b,c", None),
        ("d", None, None),
    ]


def test_only_lines_of_spaces_and_control_characters_are_blank(spark, tmp_path):
    lines = ["\t", " \x01\t", "\t,", "\N{NO-BREAK SPACE}"]
    fields_df = read_fields(spark, write_logs(tmp_path, {1: lines}))
    assert collect_sorted_rows(fields_df, "c0") == [("\t",), ("\N{NO-BREAK SPACE}",)]
