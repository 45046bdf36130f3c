"""Tests for the exact corpus queries against their reference SQL, and for the CLI."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from raidmeter.llm import queries, queries_sql
from raidmeter.llm.__main__ import main
from raidmeter.sources.outputs import read_parquet
from tests.llm.support import replace_words, generate_text


@pytest.fixture(scope="module")
def tables() -> dict[str, pa.Table]:
    """Build a synthetic corpus with duplicates, a shared passage, benchmark text and blank texts."""
    base_text = generate_text(1, 120)
    passage = generate_text(2, 40)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        base_text,
        base_text,
        replace_words(base_text, 60),
        "ha " * 99,
    ]
    texts += [
        f"{generate_text(3, 50)}\n{passage}",
        f"{passage} {generate_text(4, 900)}",
        generate_text(5, 70),
    ]
    items = [
        generate_text(2, 20),
        generate_text(2, 13),
        "ONE!",
        None,
        generate_text(6, 30),
    ]
    return {
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "benchmark": pa.table({"item_id": range(9, 9 + len(items)), "text": items}),
    }


@pytest.mark.parametrize(
    "name", ["substring_dedup", "suffix_array_dedup", "decontamination", "jaccard_join"]
)
def test_cli_output_matches_reference_sql(spark, tables, tmp_path, name):
    connection = duckdb.connect()
    for table_name, table in tables.items():
        pq.write_table(table, tmp_path / f"{table_name}.parquet")
        connection.register(table_name, table)
    main([name, str(tmp_path), f"{tmp_path}/result"])
    output_df = read_parquet(spark, f"{tmp_path}/result")
    expected = connection.sql(getattr(queries_sql, name.upper()))
    assert output_df.columns == expected.columns
    assert sorted(output_df.collect()) == sorted(expected.fetchall())


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert queries.jaccard_join.__doc__ in " ".join(capsys.readouterr().out.split())
