"""Reference DuckDB SQL for the exact corpus queries, comparing all windows or pairs by brute force."""

import string

_SPACED = r"'[^\x20\x09-\x0D]+'"
_BARE = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TEXT = "coalesce(text, '')"
_LOWER = f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _sliding_windows_sql(table: str, key: str, length: str) -> str:
    """Build SQL for the ``content`` and 1-based ``start`` of each window of ``length`` units."""
    return f"""
        SELECT {key}, place AS start, {length} AS n_covered, string_agg(unit, ' ') OVER (
            PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {length} - 1 FOLLOWING
        ) AS content
        FROM (
            SELECT {key}, len(units) AS n_units, unnest(units) AS unit,
                   generate_subscripts(units, 1) AS place
            FROM {table})
        QUALIFY place + {length} - 1 <= n_units"""


def _remove_repeats_sql(units_expr: str, length: int, separator: str) -> str:
    """Build CTEs ending in ``remains``, which holds each document's counts and ``kept`` units."""
    return f"""
    WITH docs AS (SELECT doc_id, {units_expr} AS units FROM documents),
    repeated AS (
        SELECT doc_id, start AS place FROM ({_sliding_windows_sql("docs", "doc_id", str(length))})
        QUALIFY count(*) OVER (PARTITION BY content) > 1),
    marked AS (
        SELECT doc_id, units.place, unit, count(repeated.place) OVER (
            PARTITION BY doc_id ORDER BY units.place ROWS {length - 1} PRECEDING) > 0 AS is_gone
        FROM (SELECT doc_id, unnest(units) AS unit, generate_subscripts(units, 1) AS place
              FROM docs) AS units
        LEFT JOIN repeated USING (doc_id, place)),
    runs AS (
        SELECT *, lag(is_gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_gone
        FROM marked),
    remains AS (
        SELECT doc_id, count(unit) AS n_units, count(*) FILTER (is_gone) AS n_removed,
               count(*) FILTER (is_gone AND NOT follows_gone) AS n_spans,
               coalesce(string_agg(unit, '{separator}' ORDER BY place) FILTER (NOT is_gone), '') AS kept
        FROM docs LEFT JOIN runs USING (doc_id) GROUP BY doc_id)"""


SUBSTRING_DEDUP = f"""
    {_remove_repeats_sql(f"regexp_extract_all({_TEXT}, {_SPACED})", 35, " ")}
    SELECT doc_id, n_units AS n_words, n_removed, sha256(kept) AS kept_sha256 FROM remains"""

SUFFIX_ARRAY_DEDUP = f"""
    {_remove_repeats_sql(f"regexp_extract_all(hex({_TEXT}), '..')", 200, "")}
    SELECT doc_id, n_units AS n_bytes, n_removed, n_spans, sha256(unhex(kept)) AS kept_sha256
    FROM remains"""

DECONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_BARE}) AS units FROM documents),
    items AS (
        SELECT DISTINCT item_id, text, regexp_extract_all({_LOWER}, {_BARE}) AS units
        FROM benchmark),
    sought AS ({_sliding_windows_sql("items", "item_id, text", "least(n_units, 13)")}),
    sized AS (FROM docs, (SELECT DISTINCT n_covered AS size FROM sought)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item,
               unnest(range(found.start, found.start + size)) AS place
        FROM ({_sliding_windows_sql("sized", "doc_id, size", "size")}) AS found JOIN sought USING (content))
    SELECT doc_id, len(units) AS n_words, count(DISTINCT place) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

JACCARD_JOIN = f"""
    WITH RECURSIVE
    docs AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_SPACED}) AS units FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, content FROM ({_sliding_windows_sql("docs", "doc_id", "least(n_units, 4)")})),
    sizes AS (
        SELECT doc_id, count(content) AS n_shingles
        FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
        FROM shingles AS x JOIN shingles AS y USING (content) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
        WHERE 100 * n_shared >= 85 * (x.n_shingles + y.n_shingles - n_shared)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM docs
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
