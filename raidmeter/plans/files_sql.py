"""SQL equivalents of the queries over uploaded files."""

from raidmeter.plans.archive_sql import FIRST_ENCOUNTER_BY_TIME, over_files

NUMBERED_LINES = over_files("SELECT file_id, line_no, line FROM file_lines")

CSV_LOG_SCAN = over_files(f"""
SELECT log_id AS file_id, {", ".join(f"f[{field + 1}] AS c{field}" for field in range(26))}
FROM fields WHERE regexp_matches(line, '[^\\x00-\\x20]') AND f[1] IS DISTINCT FROM 'c0'
""")

MATCHING_LINES = over_files("""
SELECT file_id, line_no, line FROM file_lines
WHERE recorded_by <> '' AND contains(line, recorded_by)
""")

CSV_LOG_REPORT = over_files(
    "SELECT log_id AS file_id, series, actor, boss, duration_s, total, rate, rank FROM boards",
    FIRST_ENCOUNTER_BY_TIME,
)

CSV_LOG_FIGHT_SHEET = over_files(
    """
    SELECT log_id AS file_id, series AS section, rank AS position, actor, rate FROM boards
    UNION ALL BY NAME
    SELECT log_id AS file_id, 'Preview' AS section, ts, event_type, actor, spell, amount,
           (row_number() OVER (
               PARTITION BY log_id
               ORDER BY ts, event_type, actor NULLS LAST, spell NULLS LAST, amount NULLS LAST
           ))::INT AS position
    FROM by_time QUALIFY position <= 20
    """,
    FIRST_ENCOUNTER_BY_TIME,
)

CSV_LOG_TIMELINE_EXPORT = over_files(
    "SELECT log_id AS file_id, series, second_ts, offset_s, total FROM points",
    FIRST_ENCOUNTER_BY_TIME,
)

TEXT_LOG_TOTALS = over_files("""
SELECT log_id AS file_id, series, actor, boss, start_line, end_line, duration_s,
       sum(amount)::BIGINT AS total
FROM apart_from_boss JOIN kinds ON contains(line, token)
GROUP BY ALL
""")

_RECORDER_CASTS = """
SELECT e.log_id, start_line, recorded_by AS actor, boss, line_no, spell
FROM apart_from_boss e JOIN log_files ON file_id = e.log_id
WHERE contains(line, 'SPELL_DAMAGE') AND recorded_by <> '' AND contains(line, recorded_by)
  AND spell IS NOT NULL
"""

TEXT_LOG_ROTATION = over_files(
    """
    SELECT log_id AS file_id, length, pattern, support, min(pos) AS first_pos,
           max(length) OVER (PARTITION BY log_id) AS longest
    FROM occurrences GROUP BY log_id, length, pattern, support
    """,
    casts=_RECORDER_CASTS,
)

TEXT_LOG_REPORT = over_files(
    """
    WITH best AS (
        SELECT DISTINCT ON (log_id, series) log_id, series, actor, sum(amount)::BIGINT AS total
        FROM apart_from_boss JOIN kinds ON contains(line, token)
        GROUP BY ALL HAVING total IS NOT NULL ORDER BY total DESC, actor
    ),
    mined AS (
        SELECT log_id, max(length) AS longest,
               arg_min(pattern, pos) FILTER (length = 2) AS pair_pattern,
               min(pos) FILTER (length = 2) AS pair_pos
        FROM occurrences GROUP BY log_id
    ),
    fights AS (
        SELECT log_id AS file_id, start_line, end_line, boss, duration_s,
               d.actor AS top_damager, d.total AS top_damage,
               h.actor AS top_healer, h.total AS top_heal,
               coalesce(n_casts, 0) AS n_spells, coalesce(longest, 0) AS longest,
               pair_pattern, pair_pos
        FROM enc
        LEFT JOIN (FROM best WHERE series = 'Damage') d USING (log_id)
        LEFT JOIN (FROM best WHERE series = 'Heal') h USING (log_id)
        LEFT JOIN (SELECT log_id, count(*) AS n_casts FROM casts GROUP BY ALL) USING (log_id)
        LEFT JOIN mined USING (log_id)
    )
    FROM (SELECT file_id FROM log_files) LEFT JOIN fights USING (file_id)
    """,
    casts=_RECORDER_CASTS,
)

INGEST_LOG_FILES = over_files("""
SELECT file_id, count(ts) AS n_events, count(line_no) - count(ts) AS n_rejected,
       min(ts) AS first_ts, max(ts) AS last_ts,
       sum(amount) FILTER (ts IS NOT NULL)::BIGINT AS total_amount
FROM log_files LEFT JOIN dated ON file_id = dated.log_id
GROUP BY file_id
""")

MERGE_REUPLOADED_LOGS = over_files("""
SELECT DISTINCT ON (log_id, line_no) log_id, line_no, line, file_id
FROM file_lines ORDER BY length(line) DESC, uploaded_at, file_id
""")
