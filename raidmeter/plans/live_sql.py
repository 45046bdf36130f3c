"""SQL equivalents of the streaming jobs' final states."""

from raidmeter.plans.archive_sql import YEAR_FROM_RECEIPT, over_events, over_lines
from raidmeter.plans.files_sql import TEXT_LOG_TOTALS
from raidmeter.plans.rotations_sql import FREQUENT_SEQUENCES

STREAM_INGEST_LINES = over_lines(
    "SELECT log_id, line_no, ts, event_type, actor, spell, amount FROM ev",
    YEAR_FROM_RECEIPT,
)

STREAM_FILE_REPORTS = f"""
SELECT file_id, boss, duration_s, count(DISTINCT actor) AS n_actors,
       sum(total) FILTER (series = 'Damage')::BIGINT AS damage,
       sum(total) FILTER (series = 'Heal')::BIGINT AS heal
FROM ({TEXT_LOG_TOTALS}) GROUP BY ALL
"""

STREAM_LINE_COUNTS = over_lines("""
SELECT term_id, date_trunc('hour', received_at) AS hour_start, count(*) AS n_lines
FROM lines JOIN search_terms ON contains(line, term) GROUP BY ALL
""")

STREAM_TIMELINE = over_events("""
SELECT log_id, series, date_trunc('second', ts) AS second_ts, count(*) AS n_events,
       sum(amount)::BIGINT AS total
FROM ev JOIN kinds ON contains(lower(event_type), lower(token)) GROUP BY ALL
""")

STREAM_SLIDING_RATES = over_events("""
SELECT log_id, actor, time_bucket(INTERVAL 10 SECONDS, ts) - to_seconds(earlier) AS window_start,
       sum(amount)::BIGINT AS total, sum(amount) / 30 AS rate
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM ev)
WHERE contains(actor, '-') AND ends_with(event_type, '_DAMAGE')
GROUP BY ALL
""")

STREAM_COMBAT_SESSIONS = over_events("""
WITH hits AS (
    SELECT *,
           ts - lag(ts) OVER (PARTITION BY log_id ORDER BY ts) > INTERVAL 10 SECONDS AS after_pause
    FROM ev WHERE ends_with(event_type, '_DAMAGE')
)
SELECT log_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       sum(amount)::BIGINT AS total
FROM (
    SELECT *, sum(IF(after_pause, 1, 0)) OVER (PARTITION BY log_id ORDER BY ts) AS n_pauses
    FROM hits
)
GROUP BY log_id, n_pauses
""")

STREAM_ENCOUNTERS = over_events("""
SELECT m.log_id, line_no AS start_line, m.boss,
       CASE next_kind WHEN 'end' THEN 'finished' WHEN 'start' THEN 'abandoned' ELSE 'open' END
           AS status,
       end_line, duration_s
FROM markers m LEFT JOIN enc ON enc.log_id = m.log_id AND enc.start_line = line_no
WHERE kind = 'start'
""")

STREAM_METERS = over_events("""
SELECT m.log_id, m.line_no AS start_line, series, actor, sum(amount)::BIGINT AS total,
       CASE WHEN duration_s > 0 THEN sum(amount) / duration_s END AS rate
FROM markers m
LEFT JOIN enc ON enc.log_id = m.log_id AND enc.start_line = m.line_no
JOIN ev ON ev.log_id = m.log_id AND ev.line_no > m.line_no
JOIN kinds ON ends_with(event_type, token)
WHERE kind = 'start' AND (next_line IS NULL OR ev.line_no < next_line)
  AND contains(actor, '-') AND actor IS DISTINCT FROM m.boss
GROUP BY m.log_id, m.line_no, series, actor, duration_s
""")

STREAM_ROTATIONS = FREQUENT_SEQUENCES
