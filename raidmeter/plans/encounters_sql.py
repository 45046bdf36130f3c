"""Reference SQL for the encounter queries."""

from raidmeter.plans.archive_sql import FIRST_ENCOUNTER_BY_LINE, over_events

ENCOUNTER_MARKERS = over_events("""
SELECT m.log_id, line_no, kind, ts, m.boss,
       coalesce(opened.end_line, closed.start_line) AS partner_line
FROM markers m
LEFT JOIN enc opened ON opened.log_id = m.log_id AND opened.start_line = line_no
LEFT JOIN enc closed ON closed.log_id = m.log_id AND closed.end_line = line_no
""")

ENCOUNTER_SUMMARY = over_events("""
SELECT log_id, start_line,
       (row_number() OVER (PARTITION BY log_id ORDER BY start_line))::INT AS encounter_no,
       end_line, boss, start_ts, end_ts, duration_s,
       trunc(duration_s / 60)::BIGINT AS minutes, duration_s - 60 * minutes AS seconds
FROM enc
""")

FIRST_ENCOUNTER = over_events(f"""
SELECT log_id, start_line, end_line, boss,
       date_diff('second', date_trunc('second', start_ts), date_trunc('second', end_ts))
           AS duration_s
FROM ({FIRST_ENCOUNTER_BY_LINE})
""")

BOSS_ATTEMPTS = over_events("""
SELECT log_id, start_line, boss, (row_number() OVER w)::INT AS attempt_no,
       date_diff('second', date_trunc('second', lag(end_ts) OVER w), date_trunc('second', start_ts))
           AS rest_s,
       (sum(greatest(duration_s, 0)) OVER w)::BIGINT AS spent_s
FROM enc WHERE boss IS NOT NULL
WINDOW w AS (PARTITION BY log_id, boss ORDER BY start_line)
""")

SLICE_BY_TIME = over_events("""
SELECT log_id, start_line, line_no, boss, ts, event_type, actor, spell, amount, is_player
FROM by_time
""")

SLICE_BY_LINE = over_events("""
SELECT log_id, line_no, start_line, boss, ts, event_type, actor, spell, amount FROM apart_from_boss
""")

ENCOUNTER_PREVIEW = over_events("""
SELECT log_id, start_line,
       (row_number() OVER (PARTITION BY log_id, start_line ORDER BY ts, line_no))::INT AS position,
       line_no, ts, event_type, actor, spell, amount
FROM by_time QUALIFY position <= 20
""")

CHRONOLOGICAL_EVENTS = over_events("""
SELECT log_id, line_no, row_number() OVER (ORDER BY ts, log_id, line_no) AS position,
       ts, event_type, actor
FROM ev
""")

_MATCHING_ENCOUNTERS = """
WITH rosters AS (
    SELECT log_id, start_line, boss, start_ts, list(DISTINCT actor) AS players
    FROM by_line WHERE is_player GROUP BY ALL
)
SELECT a.log_id, a.start_line, b.log_id AS other_log_id, b.start_line AS other_start_line, a.boss,
       len(list_intersect(a.players, b.players)) AS n_shared,
       n_shared / (len(a.players) + len(b.players) - n_shared) AS overlap
FROM rosters a JOIN rosters b
  ON a.boss = b.boss AND a.log_id <> b.log_id
 AND b.start_ts BETWEEN a.start_ts - INTERVAL 5 SECONDS AND a.start_ts + INTERVAL 5 SECONDS
WHERE overlap >= 0.5
"""

SAME_FIGHT_MATCHES = over_events(
    f"SELECT * FROM ({_MATCHING_ENCOUNTERS}) WHERE log_id < other_log_id"
)

_RECORDINGS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_MATCHING_ENCOUNTERS}),
reached AS (
    SELECT log_id, start_line, log_id AS first_log_id, start_line AS first_start_line FROM enc
    UNION
    SELECT reached.log_id, reached.start_line, other_log_id, other_start_line
    FROM reached JOIN links ON links.log_id = first_log_id AND links.start_line = first_start_line
)
SELECT DISTINCT ON (log_id, start_line) *,
       count(*) OVER (PARTITION BY log_id, start_line) AS n_recordings,
       log_id = first_log_id AND start_line = first_start_line AS is_first
FROM reached ORDER BY first_log_id, first_start_line
"""

FIGHT_RECORDINGS = over_events(_RECORDINGS)

MERGE_FIGHT_RECORDINGS = over_events(f"""
WITH recordings AS MATERIALIZED ({_RECORDINGS}),
numbered AS (
    SELECT first_log_id, first_start_line, n_recordings, event_type, actor, target_unit, spell,
           amount, epoch_us(ts) - epoch_us(start_ts) AS elapsed,
           row_number() OVER (
               PARTITION BY log_id, start_line, ts, event_type, actor, target_unit, spell, amount
           ) AS copy_no
    FROM by_line JOIN recordings USING (log_id, start_line)
),
merged AS (SELECT *, count(*) AS n_witnesses FROM numbered GROUP BY ALL)
SELECT log_id, start_line, n_recordings, count(copy_no) AS n_events,
       count(*) FILTER (n_witnesses = n_recordings) AS n_confirmed,
       sum(amount) FILTER (ends_with(event_type, '_DAMAGE'))::BIGINT AS damage,
       sum(amount) FILTER (ends_with(event_type, '_HEAL'))::BIGINT AS heal
FROM recordings LEFT JOIN merged USING (first_log_id, first_start_line, n_recordings)
WHERE is_first GROUP BY log_id, start_line, n_recordings
""")

RAID_GROUPS = over_events("""
WITH RECURSIVE members AS (
    SELECT DISTINCT log_id, start_line, actor FROM apart_from_boss WHERE contains(actor, '-')
),
links AS (
    SELECT DISTINCT a.actor, b.actor AS other
    FROM members a JOIN members b USING (log_id, start_line)
),
reached AS (
    SELECT DISTINCT actor, actor AS origin FROM members
    UNION
    SELECT other, origin FROM reached JOIN links USING (actor) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size
FROM (SELECT actor, min(origin) AS group_name FROM reached GROUP BY actor)
""")
