"""SQL equivalents of the queries over raw lines."""

from raidmeter.plans.archive_sql import over_lines

PARSED_EVENTS = over_lines(
    "SELECT log_id, line_no, ts, event_type, actor, target_unit, spell, amount FROM ev"
)

AMOUNTS_OR_ZERO = over_lines("""
SELECT log_id, event_type, count(*) AS n_events, count(*) - count(amount) AS n_defaulted,
       sum(coalesce(amount, 0))::BIGINT AS total, total / n_events AS mean_amount
FROM ev GROUP BY log_id, event_type
""")

LINE_COUNTS = over_lines("""
SELECT term_id, term, count(line_no) AS n_lines, count(DISTINCT log_id) AS n_logs
FROM search_terms LEFT JOIN lines ON contains(line, term)
GROUP BY ALL
""")

LOG_QUALITY_REPORT = over_lines("""
SELECT log_id, count(*) AS n_lines, any_value(n_rows) - count(*) AS n_repeats,
       count(*) FILTER (line IS NULL OR trim(line, ' ') = '') AS n_blank,
       count(*) FILTER (field_0 = 'c0') AS n_header,
       count(ts) AS n_events,
       n_lines - n_blank - n_header - n_events AS n_malformed,
       count(ts) FILTER (amount IS NULL AND regexp_matches(event_type, '_(DAMAGE|HEAL)$'))
           AS n_bad_amounts,
       count(*) FILTER (ts < previous_ts) AS n_backward
FROM (
    SELECT *, lag(ts) OVER (PARTITION BY log_id, ts IS NULL ORDER BY line_no) AS previous_ts
    FROM dated
)
JOIN (SELECT log_id, count(*) AS n_rows FROM log_lines GROUP BY log_id) USING (log_id)
GROUP BY log_id
""")

MISSING_LINE_RANGES = over_lines("""
SELECT log_id, previous + 1 AS first_missing, line_no - 1 AS last_missing,
       line_no - previous - 1 AS n_missing
FROM (
    SELECT *, lag(line_no, 1, -1) OVER (PARTITION BY log_id ORDER BY line_no) AS previous
    FROM lines WHERE line_no >= 0
)
WHERE n_missing > 0
""")

KIND_RULE_COMPARISON = over_lines("""
SELECT log_id, series, match_rule, count(*) AS n_events, sum(amount)::BIGINT AS total
FROM (
    SELECT *, 'suffix' AS match_rule FROM ev JOIN kinds ON ends_with(event_type, token)
    UNION ALL SELECT *, 'contains' FROM ev JOIN kinds ON contains(lower(event_type), lower(token))
    UNION ALL SELECT *, 'line' FROM ev JOIN kinds ON contains(line, token)
)
GROUP BY ALL
""")

ACTOR_TOTALS = over_lines("""
SELECT log_id, start_line, actor,
       count(*) FILTER (series = 'Damage') AS n_damage,
       sum(amount) FILTER (series = 'Damage')::BIGINT AS damage,
       count(*) FILTER (series = 'Heal') AS n_heal,
       sum(amount) FILTER (series = 'Heal')::BIGINT AS heal
FROM apart_from_boss JOIN kinds ON contains(line, token)
GROUP BY ALL
""")

SQL_VIEWS_EVENT_MIX = over_lines("""
SELECT boss, event_type, count(*) AS n_events, count(DISTINCT (log_id, start_line)) AS n_encounters,
       count(DISTINCT actor) AS n_actors, sum(amount)::BIGINT AS total
FROM by_time WHERE boss IS NOT NULL
GROUP BY ALL
""")

ALL_ENCOUNTER_REPORT = over_lines("""
SELECT log_id, start_line, boss, duration_s, coalesce(n_players, 0) AS n_players, damage, heal,
       top_damager, top_healer, peak_damage, coalesce(longest, 0) AS longest
FROM enc
LEFT JOIN (
    SELECT log_id, start_line, count(DISTINCT actor) AS n_players,
           sum(total) FILTER (series = 'Damage')::BIGINT AS damage,
           sum(total) FILTER (series = 'Heal')::BIGINT AS heal,
           min(actor) FILTER (series = 'Damage' AND rank = 1) AS top_damager,
           min(actor) FILTER (series = 'Heal' AND rank = 1) AS top_healer
    FROM boards GROUP BY ALL
) USING (log_id, start_line)
LEFT JOIN (
    SELECT log_id, start_line, max(total) AS peak_damage
    FROM points WHERE series = 'Damage' GROUP BY ALL
) USING (log_id, start_line)
LEFT JOIN (
    SELECT log_id, start_line, max(length) AS longest FROM frequent GROUP BY ALL
) USING (log_id, start_line)
""")

SPLIT_LOGS_BY_ENCOUNTER = over_lines("""
SELECT log_id, start_line,
       row_number() OVER (PARTITION BY log_id, start_line ORDER BY line_no) - 1 AS position,
       translate(line, chr(13) || chr(10), '  ') AS line
FROM lines JOIN enc USING (log_id)
WHERE line_no BETWEEN start_line AND end_line AND line IS NOT NULL
""")
