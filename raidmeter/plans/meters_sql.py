"""SQL equivalents of the meter queries."""

from raidmeter.plans.archive_sql import over_events

_LEADERBOARD = (
    "SELECT log_id, start_line, actor, boss, duration_s, total, rate, rank FROM boards"
)

DPS_LEADERBOARD = over_events(f"{_LEADERBOARD} WHERE series = 'Damage'")

HPS_LEADERBOARD = over_events(f"{_LEADERBOARD} WHERE series = 'Heal'")

RATE_COMPARISON = over_events(
    "SELECT log_id, start_line, series, actor, rate, rank FROM boards WHERE rank <= 100"
)

OUTSIDE_ENCOUNTER_TOTALS = over_events("""
SELECT log_id, series, actor, count(*) AS n_events, sum(amount)::BIGINT AS total
FROM ev JOIN kinds ON ends_with(event_type, token)
WHERE contains(actor, '-') AND NOT EXISTS (
    SELECT 1 FROM enc WHERE enc.log_id = ev.log_id AND line_no BETWEEN start_line AND end_line
)
GROUP BY ALL
""")

WATCHED_NAME_RATES = over_events("""
SELECT log_id, start_line, watch_id, series, count(*) AS n_events, sum(amount)::BIGINT AS total,
       total / nullif(duration_s, 0) AS rate
FROM by_time
JOIN kinds ON contains(lower(event_type), lower(token))
JOIN watched_names ON fragment <> '' AND contains(lower(actor), lower(fragment))
GROUP BY log_id, start_line, watch_id, series, duration_s HAVING n_events > 1
""")

ENCOUNTER_TOP_ACTORS = over_events("""
WITH best AS (
    SELECT DISTINCT ON (log_id, start_line, series) *
    FROM (
        SELECT log_id, start_line, series, actor, sum(amount)::BIGINT AS total
        FROM apart_from_boss JOIN kinds ON contains(event_type, token)
        WHERE amount IS NOT NULL GROUP BY ALL
    )
    ORDER BY total DESC, actor
),
pairs AS (
    SELECT DISTINCT ON (log_id, start_line) * FROM occurrences WHERE length = 2 ORDER BY line_no
)
SELECT log_id, start_line, d.actor AS top_damager, d.total AS top_damage,
       h.actor AS top_healer, h.total AS top_heal, p.actor AS pair_actor, p.pattern AS pair_pattern
FROM enc
LEFT JOIN (SELECT * FROM best WHERE series = 'Damage') d USING (log_id, start_line)
LEFT JOIN (SELECT * FROM best WHERE series = 'Heal') h USING (log_id, start_line)
LEFT JOIN pairs p USING (log_id, start_line)
""")

SPELL_BREAKDOWN = over_events("""
SELECT *,
       total / nullif(sum(total) OVER (PARTITION BY log_id, start_line, series, actor), 0) AS share
FROM (
    SELECT log_id, start_line, series, actor, spell, count(*) AS n_events,
           sum(amount)::BIGINT AS total, max(amount) AS max_amount
    FROM by_time JOIN kinds ON ends_with(event_type, token)
    WHERE is_player GROUP BY ALL
)
""")

DAMAGE_TAKEN = over_events("""
SELECT log_id, start_line, target_unit,
       coalesce(sum(amount) FILTER (series = 'Damage'), 0)::BIGINT AS taken,
       coalesce(sum(amount) FILTER (series = 'Damage' AND actor = boss), 0)::BIGINT AS from_boss,
       coalesce(sum(amount) FILTER (series = 'Heal'), 0)::BIGINT AS healed
FROM by_time JOIN kinds ON ends_with(event_type, token)
WHERE contains(target_unit, '-') AND target_unit IS DISTINCT FROM boss
GROUP BY ALL
""")

PLAYER_ACTIVITY = over_events("""
SELECT log_id, start_line, actor, count(DISTINCT date_trunc('second', ts)) AS active_s,
       active_s / (duration_s + 1) AS active_share,
       max(greatest(epoch_us(ts) - epoch_us(previous_ts), epoch_us(next_ts) - epoch_us(ts))) // 1000
           AS longest_idle_ms
FROM (
    SELECT *, lag(ts, 1, start_ts) OVER w AS previous_ts, lead(ts, 1, end_ts) OVER w AS next_ts
    FROM by_time WHERE is_player
    WINDOW w AS (PARTITION BY log_id, start_line, actor ORDER BY ts)
)
GROUP BY log_id, start_line, actor, duration_s
""")

BURST_WINDOWS = over_events("""
SELECT DISTINCT ON (log_id, start_line, actor) *
FROM (
    SELECT log_id, start_line, actor, ts AS burst_start,
           (sum(amount) OVER w)::BIGINT AS burst_damage, count(*) OVER w AS n_hits
    FROM by_time WHERE is_player AND ends_with(event_type, '_DAMAGE') AND amount IS NOT NULL
    WINDOW w AS (
        PARTITION BY log_id, start_line, actor ORDER BY epoch_us(ts)
        RANGE BETWEEN CURRENT ROW AND 9999999 FOLLOWING
    )
)
ORDER BY burst_damage DESC, burst_start
""")

HEAL_RESPONSE_TIMES = over_events("""
WITH hits AS (
    SELECT * FROM by_line
    WHERE ends_with(event_type, '_DAMAGE') AND actor = boss
      AND contains(target_unit, '-') AND target_unit <> boss
),
heals AS (SELECT * FROM by_line WHERE ends_with(event_type, '_HEAL'))
SELECT hit.log_id, hit.line_no, hit.start_line, hit.target_unit, heal.line_no AS heal_line,
       heal.actor AS healer, floor((epoch_us(heal.ts) - epoch_us(hit.ts)) / 1000)::BIGINT AS wait_ms
FROM hits hit ASOF LEFT JOIN heals heal
  ON hit.log_id = heal.log_id AND hit.start_line = heal.start_line
 AND hit.target_unit = heal.target_unit AND hit.line_no < heal.line_no
""")

DEATH_RECAPS = over_events("""
WITH deaths AS (
    SELECT *, row_number() OVER (PARTITION BY log_id, start_line, target_unit ORDER BY line_no) AS n
    FROM by_line
    WHERE event_type = 'UNIT_DOWN'
      AND contains(target_unit, '-') AND target_unit IS DISTINCT FROM boss
),
received AS (SELECT * FROM by_line JOIN kinds ON ends_with(event_type, token))
SELECT d.log_id, d.line_no, d.start_line, d.target_unit, n::INT AS death_no,
       date_diff('second', date_trunc('second', d.start_ts), date_trunc('second', d.ts))
           AS elapsed_s,
       last(r.actor ORDER BY r.line_no) FILTER (series = 'Damage') AS last_attacker,
       last(r.spell ORDER BY r.line_no) FILTER (series = 'Damage') AS last_spell,
       last(r.amount ORDER BY r.line_no) FILTER (series = 'Damage') AS last_amount,
       coalesce(sum(r.amount) FILTER (series = 'Damage'), 0)::BIGINT AS taken,
       coalesce(sum(r.amount) FILTER (series = 'Heal'), 0)::BIGINT AS healed
FROM deaths d LEFT JOIN received r
  ON r.log_id = d.log_id AND r.start_line = d.start_line
 AND r.target_unit = d.target_unit AND r.line_no < d.line_no
GROUP BY ALL
""")

INCREMENTAL_METER_REFRESH = over_events("""
SELECT e.log_id, start_line, e.actor, count(*) AS n_events, sum(e.amount)::BIGINT AS total,
       date_trunc('month', max(greatest(e.received_at, opening.received_at, closing.received_at)))
           ::DATE AS last_load
FROM by_time e
JOIN ev opening ON opening.log_id = e.log_id AND opening.line_no = start_line
JOIN ev closing ON closing.log_id = e.log_id AND closing.line_no = end_line
WHERE is_player AND ends_with(e.event_type, '_DAMAGE')
GROUP BY ALL
""")

AURA_UPTIME = over_events("""
WITH states AS (
    SELECT log_id, target_unit AS unit, spell AS aura, event_type, ts AS since,
           lead(ts) OVER (PARTITION BY log_id, target_unit, spell ORDER BY ts, line_no) AS until
    FROM ev WHERE event_type IN ('AURA_GAINED', 'AURA_LOST') AND spell IS NOT NULL
),
units AS (
    SELECT DISTINCT log_id, start_line, start_ts, end_ts, unnest([actor, target_unit]) AS unit
    FROM by_time
),
held AS (
    SELECT *, epoch_us(least(until, end_ts)) - epoch_us(greatest(since, start_ts)) AS micros
    FROM units JOIN states USING (log_id, unit) WHERE event_type = 'AURA_GAINED' AND micros > 0
)
SELECT log_id, start_line, unit, aura, (sum(micros) // 1000)::BIGINT AS uptime_ms,
       sum(micros) / (epoch_us(end_ts) - epoch_us(start_ts)) AS share
FROM held GROUP BY log_id, start_line, unit, aura, start_ts, end_ts
""")
