"""SQL versions of the timeline queries."""

from raidmeter.plans.archive_sql import over_events

_TIMELINE = "SELECT log_id, start_line, second_ts, total FROM points"

DAMAGE_TIMELINE = over_events(f"{_TIMELINE} WHERE series = 'Damage'")

HEAL_TIMELINE = over_events(f"{_TIMELINE} WHERE series = 'Heal'")

ACTIVE_SECONDS = over_events("""
SELECT DISTINCT log_id, start_line, date_trunc('second', ts) AS second_ts,
       (hour(ts) * 3600 + minute(ts) * 60 + second(ts))::INT AS second_of_day
FROM by_time
""")

STACKED_SERIES = over_events(
    "SELECT log_id, start_line, series, second_ts, offset_s, total FROM points"
)

_ALIGNED = """
SELECT log_id, start_line, second_ts, offset_s,
       max(total) FILTER (series = 'Damage') AS damage, max(total) FILTER (series = 'Heal') AS heal
FROM points GROUP BY ALL
"""

ALIGNED_SERIES = over_events(_ALIGNED)

SMOOTHED_TIMELINE = over_events(f"""
WITH seconds AS (
    SELECT *, date_trunc('second', start_ts) + to_seconds(elapsed_s) AS second_ts
    FROM (SELECT log_id, start_line, start_ts, unnest(range(duration_s + 1)) AS elapsed_s FROM enc)
),
gapless AS (
    SELECT log_id, start_line, elapsed_s, coalesce(damage, 0) AS damage, coalesce(heal, 0) AS heal
    FROM seconds LEFT JOIN ({_ALIGNED}) USING (log_id, start_line, second_ts)
)
SELECT *, avg(damage) OVER (w ROWS 9 PRECEDING) AS damage_avg,
       avg(heal) OVER (w ROWS 9 PRECEDING) AS heal_avg,
       (sum(damage) OVER w)::BIGINT AS damage_so_far, (sum(heal) OVER w)::BIGINT AS heal_so_far
FROM gapless
WINDOW w AS (PARTITION BY log_id, start_line ORDER BY elapsed_s)
""")

BOSS_DAMAGE_PROFILE = over_events("""
SELECT boss, bucket_s, count(*) AS n_encounters, avg(damage) AS mean_damage,
       median(damage) AS median_damage, max(damage) AS max_damage
FROM (
    SELECT log_id, start_line, boss, offset_s // 10 * 10 AS bucket_s, sum(total)::BIGINT AS damage
    FROM points JOIN enc USING (log_id, start_line)
    WHERE series = 'Damage' AND total IS NOT NULL AND boss IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
""")
