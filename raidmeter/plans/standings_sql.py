"""SQL versions of the queries that compare performance across encounters."""

from raidmeter.plans.archive_sql import over_events

OVERALL_RANKING_EXPORT = over_events("""
SELECT *, row_number() OVER (PARTITION BY series ORDER BY rate DESC, actor) AS position
FROM (
    SELECT series, actor, sum(total) / sum(duration_s) AS rate
    FROM boards WHERE boards.rate IS NOT NULL GROUP BY ALL
)
""")

BOSS_TOP_PLAYERS = over_events("""
SELECT boss, series, actor,
       (row_number() OVER (PARTITION BY boss, series ORDER BY rate DESC, actor))::INT AS rank,
       rate, log_id, start_line, n_encounters
FROM (
    SELECT DISTINCT ON (boss, series, actor) * EXCLUDE (rank),
           count(*) OVER (PARTITION BY boss, series, actor) AS n_encounters
    FROM rated ORDER BY rate DESC, log_id, start_line
)
QUALIFY rank <= 100
""")

RATE_PERCENTILES = over_events("""
SELECT log_id, start_line, series, actor, boss, rate,
       count(*) OVER (PARTITION BY boss, series) AS n_peers,
       100 * (rank() OVER (PARTITION BY boss, series ORDER BY rate) - 1) / greatest(n_peers - 1, 1)
           AS percentile
FROM rated
""")

PLAYER_PROGRESS = over_events("""
SELECT *, best_before IS NULL OR rate > best_before AS is_record
FROM (
    SELECT log_id, start_line, actor, boss, start_ts, (row_number() OVER w)::INT AS attempt_no,
           rate, lag(rate) OVER w AS previous_rate,
           max(rate) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM rated WHERE series = 'Damage'
    WINDOW w AS (PARTITION BY actor, boss ORDER BY start_ts, log_id, start_line)
)
""")

BOSS_REALM_ROLLUP = over_events("""
SELECT boss, realm, count(DISTINCT actor) AS n_players,
       count(DISTINCT (log_id, start_line)) AS n_encounters,
       sum(total)::BIGINT AS total, sum(total) / sum(duration_s) AS rate
FROM (SELECT *, substr(actor, strpos(actor, '-') + 1) AS realm FROM rated WHERE series = 'Damage')
GROUP BY CUBE (boss, realm) HAVING count(*) > 0
""")

_STRENGTH_ITERATION = """
levels_{n} AS MATERIALIZED (
    SELECT boss, avg(y - strength) AS level
    FROM logs JOIN strengths_{before} USING (actor) GROUP BY boss
),
strengths_{n} AS MATERIALIZED (
    SELECT actor, count(*) AS n_encounters, sum(y - level) / (count(*) + 1) AS strength
    FROM logs JOIN levels_{n} USING (boss) GROUP BY actor
)
"""

PLAYER_STRENGTH_RATINGS = over_events(f"""
WITH logs AS MATERIALIZED (
    SELECT actor, boss, ln(rate) AS y FROM rated WHERE series = 'Damage' AND rate > 0
),
strengths_0 AS (SELECT DISTINCT actor, 0 AS strength FROM logs),
{", ".join(_STRENGTH_ITERATION.format(n=n, before=n - 1) for n in range(1, 11))}
SELECT actor, n_encounters, exp(strength) AS rating FROM strengths_10
""")

RANKING_AUDIT = over_events("""
WITH implausible AS (
    SELECT log_id, line_no, series FROM ev JOIN kinds ON ends_with(event_type, token)
    WHERE amount > 0
    QUALIFY amount > 100::HUGEINT * quantile_disc(amount, 0.5) OVER (PARTITION BY event_type, spell)
),
excess AS (
    SELECT log_id, start_line, series, actor, count(*) AS n_implausible, sum(amount) AS surplus
    FROM by_time JOIN implausible USING (log_id, line_no) GROUP BY ALL
)
SELECT log_id, start_line, series, actor, total, rank, n_implausible,
       (total - coalesce(surplus, 0))::BIGINT AS clean_total,
       (row_number() OVER (
           PARTITION BY log_id, start_line, series
           ORDER BY clean_total / nullif(duration_s, 0) DESC NULLS LAST, actor
       ))::INT AS clean_rank
FROM boards LEFT JOIN excess USING (log_id, start_line, series, actor)
QUALIFY n_implausible > 0
""")
