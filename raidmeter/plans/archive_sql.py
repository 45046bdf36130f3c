"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

# Parses ``lines`` into ``ev``. {year} is the SQL expression for the year of each row in ``heads``.
_PARSING_CTES = r"""
fields AS (
    SELECT *, [nullif(replace(field, '"', ''), '')
               FOR field IN regexp_extract_all(',' || line, ',("[^"]*"?|[^,]*)', 1)] AS f
    FROM lines
),
heads AS (
    SELECT *, regexp_extract(
        f[1], '(?s)^(\d\d?)/(\d\d?) ((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d\d\d)  +([^ ].*)$',
        ['month', 'day', 'time', 'event_type']) AS head,
        try_cast(head['month'] AS INT) AS month,
        '-' || head['month'] || '-' || head['day'] || ' ' || head['time'] AS yearless
    FROM fields
),
dated AS (
    SELECT log_id, line_no, line, f[1] AS field_0,
           try_cast(({year}) || yearless AS TIMESTAMP) AS ts,
           head.event_type AS event_type, f[3] AS actor, f[7] AS target_unit, f[11] AS spell,
           CASE WHEN regexp_full_match(f[26], '[+-]?\d+')
                THEN try_cast(f[26] AS BIGINT) END AS amount
    FROM heads
),
ev AS (SELECT * FROM dated WHERE ts IS NOT NULL)
"""

YEAR_FROM_FIRST_LINE = """
2000 + (month < arg_min(month, line_no)
    FILTER (try_cast('2000' || yearless AS TIMESTAMP) IS NOT NULL) OVER (PARTITION BY log_id))::INT
"""

YEAR_FROM_RECEIPT = "year(received_at) - (month - month(received_at) > 6)::INT"

_FILE_LINES_CTES = r"""
texts AS (
    SELECT *, regexp_replace(file_text, '^\x{FEFF}', '') AS body FROM log_files WHERE body <> ''
),
file_lines AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
    FROM (
        SELECT file_id, log_id, recorded_by, uploaded_at,
               regexp_split_to_array(regexp_replace(body, '(\r\n?|\n)\z', ''), '\r\n?|\n') AS parts
        FROM texts
    )
),
lines AS (SELECT file_id AS log_id, line_no, line FROM file_lines)
"""

# Strategies for deriving encounters from the markers.
ALL_ENCOUNTERS = """
SELECT log_id, line_no AS start_line, next_line AS end_line, boss, ts AS start_ts, next_ts AS end_ts
FROM markers WHERE kind = 'start' AND next_kind = 'end'
"""

_FIRST_MARKERS = """
SELECT log_id, s.line_no AS start_line, e.line_no AS end_line,
       s.boss, s.ts AS start_ts, e.ts AS end_ts
FROM (SELECT DISTINCT ON (log_id) * FROM markers WHERE kind = 'start' ORDER BY {order}) s
JOIN (SELECT DISTINCT ON (log_id) * FROM markers WHERE kind = 'end' ORDER BY {order}) e
  USING (log_id)
"""
FIRST_ENCOUNTER_BY_LINE = (
    _FIRST_MARKERS.format(order="line_no") + "WHERE s.line_no < e.line_no"
)
FIRST_ENCOUNTER_BY_TIME = _FIRST_MARKERS.format(order="ts, boss NULLS LAST")

_ANALYSIS_CTES = """
kinds(series, token) AS (VALUES ('Damage', '_DAMAGE'), ('Heal', '_HEAL')),
markers AS (
    SELECT *, lead(kind) OVER w AS next_kind, lead(line_no) OVER w AS next_line,
           lead(ts) OVER w AS next_ts
    FROM (
        SELECT log_id, line_no, ts, actor AS boss,
               CASE WHEN contains(event_type, 'ENCOUNTER_START') THEN 'start'
                    WHEN contains(event_type, 'ENCOUNTER_END') THEN 'end' END AS kind
        FROM ev WHERE kind IS NOT NULL
    )
    WINDOW w AS (PARTITION BY log_id ORDER BY line_no)
),
enc AS (
    SELECT *, date_diff('second', date_trunc('second', start_ts), date_trunc('second', end_ts))
        AS duration_s
    FROM ({encounters})
),
by_time AS (
    SELECT *, coalesce(contains(actor, '-') AND actor IS DISTINCT FROM boss, false) AS is_player
    FROM ev JOIN enc USING (log_id) WHERE ts > start_ts AND ts < end_ts
),
by_line AS (
    SELECT *, coalesce(contains(actor, '-') AND actor IS DISTINCT FROM boss, false) AS is_player
    FROM ev JOIN enc USING (log_id) WHERE line_no > start_line AND line_no < end_line
),
apart_from_boss AS (
    SELECT * FROM by_line WHERE actor IS NOT NULL AND (boss IS NULL OR NOT contains(actor, boss))
),
boards AS (
    SELECT log_id, start_line, series, actor, boss, start_ts, duration_s,
           sum(amount)::BIGINT AS total, total / nullif(duration_s, 0) AS rate,
           (row_number() OVER (
               PARTITION BY log_id, start_line, series ORDER BY rate DESC NULLS LAST, actor
           ))::INT AS rank
    FROM by_time JOIN kinds ON ends_with(event_type, token)
    WHERE is_player
    GROUP BY log_id, start_line, series, actor, boss, start_ts, duration_s
),
rated AS (SELECT * FROM boards WHERE rate IS NOT NULL AND boss IS NOT NULL),
points AS (
    SELECT *, date_diff('second', min(second_ts) FILTER (series = 'Damage')
                                      OVER (PARTITION BY log_id, start_line), second_ts) AS offset_s
    FROM (
        SELECT log_id, start_line, series, date_trunc('second', ts) AS second_ts,
               sum(amount)::BIGINT AS total
        FROM by_time JOIN kinds ON contains(lower(event_type), lower(token))
        GROUP BY ALL
    )
),
casts AS (
    SELECT *, row_number() OVER w - 1 AS pos,
           list(spell) OVER (w ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS ahead
    FROM ({casts})
    WINDOW w AS (PARTITION BY log_id, start_line, actor ORDER BY line_no)
),
sequences AS (
    SELECT log_id, start_line, actor, boss, list(spell ORDER BY pos) AS spells
    FROM casts GROUP BY ALL
),
runs AS (
    SELECT * EXCLUDE (ahead), ahead[1:length] AS spells, array_to_string(spells, ' > ') AS pattern
    FROM casts JOIN (VALUES (2), (3), (4), (5)) lengths(length) ON len(ahead) >= length
),
frequent AS (
    SELECT log_id, start_line, actor, length, pattern, count(*) AS support
    FROM runs GROUP BY ALL HAVING support > 5
),
occurrences AS (SELECT * FROM runs JOIN frequent USING (log_id, start_line, actor, length, pattern))
"""

ACTOR_CASTS = """
SELECT log_id, start_line, actor, boss, start_ts, line_no, spell
FROM apart_from_boss WHERE contains(event_type, 'SPELL_DAMAGE') AND spell IS NOT NULL
"""


def _build_statement(
    event_ctes: str,
    query: str,
    encounters: str = ALL_ENCOUNTERS,
    casts: str = ACTOR_CASTS,
) -> str:
    analysis_ctes = _ANALYSIS_CTES.format(encounters=encounters, casts=casts)
    return f"WITH {event_ctes}, {analysis_ctes} SELECT * FROM ({query})"


def over_events(query: str) -> str:
    """Build a full statement for ``query`` with the shared CTEs reading from ``combat_events``."""
    return _build_statement("ev AS (SELECT DISTINCT * FROM combat_events)", query)


def over_lines(query: str, year_expr: str = YEAR_FROM_FIRST_LINE) -> str:
    """Build a full statement for ``query`` with the shared CTEs reading from ``log_lines``."""
    lines_cte = "lines AS (SELECT DISTINCT * FROM log_lines)"
    return _build_statement(
        f"{lines_cte}, {_PARSING_CTES.format(year=year_expr)}", query
    )


def over_files(
    query: str, encounters: str = FIRST_ENCOUNTER_BY_LINE, casts: str = ACTOR_CASTS
) -> str:
    """Build a full statement for ``query`` over ``log_files``, treating each file as one log."""
    parsing_ctes = _PARSING_CTES.format(year=YEAR_FROM_FIRST_LINE)
    return _build_statement(
        f"{_FILE_LINES_CTES}, {parsing_ctes}", query, encounters, casts
    )
