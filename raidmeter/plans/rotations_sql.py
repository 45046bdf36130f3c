"""SQL equivalents of the rotation queries."""

from raidmeter.plans.archive_sql import over_events

SPELL_STREAM = over_events("""
SELECT log_id, start_line, actor, pos, line_no, spell,
       ahead[2] AS next_1, ahead[3] AS next_2, ahead[4] AS next_3, ahead[5] AS next_4
FROM casts
""")

SPELL_NGRAMS = over_events(
    "SELECT log_id, start_line, actor, pos, length, line_no, pattern FROM runs"
)

FREQUENT_SEQUENCES = over_events("SELECT * FROM frequent")

PATTERN_OCCURRENCES = over_events(
    "SELECT log_id, start_line, actor, pos, length, line_no, pattern FROM occurrences"
)

LONGEST_SEQUENCE = over_events("""
SELECT log_id, start_line, actor, len(spells) AS n_spells,
       coalesce(length, 0) AS longest, coalesce(n_patterns, 0) AS n_patterns
FROM sequences LEFT JOIN (
    SELECT DISTINCT ON (log_id, start_line, actor) log_id, start_line, actor, length,
           count(*) AS n_patterns
    FROM frequent GROUP BY ALL ORDER BY length DESC
) USING (log_id, start_line, actor)
""")

UNBOUNDED_ROTATION = over_events("""
WITH RECURSIVE grown AS (
    SELECT log_id, start_line, actor, pos, length, pattern, support
    FROM occurrences WHERE length = 2
    UNION ALL
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY log_id, start_line, actor, longer) AS support
        FROM (
            SELECT log_id, start_line, actor, grown.pos, length + 1,
                   pattern || ' > ' || spell AS longer
            FROM grown JOIN casts USING (log_id, start_line, actor)
            WHERE casts.pos = grown.pos + length
        )
    )
    WHERE support > 5
)
SELECT DISTINCT ON (log_id, start_line, actor)
       log_id, start_line, actor, length, pattern, support, pos AS first_pos
FROM grown ORDER BY length DESC, support DESC, pos
""")

MAXIMAL_ROTATIONS = over_events("""
SELECT * FROM frequent ANTI JOIN (
    SELECT log_id, start_line, actor, piece.length, piece.pattern
    FROM occurrences piece JOIN occurrences whole USING (log_id, start_line, actor)
    WHERE piece.length < whole.length
      AND piece.pos BETWEEN whole.pos AND whole.pos + whole.length - piece.length
) USING (log_id, start_line, actor, length, pattern)
""")

_DAMAGE_RATES = (
    "(SELECT log_id, start_line, actor, rate FROM boards WHERE series = 'Damage')"
)

ROTATION_COVERAGE = over_events(f"""
WITH covered AS (
    SELECT DISTINCT log_id, start_line, actor, unnest([pos, pos + 1, pos + 2]) AS pos, true AS hit
    FROM occurrences WHERE length = 3
),
marked AS (
    SELECT log_id, start_line, actor, hit,
           lag(hit, 1, true) OVER (PARTITION BY log_id, start_line, actor ORDER BY pos) AS after_hit
    FROM casts LEFT JOIN covered USING (log_id, start_line, actor, pos)
    WHERE contains(actor, '-')
)
SELECT log_id, start_line, actor, count(*) AS n_spells, count(hit) AS n_covered,
       count(hit) / count(*) AS coverage,
       count(*) FILTER (hit IS NULL AND after_hit) AS n_breaks, rate
FROM marked LEFT JOIN {_DAMAGE_RATES} USING (log_id, start_line, actor)
GROUP BY ALL
""")

SPELL_TRANSITIONS = over_events("""
SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY actor, spell) AS probability
FROM (
    SELECT actor, spell, ahead[2] AS next_spell, count(*) AS n_pairs
    FROM casts WHERE contains(actor, '-') AND len(ahead) > 1 GROUP BY ALL
)
""")

OPENING_SEQUENCES = over_events("""
SELECT *, (row_number() OVER (PARTITION BY boss ORDER BY n_uses DESC, opening))::INT AS rank
FROM (
    SELECT boss, pattern AS opening, count(*) AS n_uses, count(DISTINCT actor) AS n_players
    FROM runs WHERE pos = 0 AND length = 5 AND boss IS NOT NULL AND contains(actor, '-')
    GROUP BY ALL
)
QUALIFY rank <= 10
""")

BOSS_COMMON_ROTATIONS = over_events(f"""
SELECT *, (row_number() OVER (
    PARTITION BY boss, length ORDER BY n_players DESC, support DESC, pattern))::INT AS rank
FROM (
    SELECT boss, length, pattern, count(DISTINCT actor) AS n_players,
           sum(support)::BIGINT AS support, avg(rate) AS mean_rate
    FROM frequent JOIN enc USING (log_id, start_line)
    LEFT JOIN {_DAMAGE_RATES} USING (log_id, start_line, actor)
    WHERE boss IS NOT NULL AND contains(actor, '-')
    GROUP BY ALL
)
QUALIFY rank <= 10
""")

_SPELLS_USED = """
SELECT DISTINCT log_id, start_line, actor, spell FROM by_time
WHERE contains(lower(event_type), '_damage') AND actor IS NOT NULL AND spell IS NOT NULL
"""

DISTINCT_SPELLS = over_events(_SPELLS_USED)

WATCHED_NAME_SPELLS = over_events(f"""
SELECT DISTINCT log_id, start_line, watch_id, spell
FROM ({_SPELLS_USED})
JOIN watched_names ON fragment <> '' AND contains(lower(actor), lower(fragment))
""")

# Recursively extend spell patterns in ascending ``items.place`` order, pruning by minimum support.
_PATTERN_GROWTH_CTES = """
owners AS (SELECT DISTINCT log_id, start_line, actor FROM items),
grown AS (
    SELECT *, []::VARCHAR[] AS spells, -1::BIGINT AS place, 0::BIGINT AS support FROM owners
    UNION ALL
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY longer) AS support
        FROM (
            SELECT log_id, start_line, actor, list_append(spells, spell) AS longer, min(items.place)
            FROM grown JOIN items USING (log_id, start_line, actor)
            WHERE items.place > grown.place AND len(spells) < 5
            GROUP BY ALL
        )
    )
    WHERE support > 5 AND support * 20 >= (SELECT count(*) FROM owners)
),
common AS (SELECT DISTINCT spells, support FROM grown WHERE len(spells) > 0)
"""

GAPPED_SPELL_PATTERNS = over_events(f"""
WITH RECURSIVE items AS (SELECT log_id, start_line, actor, spell, pos AS place FROM casts),
{_PATTERN_GROWTH_CTES}
SELECT len(spells)::INT AS length, array_to_string(spells, ' > ') AS pattern, support
FROM common WHERE len(spells) > 1
""")

_FREQUENT_ITEMSETS = f"""
WITH RECURSIVE items AS (
    SELECT *, dense_rank() OVER (ORDER BY spell) AS place FROM ({_SPELLS_USED})
),
{_PATTERN_GROWTH_CTES}
"""

SPELL_ITEMSETS = over_events(f"""
{_FREQUENT_ITEMSETS}
SELECT len(spells)::INT AS n_spells, array_to_string(spells, ' + ') AS spells, support
FROM common WHERE len(common.spells) > 1
""")

SPELL_ASSOCIATION_RULES = over_events(f"""
{_FREQUENT_ITEMSETS}
SELECT array_to_string(others.spells, ' + ') AS antecedent, consequent, rule.support,
       rule.support / others.support AS confidence,
       confidence / (single.support / (SELECT count(*) FROM owners)) AS lift
FROM (SELECT *, unnest(spells) AS consequent FROM common) rule
JOIN common others ON others.spells = [spell FOR spell IN rule.spells IF spell <> consequent]
JOIN common single ON single.spells = [consequent]
WHERE rule.support * 5 >= others.support * 4
""")
