"""Expressions that classify events as encounter markers, damage or healing."""

from collections.abc import Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that the game writes into event types.
START_TOKEN = "ENCOUNTER_START"
END_TOKEN = "ENCOUNTER_END"
DAMAGE_TOKEN = "_DAMAGE"
HEAL_TOKEN = "_HEAL"
SPELL_DAMAGE_TOKEN = "SPELL_DAMAGE"
DEATH_TOKEN = "UNIT_DOWN"
AURA_GAINED = "AURA_GAINED"
AURA_LOST = "AURA_LOST"


class Series(NamedTuple):
    """A metric series (damage or healing): its output label, column name and log token."""

    label: str
    name: str
    token: str


DAMAGE = Series("Damage", "damage", DAMAGE_TOKEN)
HEAL = Series("Heal", "heal", HEAL_TOKEN)
ALL_SERIES = (DAMAGE, HEAL)


class MatchRule(Enum):
    """Rules for matching an event to a series."""

    SUFFIX = "suffix"  # the event type ends with the token; used by leaderboards
    CONTAINS = "contains"  # the event type contains the token (case-insensitive); used by timelines
    LINE = "line"  # the raw line contains the token; used by unit totals


# For CONTAINS, the substring check short-circuits the slower regex on most rows.
_RULE_PREDICATES = {
    MatchRule.SUFFIX: "endswith(event_type, '{token}')",
    MatchRule.CONTAINS: "contains(event_type, '{token}') OR event_type RLIKE '(?i){token}'",
    MatchRule.LINE: "contains(line, '{token}')",
}


def in_series(rule: MatchRule, *series: Series) -> Column:
    """Check whether an event belongs to any of the given series."""
    return F.expr(
        " OR ".join(_RULE_PREDICATES[rule].format(token=s.token) for s in series)
    )


def series_flags(
    rule: MatchRule, series: Sequence[Series] = ALL_SERIES
) -> list[Column]:
    """Build the ``is_damage`` and ``is_heal`` flag columns. An event can match both."""
    return [in_series(rule, s).alias(f"is_{s.name}") for s in series]


def extract_tokens(text_col: str) -> Column:
    """Extract known tokens into a compact string that matches the same line rules as the full text."""
    tokens = START_TOKEN, END_TOKEN, DAMAGE_TOKEN, HEAL_TOKEN, SPELL_DAMAGE_TOKEN
    token_exprs = (
        f"IF(contains({text_col}, '{token}'), '{token}', NULL)" for token in tokens
    )
    return F.expr(f"concat_ws(',', {', '.join(token_exprs)})")


def series_from_suffix() -> Column:
    """Derive the ``series`` label using the suffix rule, whose matches are mutually exclusive."""
    is_damage, is_heal = (in_series(MatchRule.SUFFIX, series) for series in ALL_SERIES)
    return F.when(is_damage, DAMAGE.label).when(is_heal, HEAL.label).alias("series")


def is_marker(text_col: str = "event_type") -> Column:
    """Check whether an event starts or ends an encounter."""
    return F.expr(
        f"contains({text_col}, '{START_TOKEN}') OR contains({text_col}, '{END_TOKEN}')"
    )


def marker_kind() -> Column:
    """Classify a marker event as ``start`` or ``end``."""
    return F.expr(f"IF(contains(event_type, '{START_TOKEN}'), 'start', 'end')")


def is_death() -> Column:
    """Check whether an event records its target's death."""
    return F.expr(f"event_type = '{DEATH_TOKEN}'")


def is_rotation_cast(text_col: str = "event_type") -> Column:
    """Check whether an event counts towards a rotation: spell damage with a non-null spell name."""
    return F.expr(f"contains({text_col}, '{SPELL_DAMAGE_TOKEN}') AND spell IS NOT NULL")
