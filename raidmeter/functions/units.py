"""Expressions that identify players, bosses and other units by name, using literal string matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Players are named Name-Realm.
REALM_SEPARATOR = "-"


def has_realm(unit_col: str = "actor") -> Column:
    """Check whether a name contains the realm separator, as player names do."""
    return F.expr(f"contains({unit_col}, '{REALM_SEPARATOR}')")


def realm(unit_col: str = "actor") -> Column:
    """Extract the realm: the text after the name's first hyphen."""
    return F.expr(f"substr({unit_col}, instr({unit_col}, '{REALM_SEPARATOR}') + 1)")


def is_boss(unit_col: str = "actor") -> Column:
    """Check whether a unit is the boss of the row's encounter. A null boss never matches."""
    return F.expr(f"coalesce({unit_col} = boss, false)")


def is_player(unit_col: str = "actor") -> Column:
    """Check whether a unit is a player, excluding the encounter's boss, whose name may have a hyphen."""
    return has_realm(unit_col) & ~is_boss(unit_col)


def is_non_boss_unit(unit_col: str = "actor") -> Column:
    """Check whether a unit is non-null and is neither the boss nor named after it (e.g. a summon)."""
    return F.expr(
        f"{unit_col} IS NOT NULL AND NOT coalesce(contains({unit_col}, boss), false)"
    )
