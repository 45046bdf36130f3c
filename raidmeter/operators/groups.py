"""Detect player communities and match recordings of the same fight across logs."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.functions.clock import to_clock_second, floor_time
from raidmeter.functions.units import has_realm, is_non_boss_unit, is_player
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.scaling.components import connected_components
from raidmeter.scaling.joins import skew_join
from raidmeter.scaling.scratch import checkpoint, checkpoint_with_stats

# Maximum start time difference and minimum roster Jaccard similarity for two recordings to match.
CLOCK_TOLERANCE_S = 5
MIN_OVERLAP = Fraction(1, 2)


def find_communities(log: CombatLog) -> DataFrame:
    """Group players connected by shared encounters and return each player's group name and size.

    Each member is linked only to the encounter's minimum actor name, which avoids all-pairs edges.
    """
    events = log.by_line("actor", where=has_realm(), once=False).where(
        is_non_boss_unit()
    )
    min_actor = F.min("actor").over(Window.partitionBy(*ENCOUNTER))
    members = events.select(*ENCOUNTER, "actor").distinct()
    edges = checkpoint(
        members.select(F.expr("actor AS child"), min_actor.alias("parent")).distinct()
    )
    components = _assign_components(
        edges.where("parent = child").select("child"), edges.where("parent < child")
    )
    return components.selectExpr(
        "child AS actor", "root AS group_name", "size AS group_size"
    )


def find_matching_encounters(
    log: CombatLog,
    tolerance_s: int = CLOCK_TOLERANCE_S,
    min_overlap: Fraction = MIN_OVERLAP,
) -> DataFrame:
    """Find encounter pairs across logs with the same boss, close start times and similar rosters.

    Two similar rosters must share one of their rarest players (prefix filtering; Bayardo, Ma and
    Srikant, 2007). Only those candidates are compared, so a popular boss or a player who appears
    in most fights does not cause an all-pairs comparison.
    """
    rosters = _get_rosters(log)
    return _filter_similar_pairs(
        _find_candidate_pairs(rosters, tolerance_s, min_overlap), rosters, min_overlap
    )


def group_recordings(
    log: CombatLog,
    tolerance_s: int = CLOCK_TOLERANCE_S,
    min_overlap: Fraction = MIN_OVERLAP,
) -> DataFrame:
    """Assign each encounter to the fight it records and add that fight's ``n_recordings``.

    Encounters that match directly or transitively (see ``find_matching_encounters``) form one
    fight. The encounter with the smallest key identifies the fight and is flagged ``is_first``, so
    filtering on that flag deduplicates fights.
    """
    rosters = _get_rosters(log)
    duplicate_groups = checkpoint(_group_duplicate_encounters(rosters, tolerance_s))
    boundary_encounters = duplicate_groups.where("is_outermost").hint("merge")
    boundary_rosters = checkpoint(
        rosters.join(boundary_encounters, ENCOUNTER, "left_semi")
    )
    pairs = _filter_similar_pairs(
        _find_candidate_pairs(boundary_rosters, tolerance_s, min_overlap),
        boundary_rosters,
        min_overlap,
    )
    match_edges = pairs.selectExpr(
        "struct(other_log_id AS log_id, other_start_line AS start_line) AS child",
        "struct(log_id, start_line) AS parent",
    )
    duplicate_edges = duplicate_groups.where(
        "is_shared AND encounter <> earliest"
    ).selectExpr(
        "greatest(encounter, earliest) AS child", "least(encounter, earliest) AS parent"
    )
    encounters = log.encounters.selectExpr("struct(log_id, start_line) AS child")
    return _assign_components(
        encounters, match_edges.unionByName(duplicate_edges)
    ).selectExpr(
        "child.*",
        "root.log_id AS first_log_id",
        "root.start_line AS first_start_line",
        "size AS n_recordings",
        "child = root AS is_first",
    )


def _assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the component ``root`` and ``size`` per ``child``. ``nodes`` must include every root."""
    parents = connected_components(edges).unionByName(
        nodes.selectExpr("child", "child AS parent")
    )
    assignments = checkpoint(
        parents.groupBy("child").agg(F.expr("min(parent) AS root"))
    )
    sizes = checkpoint_with_stats(
        assignments.groupBy("root").agg(F.expr("count(*) AS size"))
    )
    return skew_join(assignments, sizes, ["root"])


def _get_rosters(log: CombatLog) -> DataFrame:
    """Return one row per encounter and player, excluding encounters with a null boss."""
    events = log.by_line("actor", where=has_realm(), once=False)
    player_events = events.where(is_player() & F.expr("boss IS NOT NULL"))
    return checkpoint(
        player_events.select(*ENCOUNTER, "boss", "start_ts", "actor").distinct()
    )


def _group_duplicate_encounters(rosters: DataFrame, tolerance_s: int) -> DataFrame:
    """Map each ``encounter`` to the ``earliest`` with the same boss, roster and time bucket.

    A group that spans multiple logs (``is_shared``) is a single fight. Any encounter that matches a
    member also matches a boundary member (``is_outermost``): the earliest, the latest or, since
    matches must cross logs, the earliest or latest from the remaining logs. This avoids comparing
    duplicates pairwise, however many there are. In a single-log group, every member is flagged
    ``is_outermost``.
    """
    time_bucket = (
        floor_time("start_ts", tolerance_s) if tolerance_s else F.col("start_ts")
    )
    fingerprints = rosters.groupBy(*ENCOUNTER, "boss", "start_ts").agg(
        F.expr("struct(log_id, start_line) AS encounter"),
        F.expr("bit_xor(xxhash64(actor)) AS roster"),
        time_bucket.alias("slot"),
    )
    group_keys = ["boss", "roster", "slot"]
    bounds = fingerprints.groupBy(*group_keys).agg(
        F.expr("min(struct(start_ts, encounter)).encounter AS earliest"),
        F.expr("max(struct(start_ts, encounter)).encounter AS latest"),
    )
    exclude_log_template = "IF(log_id = {}.log_id, NULL, struct(start_ts, encounter))"
    all_bounds = (
        skew_join(fingerprints, checkpoint_with_stats(bounds), group_keys)
        .groupBy(bounds.columns)
        .agg(
            F.expr(
                f"min({exclude_log_template.format('earliest')}).encounter AS next_earliest"
            ),
            F.expr(
                f"max({exclude_log_template.format('latest')}).encounter AS next_latest"
            ),
        )
    )
    is_boundary = "encounter IN (earliest, latest, next_earliest, next_latest)"
    return skew_join(
        fingerprints, checkpoint_with_stats(all_bounds), group_keys
    ).selectExpr(
        "*",
        "next_latest IS NOT NULL AS is_shared",
        f"NOT is_shared OR {is_boundary} AS is_outermost",
    )


def _rank_players_by_rarity(rosters: DataFrame) -> DataFrame:
    """Add roster ``size`` and ``n_from_here``, the player's rank in it (1 is the most frequent)."""
    with_counts = skew_join(
        rosters, checkpoint_with_stats(rosters.groupBy("actor").count()), ["actor"]
    )
    roster_window = Window.partitionBy(*ENCOUNTER)
    return with_counts.withColumns(
        {
            "size": F.count("*").over(roster_window),
            "n_from_here": F.row_number().over(
                roster_window.orderBy(F.desc("count"), "actor")
            ),
        }
    )


def _find_candidate_pairs(
    rosters: DataFrame, tolerance_s: int, min_overlap: Fraction
) -> DataFrame:
    """Use prefix filtering to find pairs from different logs that could reach ``min_overlap``."""
    numerator, denominator = min_overlap.as_integer_ratio()
    encounter_struct = "struct(log_id, start_line, start_ts, size)"
    members = checkpoint(
        _rank_players_by_rarity(rosters).withColumn(
            "second", to_clock_second("start_ts")
        )
    )
    time_bucket = f"second DIV {max(tolerance_s, 1)}"
    larger = members.where(
        f"n_from_here * {denominator} >= size * {numerator}"
    ).selectExpr(
        "boss", "actor", f"{time_bucket} AS slot", f"{encounter_struct} AS larger"
    )
    smaller = members.where(
        f"n_from_here * {denominator + numerator} >= size * {2 * numerator}"
    ).selectExpr(
        "boss",
        "actor",
        f"explode(sequence({time_bucket} - 1, {time_bucket} + 1)) AS slot",
        f"{encounter_struct} AS smaller",
    )
    pairs = skew_join(
        larger, checkpoint_with_stats(smaller), ["boss", "actor", "slot"]
    ).where(
        "smaller.size <= larger.size AND smaller.log_id <> larger.log_id"
        f" AND abs(smaller.start_ts - larger.start_ts) <= INTERVAL {tolerance_s:d} SECONDS"
    )
    return pairs.selectExpr(
        "least(smaller, larger).log_id AS log_id",
        "least(smaller, larger).start_line AS start_line",
        "greatest(smaller, larger).log_id AS other_log_id",
        "greatest(smaller, larger).start_line AS other_start_line",
        "boss",
        "smaller.size + larger.size AS sizes",
    ).distinct()


def _filter_similar_pairs(
    candidates: DataFrame, rosters: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Keep pairs with Jaccard similarity >= ``min_overlap``, adding ``n_shared`` and ``overlap``."""
    left_rosters = rosters.select(*ENCOUNTER, "actor")
    right_rosters = rosters.selectExpr(
        "log_id AS other_log_id", "start_line AS other_start_line", "actor"
    )
    shared_counts = (
        candidates.join(left_rosters.hint("merge"), ENCOUNTER)
        .join(right_rosters.hint("merge"), right_rosters.columns)
        .groupBy(*candidates.columns)
        .agg(F.expr("count(*) AS n_shared"))
    )
    numerator, denominator = min_overlap.as_integer_ratio()
    return shared_counts.where(
        f"n_shared * {denominator} >= (sizes - n_shared) * {numerator}"
    ).selectExpr("* EXCEPT (sizes)", "n_shared / (sizes - n_shared) AS overlap")
