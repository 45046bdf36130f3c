"""Tests that run queries on small archives and compare with hand-calculated results."""

import math
from datetime import timedelta

import pytest

from raidmeter.jobs import merge_recordings, ranking_audit, split_logs
from raidmeter.plans.catalog import QUERIES
from raidmeter.sources import outputs
from raidmeter.sources.tables import SCHEMAS
from tests.support import (
    Event,
    assert_same_rows,
    at,
    casting,
    create_combat_log,
    end,
    event_rows,
    create_df,
    heal,
    hit,
    render,
    collect_sorted_rows,
    start,
    write_archive,
)

ANA, BO, CY = "Ana-Realm", "Bo-Realm", "Cy-Realm"


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a query on the given logs or tables and returns sorted rows."""

    def run_query(query_name: str, *logs, **tables) -> list[tuple]:
        archive = write_archive(
            tmp_path / query_name, combat_events=event_rows(*logs), **tables
        )
        return collect_sorted_rows(QUERIES[query_name](spark, archive))

    return run_query


def fight_events(
    start_s: float, totals: dict[str, int | None], boss: str | None = "Warden"
) -> list[Event]:
    """Build the events of a ten-second encounter in which each player hits once."""
    hits = (hit(start_s + 1, actor, total) for actor, total in totals.items())
    return [start(start_s, boss), *hits, end(start_s + 10)]


def test_boss_attempts_ignore_null_bosses_and_negative_durations(ask):
    log = [
        start(0.9),
        end(10.1),
        *fight_events(20, {}, "Abbot"),
        *fight_events(40, {}, None),
    ]
    log += [start(60), end(55), start(50.5), end(53)]
    assert ask("boss_attempts", log) == [
        (1, 0, "Warden", 1, None, 10),
        (1, 2, "Abbot", 1, None, 10),
        (1, 6, "Warden", 2, 50, 10),
        (1, 8, "Warden", 3, -5, 13),
    ]


def test_activity_counts_distinct_seconds_and_idle_time_up_to_markers(ask):
    log = [start(0.5), hit(1.1), hit(1.9), hit(2), heal(7.25), hit(3, "Wolf"), end(9.2)]
    assert ask("player_activity", log) == [
        (1, 0, ANA, 2, 0.2, 7_200),
        (1, 0, CY, 1, 0.1, 6_750),
    ]


def test_multiple_hits_match_same_heal_despite_out_of_order_timestamps(ask):
    hits = [hit(second, "Warden", target=ANA) for second in (1, 3, 4)]
    log = [
        start(0),
        *hits[:2],
        heal(9, target=BO),
        heal(2.5, target=ANA),
        hits[2],
        end(9),
    ]
    assert ask("heal_response_times", [*log, heal(10, target=ANA)]) == [
        (1, 1, 0, ANA, 4, CY, 1_500),
        (1, 2, 0, ANA, 4, CY, -500),
        (1, 5, 0, ANA, None, None, None),
    ]


def test_spell_breakdown_handles_null_spells_and_zero_totals(ask):
    ana_hits = [
        hit(1, amount=100),
        hit(1, amount=200),
        hit(1, spell=None),
        hit(1, ANA, None, "Miss"),
    ]
    log = [start(0), *ana_hits, hit(1, BO, 5, "Give"), hit(1, BO, -5, "Take"), end(9)]
    assert [row[3:] for row in ask("spell_breakdown", log)] == [
        (ANA, None, 1, 100, 100, 0.25),
        (ANA, "Miss", 1, None, None, None),
        (ANA, "Strike", 2, 300, 200, 0.75),
        (BO, "Give", 1, 5, 5, None),
        (BO, "Take", 1, -5, -5, None),
    ]


def test_damage_taken_handles_hyphenated_boss_and_null_actor(ask):
    hits = [hit(1, "Old-King", 70, target=ANA), hit(1, None, 5, target=ANA)]
    events = [*hits, hit(1, target="Old-King"), heal(2, amount=None, target=BO), end(9)]
    logs = [start(0, "Old-King"), *events], [start(0, None), *hits, end(9)]
    assert ask("damage_taken", *logs) == [
        (1, 0, ANA, 75, 70, 0),
        (1, 0, BO, 0, 0, 0),
        (2, 0, ANA, 75, 0, 0),
    ]


def test_smoothing_fills_gaps_and_uses_ten_second_moving_average(ask):
    rows = ask(
        "smoothed_timeline", [start(0.5), hit(1), heal(3), end(11)], [start(5), end(1)]
    )
    assert [row[:3] for row in rows] == [(1, 0, second) for second in range(12)]
    assert [rows[second][3:] for second in (0, 1, 3, 10, 11)] == [
        (0, 0, 0.0, 0.0, 0, 0),
        (100, 0, 50.0, 0.0, 100, 0),
        (0, 100, 25.0, 25.0, 100, 100),
        (0, 0, 10.0, 10.0, 100, 100),
        (0, 0, 0.0, 10.0, 100, 100),
    ]


def test_median_is_interpolated_for_even_counts(ask):
    logs = [fight_events(0, {ANA: total}) for total in (10, 20, 100)] + [
        fight_events(0, {ANA: 9}, None)
    ]
    longer_log = [
        start(0),
        hit(5, amount=20),
        hit(14, amount=5),
        hit(15, amount=7),
        end(20),
    ]
    assert ask("boss_damage_profile", *logs, longer_log) == [
        ("Warden", 0, 4, 38.75, 22.5, 100),
        ("Warden", 10, 1, 7.0, 7.0, 7),
    ]


# Ana's best rate occurs twice and ties with Bo's. The second log has the earlier timestamps.
LEADERBOARD_LOGS = [
    fight_events(100, {ANA: 300, BO: 300})
    + fight_events(200, {ANA: 300, "Di-Far-Off": 100}),
    fight_events(0, {ANA: 200, BO: None})
    + fight_events(50, {ANA: 999}, None)
    + fight_events(70, {BO: 50}, "Abbot"),
]


def test_top_players_break_ties_by_encounter_and_name(ask):
    assert ask("boss_top_players", *LEADERBOARD_LOGS) == [
        ("Abbot", "Damage", BO, 1, 5.0, 2, 7, 1),
        ("Warden", "Damage", ANA, 1, 30.0, 1, 0, 3),
        ("Warden", "Damage", BO, 2, 30.0, 1, 0, 1),
        ("Warden", "Damage", "Di-Far-Off", 3, 10.0, 1, 4, 1),
    ]


def test_equal_rates_have_equal_percentiles(ask):
    assert sorted(row[4:] for row in ask("rate_percentiles", *LEADERBOARD_LOGS)) == [
        ("Abbot", 5.0, 1, 0.0),
        ("Warden", 10.0, 5, 0.0),
        ("Warden", 20.0, 5, 25.0),
        *[("Warden", 30.0, 5, 50.0)] * 3,
    ]


def test_progress_is_ordered_by_time_and_ties_are_not_personal_bests(ask):
    assert sorted(
        row[4:] for row in ask("player_progress", *LEADERBOARD_LOGS) if row[2] == ANA
    ) == [
        (at(0), 1, 20.0, None, None, True),
        (at(100), 2, 30.0, 20.0, 20.0, True),
        (at(200), 3, 30.0, 30.0, 30.0, False),
    ]


def test_rollup_counts_distinct_players_and_encounters_at_each_level(ask):
    assert ask("boss_realm_rollup", *LEADERBOARD_LOGS) == [
        (None, None, 3, 4, 1_250, 1_250 / 60),
        (None, "Far-Off", 1, 1, 100, 10.0),
        (None, "Realm", 2, 4, 1_150, 23.0),
        ("Abbot", None, 1, 1, 50, 5.0),
        ("Abbot", "Realm", 1, 1, 50, 5.0),
        ("Warden", None, 3, 3, 1_200, 24.0),
        ("Warden", "Far-Off", 1, 1, 100, 10.0),
        ("Warden", "Realm", 2, 3, 1_100, 27.5),
    ]


def test_single_encounter_moves_rating_halfway(ask):
    ratings = ask(
        "player_strength_ratings", fight_events(0, {ANA: 400, BO: 100, CY: 0})
    )
    assert_same_rows(ratings, [(ANA, 1, math.sqrt(2)), (BO, 1, math.sqrt(0.5))])


def test_opening_sequences_require_five_spells_cast_by_a_player(ask):
    logs = [casting("BBBBBA"), casting("BBBBB"), casting("CCCCC", BO), casting("ACCCC")]
    assert ask(
        "opening_sequences", *logs, casting("AAAA"), casting("AAAAA", "Wolf")
    ) == [
        ("Warden", "A > C > C > C > C", 1, 1, 2),
        ("Warden", "B > B > B > B > B", 2, 1, 1),
        ("Warden", "C > C > C > C > C", 1, 1, 3),
    ]


def test_common_rotations_rank_by_player_count_before_support(ask):
    logs = [
        casting("B" * 7),
        casting("B" * 7, BO),
        *[casting("A" * 7)] * 3,
        casting("A" * 6, BO),
    ]
    assert ask("boss_common_rotations", *logs) == [
        ("Warden", 2, "A > A", 1, 18, 87.5, 2),
        ("Warden", 2, "B > B", 2, 12, 87.5, 1),
    ]


def test_association_rule_confidence_threshold_is_inclusive(ask):
    baskets = list(map(casting, ["ABA"] * 8 + ["A"] * 2 + ["B"] * 3 + ["CD"] * 5))
    assert ask("spell_itemsets", *baskets) == [(2, "A + B", 8)]
    assert_same_rows(
        ask("spell_association_rules", *baskets), [("A", "B", 8, 0.8, 0.8 * 18 / 11)]
    )


def test_missing_line_ranges_start_from_line_zero(ask):
    line_keys = [(1, -3), (1, 2), (1, 2), (1, 3), (1, 10**9), (2, 0), (2, 1)]
    lines = [(*key, None, at(0)) for key in line_keys]
    expected = [(1, 0, 1, 2), (1, 4, 10**9 - 1, 10**9 - 4)]
    assert ask("missing_line_ranges", log_lines=lines) == expected


def test_quality_report_assigns_each_line_to_one_category(ask):
    events = map(render, [hit(5), hit(4, amount=None), start(4), heal(6, amount=None)])
    # Mix synthetic malformed lines with real events.
    texts = [None, " ", "c0,c1", "junk", "\t", *events]
    lines = [(1, line_no, text, at(0)) for line_no, text in enumerate(texts)]
    assert ask("log_quality_report", log_lines=lines + lines[-3:]) == [
        (1, 9, 3, 2, 1, 4, 2, 2, 1)
    ]


def test_top_actors_include_non_players_and_empty_encounters(ask):
    casts = [hit(1, actor, 10, spell) for actor, spell in [(BO, "Z"), (ANA, "A")] * 7]
    log = [start(0), *casts, hit(2, "Shade of Warden", 999), heal(2, "Totem"), end(9)]
    assert ask("encounter_top_actors", log, fight_events(0, {ANA: None})) == [
        (1, 0, ANA, 70, "Totem", 100, BO, "Z > Z"),
        (2, 0, None, None, None, None, None, None),
    ]


def test_auras_carry_over_and_do_not_stack(ask):
    def aura(second: float, change: str, spell: str, unit: str = ANA) -> Event:
        return Event(at(second), f"AURA_{change}", None, unit, spell)

    pre_encounter = [aura(-9, "GAINED", "Ward"), aura(-9, "GAINED", "Ward", BO)]
    haste = [
        aura(1, "LOST", "Haste"),
        aura(2, "GAINED", "Haste"),
        aura(3, "GAINED", "Haste"),
    ]
    haste += [aura(9, "GAINED", "Haste"), aura(4.0005, "LOST", "Haste")]
    blinks = [
        aura(5, "GAINED", "Blink"),
        aura(5, "LOST", "Blink"),
        aura(6, "GAINED", None),
    ]
    assert ask("aura_uptime", [*pre_encounter, start(0), *haste, *blinks, end(10)]) == [
        (1, 2, ANA, "Haste", 3_000, 0.30005),
        (1, 2, ANA, "Ward", 10_000, 1.0),
    ]


def test_audit_uses_lower_median_and_reranks_all_players(either_spark, tmp_path):
    swings = [hit(1, *swing, None) for swing in [(ANA, 1_001), (BO, 1_000), (CY, 10)]]
    post_encounter = [hit(20, "Wolf", amount, None) for amount in (1, 2, 5_000, 0, -1)]
    log = create_combat_log(either_spark, [start(0), *swings, end(10), *post_encounter])
    inflated_df = ranking_audit.run(log, str(tmp_path))
    assert collect_sorted_rows(inflated_df) == [
        (1, 0, "Damage", ANA, 1_001, 1, 1, 0, 3)
    ]
    quarantine_df = outputs.read_parquet(either_spark, f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantine_df, "amount", "median") == [
        (1_001, 10),
        (5_000, 10),
    ]


def test_merge_recordings_aligns_timestamps_and_fills_missing_events(spark, tmp_path):
    first_log = [start(0), hit(1), hit(1), end(9)]
    second_log = [start(2.5), hit(3.5), heal(5, ANA), end(9)]
    merge_recordings.run(
        create_combat_log(spark, first_log, second_log, [start(0), end(1)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        merge_recordings.build_overview(spark, str(tmp_path))
    ) == [
        (1, 0, 2, 3, 1, 200, 100),
        (3, 0, 1, 0, 0, None, None),
    ]
    events_df = outputs.read_parquet(spark, f"{tmp_path}/events")
    assert collect_sorted_rows(events_df, "offset") == [
        (timedelta(seconds=offset),) for offset in (1, 1, 2.5)
    ]


def test_split_logs_writes_all_encounter_lines_to_one_file(spark, tmp_path):
    start_marker = render(start(0))
    end_marker = render(end(1))
    texts = ["before", start_marker, "", None, "two\r\nlines", end_marker, "after"]
    rows = [(7, 2 * i, text, at(0)) for i, text in enumerate(texts)]
    split_logs.run(
        create_df(spark, rows[::-1] * 2, SCHEMAS["log_lines"]), str(tmp_path)
    )
    (part_file,) = tmp_path.glob("edition-*/log_id=7/start_line=2/part-*")
    assert (
        part_file.read_bytes().decode()
        == f"{start_marker}\n\ntwo  lines\n{end_marker}\n"
    )
