"""Tests for start/end marker pairing and encounter edge cases in the meters."""

import pytest

from raidmeter.operators import activity, encounters, groups, meters, slices, timelines
from tests.support import (
    Event,
    at,
    create_combat_log,
    end,
    heal,
    hit,
    collect_sorted_rows,
    start,
)


@pytest.mark.parametrize(
    ("markers", "paired", "first"),
    [
        ("SESE", [(0, 1), (2, 3)], [(0, 1)]),
        ("SSE", [(1, 2)], [(0, 2)]),
        ("ESE", [(1, 2)], []),
        ("SEE", [(0, 1)], [(0, 1)]),
        ("S", [], []),
    ],
)
def test_pairs_start_and_end_markers(spark, markers, paired, first):
    log = create_combat_log(
        spark, [start(0) if marker == "S" else end(0) for marker in markers]
    )
    first_encounter_df = encounters.first_encounters_by_line(log.events)
    assert collect_sorted_rows(log.encounters, "start_line", "end_line") == paired
    assert collect_sorted_rows(first_encounter_df, "start_line", "end_line") == first


def test_markers_never_pair_across_logs(spark):
    assert (
        collect_sorted_rows(create_combat_log(spark, [start(0)], [end(5)]).encounters)
        == []
    )


def test_first_encounter_breaks_start_time_ties_by_min_boss_name(spark):
    starts = [start(5, "Abbot"), start(1, None), start(1, "Z"), start(1, "Y")]
    log = create_combat_log(spark, [*starts, end(9)])
    encounters_df = encounters.first_encounters_by_time(log.events)
    assert collect_sorted_rows(encounters_df, "boss", "duration_s") == [("Y", 8)]


def test_player_named_after_boss_is_ranked_but_excluded_from_line_slices(spark):
    log = create_combat_log(
        spark, [start(0, "Warden"), hit(1, "Warden-Realm"), end(10)]
    )
    assert collect_sorted_rows(meters.leaderboards(log), "actor") == [("Warden-Realm",)]
    assert collect_sorted_rows(slices.slice_events_by_line(log)) == []


def test_leaderboards_handle_large_totals_zero_duration_ties_and_nulls(spark):
    int32_overflow = [
        start(0),
        hit(1, amount=2 * 10**9),
        hit(2, amount=2 * 10**9),
        end(4),
    ]
    within_one_second = [start(0.1), hit(0.5), end(0.9)]
    tied = [
        start(0, "Or'un"),
        hit(1, "Bo-Realm"),
        hit(1, "A-Realm", None),
        hit(2),
        end(10),
    ]
    leaderboards_df = meters.leaderboards(
        create_combat_log(spark, int32_overflow, within_one_second, tied)
    )
    assert collect_sorted_rows(
        leaderboards_df, "log_id", "rank", "actor", "total", "rate"
    ) == [
        (1, 1, "Ana-Realm", 4 * 10**9, 1e9),
        (2, 1, "Ana-Realm", 100, None),
        (3, 1, "Ana-Realm", 100, 10.0),
        (3, 2, "Bo-Realm", 100, 10.0),
        (3, 3, "A-Realm", None, None),
    ]


def test_top_n_limit_applies_after_sorting(spark):
    hits = [hit(1, f"P{amount}-Realm", amount) for amount in range(120)]
    top_df = meters.leaderboards(
        create_combat_log(spark, [start(0), *hits, end(2)]), top=100
    )
    assert collect_sorted_rows(top_df, "total") == [
        (amount,) for amount in range(20, 120)
    ]


def test_timeline_offset_is_null_without_damage_events(spark):
    timeline_df = timelines.stacked_timelines(
        create_combat_log(spark, [start(0), heal(1), end(5)])
    )
    assert collect_sorted_rows(timeline_df, "series", "offset_s", "total") == [
        ("Heal", None, 100)
    ]


def test_event_joins_every_encounter_containing_its_timestamp(spark):
    log = create_combat_log(spark, [start(0), hit(5), end(10), start(3), end(8)])
    assert collect_sorted_rows(log.by_time(), "start_line", "line_no") == [
        (0, 1),
        (0, 3),
        (0, 4),
        (3, 1),
    ]


def test_burst_window_excludes_hit_exactly_ten_seconds_later(spark):
    log = create_combat_log(
        spark, [start(0), hit(1), hit(1), hit(10.999), hit(11, amount=150), end(30)]
    )
    bursts_df = activity.find_best_bursts(log)
    assert collect_sorted_rows(bursts_df, "burst_start", "burst_damage", "n_hits") == [
        (at(1), 300, 3)
    ]


def test_death_recap_reports_last_hit_and_prior_damage_and_healing(spark):
    def death_event(seconds: float) -> Event:
        return Event(at(seconds), "UNIT_DOWN", None, "Ana-Realm")

    smash = hit(2, "Warden", 70, "Smash", "Ana-Realm")
    bite = hit(3, "Wolf", 5, "Bite", "Ana-Realm")
    events = [
        start(0),
        death_event(1),
        smash,
        bite,
        heal(4, target="Ana-Realm"),
        death_event(5),
        smash,
        end(9),
    ]
    recaps_df = activity.build_death_recaps(create_combat_log(spark, events))
    assert collect_sorted_rows(
        recaps_df.drop("log_id", "line_no", "start_line", "target_unit")
    ) == [
        (1, 1, None, None, None, 0, 0),
        (2, 5, "Wolf", "Bite", 5, 75, 100),
    ]


def encounter_events(seconds: float, players: str) -> list[Event]:
    return [
        start(seconds),
        *(hit(seconds, f"{player}-Realm") for player in players),
        end(99),
    ]


def test_encounters_match_within_five_seconds_with_at_least_half_roster_overlap(spark):
    logs = [(0, "AB"), (5, "ABCD"), (-5.001, "AB"), (1, "AXY")]
    matches_df = groups.find_matching_encounters(
        create_combat_log(spark, *(encounter_events(*log) for log in logs))
    )
    assert collect_sorted_rows(
        matches_df, "log_id", "other_log_id", "n_shared", "overlap"
    ) == [(1, 2, 2, 0.5)]


def test_recordings_are_grouped_transitively_across_many_duplicates(spark):
    duplicates = [encounter_events(tenths / 10, "ABC") for tenths in range(50)]
    log = create_combat_log(
        spark,
        encounter_events(9.9, "AB"),
        *duplicates,
        encounter_events(-5, "BC"),
        encounter_events(15, "AB"),
    )
    assert collect_sorted_rows(
        groups.group_recordings(log), "log_id", "first_log_id", "n_recordings"
    ) == [
        *((log_id, 1, 52) for log_id in range(1, 53)),
        (53, 53, 1),
    ]


def test_attempts_in_same_log_are_grouped_only_via_another_log(spark):
    def get_group_sizes(*logs: list[Event]) -> list[tuple]:
        return collect_sorted_rows(
            groups.group_recordings(create_combat_log(spark, *logs)), "n_recordings"
        )

    assert (
        get_group_sizes(
            encounter_events(0, "AB")
            + encounter_events(1, "AB")
            + encounter_events(2, "ABC")
        )
        == [(1,)] * 3
    )
    # Of the three duplicates, only the middle one is in another log and can match the last attempt.
    attempts = (
        encounter_events(0, "AB")
        + encounter_events(4, "AB")
        + encounter_events(6, "ABC")
    )
    assert get_group_sizes(attempts, encounter_events(2, "AB")) == [(4,)] * 4
