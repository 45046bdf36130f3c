"""Tests on one handcrafted encounter, where each row distinguishes two easily confused rules."""

import pytest
from pyspark.sql import functions as F

from raidmeter.functions.kinds import DAMAGE, HEAL
from raidmeter.log_format import LogFormat
from raidmeter.operators import encounters, meters, mining, search, slices, timelines
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.parsing import parse_events
from raidmeter.operators.sequences import SpellSequences
from tests.support import (
    Event,
    at,
    end,
    create_df,
    heal,
    hit,
    render,
    collect_sorted_rows,
    start,
)

FIGHT_EVENTS = [
    hit(0.1, amount=999),
    start(1.9, "Stone-Warden"),
    hit(1.9, amount=50),
    heal(2.0, amount=300),
    hit(3.1, amount=1000),
    Event(at(3.7), "SPELL_TICK_DAMAGE", "Bo-Realm", None, "Burn", 650),
    hit(4.0, "Stone-Warden", 5000, "Smash", target="Ana-Realm"),
    hit(4.5, "Wolf", 200, "Bite", target="Ana-Realm"),
    Event(at(5.0), "SPELL_DAMAGE_ECHO", "Ana-Realm", None, "Strike", 70),
    Event(at(5.5), "SPELL_HEAL_ECHO", "Cy-Realm", None, "Mend", 40),
    heal(6.0, amount=350),
    hit(6.2, amount=300, spell="Cleave"),
    Event(at(7.0), "SPELL_CAST", "Bo-Realm", None, "Burn"),
    end(66.1, "Stone-Warden"),
    heal(67.0, amount=888),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(1, line_no, render(event)) for line_no, event in enumerate(FIGHT_EVENTS)]
    return create_df(spark, rows * 2, "log_id BIGINT, line_no BIGINT, line STRING")


@pytest.fixture(scope="module")
def log(lines):
    return CombatLog(parse_events(lines, LogFormat(year=at(0).year)))


def test_duration_floors_start_and_end_before_subtracting(log):
    summary = encounters.summarise_encounters(log.spans.table).drop(
        "log_id", "start_ts", "end_ts"
    )
    assert collect_sorted_rows(summary) == [(1, 1, 13, "Stone-Warden", 65, 1, 5)]


def test_event_at_marker_timestamp_is_included_by_line_but_not_by_time(log):
    assert collect_sorted_rows(log.by_time(), "line_no") == [
        (line_no,) for line_no in range(3, 13)
    ]
    assert collect_sorted_rows(log.by_line(), "line_no") == [
        (line_no,) for line_no in range(2, 13)
    ]


def test_preview_returns_earliest_events(log):
    assert collect_sorted_rows(slices.preview(log, 2), "position", "line_no") == [
        (1, 3),
        (2, 4),
    ]


def test_search_term_matches_anywhere_in_line(spark, lines):
    terms = create_df(
        spark, [(1, "Ana-Realm"), (2, "ana"), (3, None)], "term_id BIGINT, term STRING"
    )
    counts = search.count_term_matches(lines, terms)
    assert collect_sorted_rows(counts, "term_id", "n_lines", "n_logs") == [
        (1, 7, 1),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_leaderboards_exclude_boss_non_player_units_and_echo_events(log):
    assert collect_sorted_rows(
        meters.leaderboards(log), "series", "rank", "actor", "total", "rate"
    ) == [
        ("Damage", 1, "Ana-Realm", 1300, 20.0),
        ("Damage", 2, "Bo-Realm", 650, 10.0),
        ("Heal", 1, "Cy-Realm", 650, 10.0),
    ]


def test_unit_totals_include_non_player_units_and_echo_events(log):
    assert collect_sorted_rows(
        meters.compute_unit_totals(log), "actor", "damage", "heal"
    ) == [
        ("Ana-Realm", 1420, None),
        ("Bo-Realm", 650, None),
        ("Cy-Realm", None, 690),
        ("Wolf", 200, None),
    ]


def test_out_of_encounter_totals(log):
    assert collect_sorted_rows(
        meters.compute_out_of_encounter_totals(log), "series", "actor", "total"
    ) == [
        ("Damage", "Ana-Realm", 999),
        ("Heal", "Cy-Realm", 888),
    ]


def test_timelines_include_all_actors(log):
    damage, healing = (
        dict(collect_sorted_rows(timelines.timeline(log, series), "second_ts", "total"))
        for series in (DAMAGE, HEAL)
    )
    assert damage == {at(3): 1650, at(4): 5200, at(5): 70, at(6): 300}
    assert healing == {at(2): 300, at(5): 40, at(6): 350}


def test_active_seconds_include_events_with_null_amount(log):
    expected = [(20 * 3600 + second,) for second in range(2, 8)]
    assert (
        collect_sorted_rows(timelines.get_active_seconds(log), "second_of_day")
        == expected
    )


def test_timeline_offsets_are_relative_to_first_damage_event(log):
    assert collect_sorted_rows(
        timelines.build_aligned_timelines(log), "offset_s", "damage", "heal"
    ) == [
        (-1, None, 300),
        (0, 1650, None),
        (1, 5200, None),
        (2, 70, 40),
        (3, 300, 350),
    ]


def test_pooled_rates_aggregate_matching_units_and_require_two_events(spark, log):
    fragments = enumerate(["cy", "ana", "realm", "bo", ""])
    rates = meters.compute_pooled_rates(
        log, create_df(spark, fragments, "watch_id BIGINT, fragment STRING")
    )
    assert collect_sorted_rows(rates, "watch_id", "series", "rate") == [
        (0, "Heal", 690 / 65),
        (1, "Damage", 1370 / 65),
        (2, "Damage", 2020 / 65),
        (2, "Heal", 690 / 65),
    ]


def test_spells_used(log):
    spells_used = mining.get_spells_used(log).where("actor = 'Ana-Realm'")
    assert collect_sorted_rows(spells_used, "spell") == [("Cleave",), ("Strike",)]


def test_sequence_matched_on_raw_line_includes_spells_targeting_player(log):
    def collect_spells(sequences: SpellSequences) -> list[str]:
        casts = sequences.casts().where("actor = 'Ana-Realm'")
        return [spell for _, spell in collect_sorted_rows(casts, "pos", "spell")]

    player_col = F.when(F.col("line").contains("Ana-Realm"), "Ana-Realm")
    line_sequences = SpellSequences(
        CombatLog(log.events.withColumn("player", player_col)), caster="player"
    )
    assert collect_spells(SpellSequences(log)) == [
        "Strike",
        "Strike",
        "Strike",
        "Cleave",
    ]
    assert collect_spells(line_sequences) == [
        "Strike",
        "Strike",
        "Bite",
        "Strike",
        "Cleave",
    ]
