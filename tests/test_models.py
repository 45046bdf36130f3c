"""Test the models against held-out data, simple baselines and synthetic patterns."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, cycle, islice
from statistics import mean, mode

import numpy as np
import pandas as pd
import pytest

from raidmeter.functions.kinds import DAMAGE
from raidmeter.models import next_spell, play_styles, scripted_play, strength
from raidmeter.operators.meters import compute_player_rates
from raidmeter.operators.phases import detect_phases
from raidmeter.operators.sequences import SpellSequences
from raidmeter.plans import estimates, timelines
from raidmeter.plans.archive_sql import over_events
from raidmeter.plans.timelines_sql import SMOOTHED_TIMELINE
from raidmeter.sources.tables import SCHEMAS
from tests.support import (
    Event,
    assert_same_rows,
    at,
    casting,
    create_combat_log,
    end,
    create_df,
    heal,
    hit,
    collect_sorted_rows,
    sql_rows,
    start,
)

BEFORE_TRAINING_CUTOFF = f"start_ts < '{estimates.TRAINING_CUTOFF}'"
NEW_YEAR = date(2024, 1, 1)


def shift_to_next_year(events: list[Event]) -> list[Event]:
    return [event._replace(ts=event.ts + timedelta(days=365)) for event in events]


def test_next_spell_model_beats_most_frequent_successor_baseline(spark, large_dir):
    casts_sql = over_events(f"""
        SELECT log_id, start_line, actor, pos + 1, ahead[2], spell, {BEFORE_TRAINING_CUTOFF}
        FROM casts WHERE contains(actor, '-') AND len(ahead) > 1""")
    successors, test_rows = defaultdict(Counter), []
    for *key, spell, previous, is_train in sql_rows(large_dir, casts_sql):
        if is_train:
            successors[previous][spell] += 1
        else:
            test_rows.append((*key, spell, previous))
    top_successor = {
        previous: counts.most_common(1)[0][0] for previous, counts in successors.items()
    }
    baseline = mean(
        top_successor.get(previous) == spell for *_, spell, previous in test_rows
    )

    rows = collect_sorted_rows(estimates.next_spell_model(spark, large_dir))
    assert [row[:5] for row in rows] == [row[:5] for row in test_rows]
    assert mean(spell == predicted for *_, spell, predicted in rows) > baseline


@pytest.mark.parametrize(
    ("past", "predicted"), [("ABABA", "BAAB"), ("Z", "ZZZZ"), ("", [None] * 4)]
)
def test_next_spell_model_trains_only_on_data_before_cutoff(spark, past, predicted):
    log = create_combat_log(
        spark, casting(past), shift_to_next_year(casting("AXXAX", "New-Realm"))
    )
    rows = collect_sorted_rows(
        next_spell.predict_next_spells(SpellSequences(log), NEW_YEAR),
        "pos",
        "predicted",
    )
    assert rows == list(enumerate(predicted, 1))


def test_clusters_are_compact_with_correct_centroid_distances(spark, large_dir):
    player_casts_sql = over_events(
        "SELECT actor, spell FROM casts WHERE contains(actor, '-')"
    )
    casts = sql_rows(large_dir, player_casts_sql)
    counts = (
        pd.DataFrame(casts, columns=["actor", "spell"])
        .value_counts()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        estimates.play_style_clusters(spark, large_dir).toPandas().set_index("actor")
    )
    assert result.n_spells.to_dict() == counts.sum(axis=1).to_dict()
    result = result.loc[profiles.index]
    centroids = profiles.groupby(result.cluster_no).mean()
    assigned_dist = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[result.cluster_no].to_numpy(), axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)

    assert set(result.cluster_no) <= set(range(8))
    assert result.distance.to_numpy() == pytest.approx(assigned_dist, abs=1e-7)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.95
    assert (assigned_dist**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_separates_styles_by_rare_spells_despite_many_common_spells(spark):
    common_spells = [f"Common {number}" for number in range(600)]
    logs = [
        casting(common_spells + [f"Rare {n % 8}"] * 600, f"P{n % 8}-Realm {n}")
        for n in range(32)
    ]
    result = play_styles.cluster_actors(SpellSequences(create_combat_log(spark, *logs)))
    assert len(set(collect_sorted_rows(result, "cluster_no"))) == 8
    assert max(collect_sorted_rows(result, "distance")) < (1e-6,)


def test_classifier_beats_majority_class_baseline_on_held_out_labels(spark, large_dir):
    rows = collect_sorted_rows(estimates.play_style_classifier(spark, large_dir))
    majority_label = mode(label for _, label, fold, _ in rows if fold == "train")
    held_out = [
        (label, predicted) for _, label, fold, predicted in rows if fold == "test"
    ]
    baseline = mean(label == majority_label for label, _ in held_out)
    assert len(held_out) >= 15
    assert mean(label == predicted for label, predicted in held_out) >= baseline + 0.3


def test_classifier_trains_only_on_latest_labels_before_cutoff(spark):
    spells = {"A-R": "AAB", "B-R": "XXY", "C-R": "AAB", "D-R": "XYY", "Wolf": "A"}
    log = create_combat_log(
        spark, *(casting(casts, actor) for actor, casts in spells.items())
    )
    labels = [
        ("A-R", "outdated", at(0)),
        ("A-R", "brawler", at(1)),
        ("A-R", None, at(2)),
        ("B-R", "caster", at(0)),
        ("B-R", "tied and later by name", at(0)),
        ("C-R", "held out", at(10**8)),
        ("Nobody-R", "absent", at(0)),
    ]
    result = play_styles.classify_styles(
        log, create_df(spark, labels, SCHEMAS["player_labels"]), NEW_YEAR
    )
    assert collect_sorted_rows(result) == [
        ("A-R", "brawler", "train", "brawler"),
        ("B-R", "caster", "train", "caster"),
        ("C-R", "held out", "test", "brawler"),
        ("D-R", None, "unlabelled", "caster"),
    ]


@pytest.mark.parametrize("style", ["brawler", None])
def test_classifier_handles_single_class_or_no_labels(spark, style):
    log = create_combat_log(spark, casting("AB", "A-R"), casting("XY", "B-R"))
    labels = create_df(spark, [("A-R", style, at(0))], SCHEMAS["player_labels"])
    assert (
        collect_sorted_rows(
            play_styles.classify_styles(log, labels, NEW_YEAR), "predicted"
        )
        == [(style,)] * 2
    )


def test_expected_rate_model_beats_global_mean_baseline(spark, large_dir):
    valid_rates_clause = "FROM rated WHERE series = 'Damage' AND rate > 0"
    ((mean_log_rate,),) = sql_rows(
        large_dir,
        over_events(
            f"SELECT avg(ln(rate)) {valid_rates_clause} AND {BEFORE_TRAINING_CUTOFF}"
        ),
    )
    test_sql = over_events(
        f"SELECT log_id, start_line, actor, boss, rate {valid_rates_clause} AND NOT {BEFORE_TRAINING_CUTOFF}"
    )

    rows = collect_sorted_rows(estimates.expected_rate_model(spark, large_dir))
    assert_same_rows([row[:5] for row in rows], sql_rows(large_dir, test_sql))
    model_error = mean(abs(math.log(rate / expected)) for *_, rate, expected in rows)
    assert model_error < 0.9 * mean(
        abs(math.log(rate) - mean_log_rate) for *_, rate, _ in rows
    )


def test_unseen_player_and_boss_fall_back_to_global_mean(spark):
    train_events = [start(0), hit(1, "A-R", 100), hit(1, "B-R", 10_000), end(10)]
    test_events = shift_to_next_year([start(0, "Abbot"), hit(1, "New-R", 5), end(10)])
    rates = compute_player_rates(
        create_combat_log(spark, train_events, test_events), [DAMAGE]
    )
    assert_same_rows(
        collect_sorted_rows(strength.predict_rates(rates, NEW_YEAR), "expected_rate"),
        [(100.0,)],
    )


def test_scripted_flag_requires_regular_spell_order_and_timing(spark):
    rng = random.Random(11)

    def create_encounter(actor: str, spells: list[str], jitter: float) -> list[Event]:
        times = accumulate(1.5 + rng.uniform(-jitter, jitter) for _ in spells)
        return [
            start(0),
            *(hit(t, actor, spell=s) for t, s in zip(times, spells)),
            end(999),
        ]

    rotation = list(islice(cycle("ABCD"), 200))
    log = create_combat_log(
        spark,
        create_encounter("Script-R", rotation, 0.01),
        create_encounter("LongScript-R", list(islice(cycle("ABAC"), 200)), 0.01),
        create_encounter("Veteran-R", rotation, 0.4),
        create_encounter("Masher-R", rng.choices("ABCD", k=200), 0.01),
        create_encounter("Newcomer-R", rotation[:10], 0.01),
        [
            start(0),
            *(hit(1, "StoppedClock-R", spell=spell) for spell in rotation),
            end(2),
        ],
    )
    scores = scripted_play.score_regularity(SpellSequences(log, timed=True))
    flags = dict(collect_sorted_rows(scores, "actor", "is_scripted"))
    assert len(flags) == 6
    assert {actor for actor in flags if flags[actor]} == {"Script-R", "LongScript-R"}


def test_phase_detection_finds_rate_changes_and_ignores_single_outlier(either_spark):
    rng = random.Random(12)

    def create_encounter(rates: list[tuple[int, int]]) -> list[Event]:
        events = [
            create_event(second + 0.5, amount=round(amount * rng.uniform(0.8, 1.2)))
            for second, amounts in enumerate(rates)
            for create_event, amount in zip((hit, heal), amounts)
        ]
        return [start(0), *events, end(len(rates) - 0.1)]

    steps = [(1_000, 200)] * 40 + [(5_000, 200)] * 35 + [(5_000, 2_000)] * 45
    spike = [(1_000, 200)] * 50 + [(10**9, 200)] + [(1_000, 200)] * 49
    phases = detect_phases(
        create_combat_log(
            either_spark,
            create_encounter(steps),
            create_encounter(spike),
            [start(0), end(3)],
        )
    )
    assert collect_sorted_rows(phases, "log_id", "phase_no", "first_s", "last_s") == [
        (1, 1, 0, 39),
        (1, 2, 40, 74),
        (1, 3, 75, 119),
        (2, 1, 0, 99),
        (3, 1, 0, 3),
    ]


def test_phase_durations_and_amounts_sum_to_timeline_totals(spark, any_dir):
    phase_totals = timelines.encounter_phases(spark, any_dir).selectExpr(
        "log_id", "start_line", "last_s - first_s + 1 AS seconds", "damage", "heal"
    )
    expected_sql = f"""SELECT log_id, start_line, count(*), sum(damage), sum(heal)
                FROM ({SMOOTHED_TIMELINE}) GROUP BY ALL"""
    encounter_totals = phase_totals.groupBy("log_id", "start_line").sum(
        "seconds", "damage", "heal"
    )
    assert collect_sorted_rows(encounter_totals) == sql_rows(any_dir, expected_sql)
