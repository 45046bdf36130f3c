"""Test skew-aware joins and windows against a pure-Python reference on data with one hot key."""

import random
import time
from collections import Counter
from itertools import accumulate as running
from itertools import product

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from raidmeter.scaling import ordered
from raidmeter.scaling.components import connected_components
from raidmeter.scaling.joins import skew_join, chunked_broadcast_join
from raidmeter.scaling.limits import REPARTITION_ROWS
from raidmeter.scaling.repeats import repartition_by_page, deduplicate_lines
from raidmeter.scaling.scratch import (
    checkpoint_with_stats,
    get_checkpoint_folder,
    store,
)
from raidmeter.scaling.spans import LINES, TIME, Spans
from raidmeter.scaling.tails import Tails
from tests.support import at, create_df, sort_rows, collect_sorted_rows

SCHEMA = "key BIGINT, place BIGINT, value BIGINT"
SPAN_SCHEMA = (
    "log_id BIGINT, start_line BIGINT, end_line BIGINT,"
    " start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ"
)


@pytest.fixture(scope="module")
def groups() -> dict[int, list[tuple[int, int]]]:
    """Return the (place, value) pairs for each key, in ascending order of place."""
    rng = random.Random(5)
    places = range(-300, 900)
    return {
        key: [
            (place, rng.randrange(-5, 40)) for place in sorted(rng.sample(places, size))
        ]
        for key, size in enumerate([400, 1, 2, 30])
    }


@pytest.fixture
def table(either_spark, groups):
    rows = [(key, *row) for key, rows in groups.items() for row in rows]
    random.Random(6).shuffle(rows)
    return create_df(either_spark, rows, SCHEMA)


def test_skew_join_matches_standard_join(table):
    names = [(0, "a"), (0, "b"), (3, "c"), (9, "d")]
    lookup = create_df(table.sparkSession, names, "key BIGINT, name STRING")
    for how in ("inner", "left", "left_semi"):
        expected = collect_sorted_rows(table.join(lookup, "key", how))
        assert (
            collect_sorted_rows(
                skew_join(table, checkpoint_with_stats(lookup), ["key"], how)
            )
            == expected
        )


def test_skew_join_distributes_hot_key_across_partitions(tight_spark):
    df = tight_spark.range(3_000).selectExpr("0L AS key", "id")
    lookup = checkpoint_with_stats(
        create_df(tight_spark, [(0, "a")], "key BIGINT, name STRING")
    )
    partition_sizes = Counter(
        collect_sorted_rows(
            skew_join(store(df), lookup, ["key"]).select(F.spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) < 1_500


def test_neighbours_are_found_across_blocks(table, groups):
    result = ordered.with_neighbours(table.union(table), ["key"], "place", width=16)
    expected = []
    for key, rows in groups.items():
        places = [place for place, _ in rows]
        expected += zip([key] * len(rows), places, [None, *places], [*places[1:], None])
    assert (
        collect_sorted_rows(result, "key", "place", "previous.place", "next.place")
        == expected
    )


def test_running_sum_and_max_carry_across_blocks(table, groups):
    value = F.col("value")
    result = ordered.with_running_aggregates(
        checkpoint_with_stats(table),
        ["key"],
        ["place"],
        sums={"sum": value},
        maxima={"max": value},
    )
    expected = []
    for key, rows in groups.items():
        places, values = zip(*rows)
        maxima = [None, *running(values, max)]
        expected += zip([key] * len(rows), places, running(values, initial=0), maxima)
    assert collect_sorted_rows(result, "key", "place", "sum", "max") == expected


def test_ranks_count_strictly_smaller_values(table, groups):
    ranks = ordered.with_rank_counts(table, ["key"], "value")
    assert collect_sorted_rows(ranks, "key", "place", "n_below", "n_all") == [
        (key, place, sum(other < value for _, other in rows), len(rows))
        for key, rows in groups.items()
        for place, value in rows
    ]


def test_global_positions_are_consecutive(table):
    positions = ordered.with_global_position(table, ["key", "place"])
    expected = [
        (*row, position) for position, row in enumerate(collect_sorted_rows(table), 1)
    ]
    assert collect_sorted_rows(positions) == expected


def test_range_joins_match_brute_force_comparison(either_spark):
    rng = random.Random(7)
    line_numbers = sorted(
        {rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 62)) for _ in range(150)}
    )
    timestamps = {
        line_no: at(rng.choice([-1, 1]) * 2 ** rng.uniform(-5, 32))
        for line_no in line_numbers
    }
    events = [
        (log_id, line_no, timestamps[line_no])
        for log_id in (1, 2)
        for line_no in line_numbers
    ]
    bounds = [rng.sample(line_numbers[20:], 2) for _ in range(12)] + list(
        zip(line_numbers, line_numbers[3:])
    )[::9]
    span_rows = [
        (1, low, high, timestamps[low], timestamps[high]) for low, high in bounds
    ]

    spans = Spans(create_df(either_spark, span_rows, SPAN_SCHEMA))
    events_df = create_df(
        either_spark, events * 2, "log_id BIGINT, line_no BIGINT, ts TIMESTAMP_NTZ"
    )
    for axis, to_axis_value in ((LINES, int), (TIME, timestamps.get)):
        matched_df = spans.inside(events_df, axis, once=True, repeats=True)
        assert collect_sorted_rows(
            matched_df, "log_id", "line_no", "start_line", "end_line"
        ) == sort_rows(
            (1, line_no, low, high)
            for line_no in line_numbers
            for low, high in bounds
            if to_axis_value(low) < to_axis_value(line_no) < to_axis_value(high)
        )
    assert collect_sorted_rows(
        spans.outside(events_df, LINES), "log_id", "line_no"
    ) == [
        (log_id, line_no)
        for log_id, line_no, _ in events
        if log_id == 2 or not any(low <= line_no <= high for low, high in bounds)
    ]


def test_deduplication_balances_partitions_for_large_log_with_hot_key(tight_spark):
    df = tight_spark.range(300_000).selectExpr(
        "1L AS log_id", "least(id, 199999) AS line_no"
    )
    partition_sizes = dict(
        collect_sorted_rows(
            deduplicate_lines(df).groupBy(F.spark_partition_id()).count()
        )
    )
    assert sum(partition_sizes.values()) == 200_000
    assert max(partition_sizes.values()) < 90_000


@pytest.mark.parametrize("logs", [[], [2], [2, 2, 4, 9]])
def test_filters_to_matching_log_ids(either_spark, logs):
    filter_to_logs = Tails.whole(create_df(either_spark, zip(logs), "log_id BIGINT")).of
    df = either_spark.range(5).selectExpr("id AS log_id")
    assert collect_sorted_rows(filter_to_logs(df)) == [
        (log_id,) for log_id in range(5) if log_id in logs
    ]


def test_lookup_above_broadcast_threshold_is_joined_in_chunks(tight_spark):
    lookup = checkpoint_with_stats(
        tight_spark.range(300).selectExpr("id", "2 * id AS twice")
    )
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    joined_df = chunked_broadcast_join(
        tight_spark.range(310), lookup, ["id"], capture_plan
    )
    assert collect_sorted_rows(joined_df) == [
        (key, 2 * key if key < 300 else None) for key in range(310)
    ]
    assert len(plans) > 1 and not any("hashpartitioning" in plan for plan in plans)


def test_connected_components_maps_long_chains_to_minimum_node(spark):
    nodes = random.Random(8).sample(range(2_000), 2_000)
    chains = [nodes[:1_500], nodes[1_500:]]
    edges = [
        sorted(pair, reverse=True) for chain in chains for pair in zip(chain, chain[1:])
    ]
    components = connected_components(
        create_df(spark, edges, "child BIGINT, parent BIGINT")
    )
    assert collect_sorted_rows(components) == sorted(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )


def test_checkpoint_stats_are_computed_when_observation_times_out(spark, monkeypatch):
    observed = checkpoint_with_stats(spark.range(5), top="max(id)")
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(60)))
    fallback = checkpoint_with_stats(spark.range(5), top="max(id)")
    assert (fallback.n_rows, fallback.n_bytes, fallback.facts) == (
        5,
        observed.n_bytes,
        {"top": 4},
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_folder(spark) == checkpoint_dir
    assert all(checkpoint_dir in path for path in store(spark.range(3)).inputFiles())
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_repartitioning_does_not_change_deduplication_result(either_spark):
    rows = list(product([1, 2, None], [-1, 0, 5_000, None], ["a", "A", "", None]))
    df = create_df(
        either_spark,
        rows * 2 + rows[::3],
        "log_id BIGINT, line_no BIGINT, spell STRING",
    )
    deduplicated_df = deduplicate_lines(repartition_by_page(df), dealt=True)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        deduplicate_lines(df), *deduplicated_df.columns
    )
    assert collect_sorted_rows(deduplicated_df, *df.columns) == sort_rows(rows)
    assert deduplicate_lines(repartition_by_page(df.limit(0)), dealt=True).isEmpty()


@pytest.mark.parametrize("n_rows", [200_000, 400_000])
def test_repartitioning_bounds_partition_size_for_growing_log_with_hot_key(
    spark, n_rows
):
    session = spark.newSession()
    session.conf.set(REPARTITION_ROWS.key, 15_000)
    df = session.range(n_rows).selectExpr(
        "1L AS log_id", "IF(id % 5 = 0, 0, id) AS line_no"
    )
    repartitioned_df = repartition_by_page(store(df))
    partition_sizes = dict(
        collect_sorted_rows(repartitioned_df.groupBy(F.spark_partition_id()).count())
    )
    assert max(partition_sizes.values()) < 30_000
    assert (
        deduplicate_lines(repartitioned_df, dealt=True).count() == n_rows * 4 // 5 + 1
    )
