"""Test the physical plan properties that scalability depends on."""

import re
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from raidmeter.plans.catalog import QUERIES

CORE_QUERIES = [
    "dps_leaderboard",
    "actor_totals",
    "stacked_series",
    "frequent_sequences",
    "line_counts",
    "watched_name_rates",
    "outside_encounter_totals",
    "chronological_events",
]
TEXT_QUERIES = [
    "actor_totals",
    "sql_views_event_mix",
    "text_log_totals",
    "text_log_rotation",
    "csv_log_report",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    either_spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](either_spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|SinglePartition", plan)


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_plan_has_no_broadcast_above_threshold(tight_spark, odd_dir, plan_of, name):
    assert "Broadcast" not in plan_of(QUERIES[name](tight_spark, odd_dir))


@pytest.mark.parametrize("name", ["slice_by_time", "slice_by_line"])
def test_deduplication_and_join_share_one_shuffle(either_spark, odd_dir, plan_of, name):
    plan = plan_of(QUERIES[name](either_spark, odd_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search("buf#|amount#", columns)
            ]
        )
        == 1
    )


def test_leaderboard_pushes_down_filters_and_prunes_columns(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["dps_leaderboard"](spark, odd_dir))
    (filters,) = re.findall("PushedFilters: (.*)", plan)
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert (
        "StringEndsWith(event_type,_DAMAGE)" in filters
        and "StringContains(actor,-)" in filters
    )
    columns = re.findall(r"(\w+):", schema)
    assert columns == ["log_id", "line_no", "ts", "event_type", "actor", "amount"]


def executed_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Return every physical plan an action executes, including intermediate materializations."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = get_last_execution_id()
    action()
    executions = map(status_store.execution, range(start_id, get_last_execution_id()))
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@pytest.mark.parametrize("name", TEXT_QUERIES)
def test_raw_text_is_parsed_once_and_never_shuffled(tight_spark, odd_dir, name):
    plans = executed_plans(
        tight_spark, lambda: QUERIES[name](tight_spark, odd_dir).collect()
    )
    assert sum("from_csv" in plan for plan in plans) == 1
    assert not re.findall(r"\) Exchange\nInput .*\b(?:line|value)#.*", "".join(plans))


@pytest.mark.parametrize("name", ["longest_sequence", "rotation_coverage"])
def test_sequences_are_built_once(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"ReadSchema: .*\bspell:", plan)) == 1


def test_merge_shuffles_only_fights_with_multiple_recordings(either_spark, odd_dir):
    merge = QUERIES["merge_fight_recordings"]
    plans = executed_plans(either_spark, lambda: merge(either_spark, odd_dir))
    (plan,) = [plan for plan in plans if "copy_no" in plan]
    initial_plan = plan.partition("== Initial Plan ==")[2].partition("\n\n")[0]
    offset_exchange_ids = re.findall(r"\((\d+)\) Exchange\nInput .*\boffset#", plan)
    assert (
        sum(f"Exchange ({node_id})" in initial_plan for node_id in offset_exchange_ids)
        == 1
    )
    assert re.search(r"n_recordings#\d+L > 1", plan)


def test_meter_refresh_scans_input_twice_across_all_months(spark, sample_dir):
    refresh = QUERIES["incremental_meter_refresh"]
    plans = executed_plans(spark, lambda: refresh(spark, sample_dir))
    assert sum("combat_events.parquet" in plan for plan in plans) == 2
    month_matches = [
        re.search(r"PushedFilters: .*EqualTo\(month,([\d-]+)\)", plan) for plan in plans
    ]
    scans_per_month = Counter(match[1] for match in month_matches if match)
    assert len(scans_per_month) > 2 and set(scans_per_month.values()) == {3}


def test_merge_shuffles_events_once_without_collect_set(either_spark, odd_dir):
    merge = QUERIES["merge_fight_recordings"]
    plans = executed_plans(either_spark, lambda: merge(either_spark, odd_dir))
    (plan,) = [plan for plan in plans if "copy_no" in plan]
    final_plan = plan.partition("== Initial Plan ==")[0]
    event_exchange_ids = set(
        re.findall(r"\((\d+)\) Exchange\nInput .*\bline_no#.*\bspell#", plan)
    )
    assert (
        sum(f" Exchange ({node_id})" in final_plan for node_id in event_exchange_ids)
        == 1
    )
    assert "collect_set" not in plan
