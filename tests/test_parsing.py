"""Test parsing raw lines into typed events. The malformed lines are synthetic."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from raidmeter.functions.kinds import HEAL, MatchRule, in_series
from raidmeter.log_format import DEFAULT_LOG_FORMAT, LogFormat
from raidmeter.operators.parsing import (
    EVENT_COLUMNS,
    parse_events,
    parse_lines,
    parse_received_lines,
    rejection_reason,
    split_fields,
)
from raidmeter.sources.tables import SCHEMAS
from tests.support import Event, create_df, render, collect_sorted_rows

LINE_PREFIX = "1/5 10:00:00.250  SPELL_DAMAGE"


def create_log_lines_df(spark, lines, received_at=datetime(2024, 1, 6)):
    rows = [(1, line_no, line, received_at) for line_no, line in enumerate(lines)]
    return create_df(spark, rows, SCHEMAS["log_lines"])


def by_line(df, column):
    return [value for _, value in collect_sorted_rows(df.select("line_no", column))]


def expected_fields(line: str) -> list[str | None]:
    fields, is_quoted = [""], False
    for char in line:
        if char == '"':
            is_quoted = not is_quoted
        elif char == "," and not is_quoted:
            fields.append("")
        else:
            fields[-1] += char
    return [field or None for field in (fields + [""] * 26)[:26]]


def test_split_fields_handles_lines_truncated_at_any_position(spark):
    line = (
        LINE_PREFIX
        + ',#a,"Di, the Tall ", x ,""," ",",","\\",nil,\t,"é霜",\\N'
        + ",7" * 20
    )
    prefixes = [line[:length] for length in range(len(line) + 1)]
    fields = collect_sorted_rows(
        split_fields(create_log_lines_df(spark, prefixes)),
        "line_no",
        *DEFAULT_LOG_FORMAT.fields,
    )
    assert [list(row[1:]) for row in fields] == [
        expected_fields(prefix) for prefix in prefixes
    ]


names = st.none() | st.text(
    st.characters(codec="utf-8", exclude_characters='"\r\n'), min_size=1
)
events = st.builds(
    Event,
    ts=st.datetimes(datetime(2000, 1, 1), datetime(2000, 12, 31)).map(
        lambda ts: ts.replace(microsecond=ts.microsecond // 1000 * 1000)
    ),
    event_type=st.from_regex(r"[A-Za-z_][A-Za-z_ ]*", fullmatch=True),
    actor=names,
    target_unit=names,
    spell=names,
    amount=st.none() | st.integers(-(2**63), 2**63 - 1),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(events, min_size=10, max_size=30))
def test_events_round_trip_through_render_and_parse(spark, log):
    log.sort(key=lambda event: event.ts)
    parsed = parse_events(create_log_lines_df(spark, map(render, log)))
    assert [
        row[1:] for row in collect_sorted_rows(parsed, "line_no", *EVENT_COLUMNS)
    ] == log


def test_amount_is_null_unless_valid_64_bit_integer(spark):
    valid_amounts = {
        "0": 0,
        "+7": 7,
        "-7": -7,
        "007": 7,
        '"12"': 12,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_amounts = [
        "",
        "nil",
        "1.5",
        "1.0",
        "1e3",
        "0x1F",
        " 7",
        "7 ",
        "-",
        "٣",
        "7L",
        str(2**63),
    ]
    lines = [
        LINE_PREFIX + "," * 25 + amount for amount in [*valid_amounts, *invalid_amounts]
    ]
    amounts = by_line(parse_events(create_log_lines_df(spark, lines)), "amount")
    assert amounts == [*valid_amounts.values(), *[None] * len(invalid_amounts)]


def test_invalid_lines_have_rejection_reason(spark):
    expected_reasons = {
        LINE_PREFIX: None,
        f'"{LINE_PREFIX}",x': None,
        "01/05 10:00:00.250     X": None,
        None: "blank",
        "   ": "blank",
        "c0,c1,c2": "header",
        "junk": "malformed head",
        f" {LINE_PREFIX}": "malformed head",
        "1/5 10:00:00  X": "malformed head",
        "1/5 10:00:00.250 X": "malformed head",
        "1/5 10:00:00.250   ,X": "malformed head",
        "2/30 10:00:00.250  X": "impossible date or time",
        "1/5 24:00:00.000  X": "impossible date or time",
        "1/5 23:59:60.000  X": "impossible date or time",
    }
    parsed = parse_lines(create_log_lines_df(spark, expected_reasons))
    assert by_line(parsed, rejection_reason()) == list(expected_reasons.values())


def test_months_before_first_valid_month_roll_over_to_next_year(either_spark):
    days = ["13/1", "11/31", "10/31", "12/31", "1/1", "2/29", "9/30", "10/1"]
    parsed = parse_lines(
        create_log_lines_df(either_spark, [f"{day} 00:00:00.000  X" for day in days])
    )
    years = [ts and ts.year for ts in by_line(parsed, "ts")]
    assert years == [None, None, 2000, 2000, 2001, None, 2001, 2000]


def test_field_positions_and_year_are_configurable(spark):
    lines = create_log_lines_df(
        spark, ["12/31 10:00:00.000  X,5,a,b,c", "2/29 10:00:00.000  Y"]
    )
    parsed = parse_events(
        lines, LogFormat(actor=4, target_unit=3, spell=2, amount=1, year=2023)
    )
    assert collect_sorted_rows(parsed, *EVENT_COLUMNS) == [
        (datetime(2023, 12, 31, 10), "X", "c", "b", "a", 5),
        (datetime(2024, 2, 29, 10), "Y", None, None, None, None),
    ]


def test_line_dated_over_six_months_after_receipt_uses_previous_year(spark):
    lines = [f"{day} 00:00:00.000  X" for day in ("1/1", "7/1", "8/1", "2/29")]
    parsed = parse_received_lines(
        create_log_lines_df(spark, lines, received_at=datetime(2025, 1, 2))
    )
    assert [ts and ts.year for ts in by_line(parsed, "ts")] == [2025, 2025, 2024, None]


def test_suffix_contains_and_line_match_rules(spark):
    payloads = [
        "SPELL_HEAL",
        "SPELL_HEAL_ECHO",
        "spell_heal",
        "SPELL_CAST,BIG_HEAL",
        "XHEAL",
    ]
    parsed = parse_events(
        create_log_lines_df(
            spark, [f"1/5 10:00:00.000  {payload}" for payload in payloads]
        )
    )
    assert {rule: by_line(parsed, in_series(rule, HEAL)) for rule in MatchRule} == {
        MatchRule.SUFFIX: [True, False, False, False, False],
        MatchRule.CONTAINS: [True, True, True, False, False],
        MatchRule.LINE: [True, True, False, True, False],
    }
