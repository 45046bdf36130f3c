"""Data quality checks on raw logs: missing lines, malformed lines and totals by match rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.functions.kinds import ALL_SERIES, MatchRule, in_series
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.parsing import rejection_reason
from raidmeter.scaling.limits import BLOCK_LINES
from raidmeter.scaling.ordered import with_neighbours
from raidmeter.scaling.repeats import build_line_bitmaps

# Maps each count in the quality report to the SQL predicate for the lines it counts.
_LINE_CLASS_CONDITIONS = {
    "n_blank": "line.reason = 'blank'",
    "n_header": "line.reason = 'header'",
    "n_events": "line.reason IS NULL",
    "n_malformed": "line.reason NOT IN ('blank', 'header')",
    "n_bad_amounts": "line.reason IS NULL AND line.lacks_amount",
}


def _bitmap_to_line_numbers(word_col: str, bits_col: str) -> str:
    return f"transform(filter(sequence(0, 63), b -> getbit({bits_col}, b) = 1), b -> {word_col} * 64 + b)"


def find_missing_ranges(lines: DataFrame) -> DataFrame:
    """Return the maximal ranges of missing line numbers between 0 and each log's highest.

    Only line number bitmaps are shuffled, and only those that border a gap are decoded.
    """
    bitmaps = build_line_bitmaps(lines.where("line_no >= 0"))
    words = with_neighbours(
        bitmaps, ["log_id"], "word", BLOCK_LINES.of(lines.sparkSession)
    )
    is_contiguous = (
        "bits = -1 AND previous.word = word - 1 AND getbit(previous.bits, 63) = 1"
    )
    line_numbers = words.where(f"NOT coalesce({is_contiguous}, false)").selectExpr(
        "log_id",
        f"{_bitmap_to_line_numbers('word', 'bits')} AS numbers",
        f"array_max({_bitmap_to_line_numbers('previous.word', 'previous.bits')}) AS last_before",
    )
    gaps = line_numbers.selectExpr(
        "log_id",
        """inline(transform(numbers, (number, i) -> named_struct(
            'first_missing', coalesce(get(numbers, i - 1), last_before, -1) + 1,
            'last_missing', number - 1)))""",
    )
    gaps_with_size = gaps.selectExpr(
        "*", "last_missing - first_missing + 1 AS n_missing"
    )
    return gaps_with_size.where("n_missing > 0")


def compute_quality_metrics(parsed: DataFrame) -> DataFrame:
    """Count each log's lines by class, duplicates, invalid amounts and out-of-order timestamps.

    ``parsed`` is the output of ``parse_lines`` before deduplication. Each block of lines is checked
    independently; only its first and last timestamps are compared across blocks.
    """
    is_amount_missing = in_series(MatchRule.SUFFIX, *ALL_SERIES) & F.expr(
        "amount IS NULL"
    )
    line = F.struct(
        "line_no", "ts", rejection_reason(), is_amount_missing.alias("lacks_amount")
    )
    block = F.expr(f"line_no DIV {BLOCK_LINES.of(parsed.sparkSession)} AS block")
    blocks = parsed.groupBy("log_id", block).agg(
        F.expr("count(*) AS n_rows"), F.sort_array(F.collect_set(line)).alias("lines")
    )
    block_metrics = blocks.selectExpr(
        "*", "array_compact(lines.ts) AS times"
    ).selectExpr(
        "log_id",
        "block",
        "size(lines) AS n_lines",
        "n_rows - size(lines) AS n_repeats",
        *(
            f"size(filter(lines, line -> {condition})) AS {name}"
            for name, condition in _LINE_CLASS_CONDITIONS.items()
        ),
        "size(filter(times, (ts, i) -> ts < get(times, i - 1))) AS n_backward",
        "get(times, 0) AS first_ts",
        "try_element_at(times, -1) AS last_ts",
    )
    log_window = Window.partitionBy("log_id").orderBy("block")
    with_previous_ts = block_metrics.withColumn(
        "previous_ts", F.expr("lag(last_ts) IGNORE NULLS").over(log_window)
    )
    return with_previous_ts.groupBy("log_id").agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("n_lines", "n_repeats", *_LINE_CLASS_CONDITIONS)
        ),
        F.expr("sum(n_backward) + count_if(first_ts < previous_ts) AS n_backward"),
    )


def compute_totals_with_default(log: CombatLog, default: int = 0) -> DataFrame:
    """Compute totals per log and event type, using ``default`` for unparseable amounts."""
    events = log.select("event_type", "amount")
    totals = events.groupBy("log_id", "event_type").agg(
        F.expr("count(*) AS n_events"),
        F.expr("count_if(amount IS NULL) AS n_defaulted"),
        F.expr(f"sum(coalesce(amount, {default:d})) AS total"),
    )
    return totals.selectExpr("*", "total / n_events AS mean_amount")


def compute_totals_by_rule(log: CombatLog) -> DataFrame:
    """Compute each log's damage and healing totals under every match rule."""
    cases = {
        f"{series.name}_{rule.value}": (series, rule)
        for series in ALL_SERIES
        for rule in MatchRule
    }
    flags = (
        in_series(rule, series).alias(name) for name, (series, rule) in cases.items()
    )
    results_sql = ", ".join(
        f"struct('{series.label}' AS series, '{rule.value}' AS match_rule,"
        f" count_if({name}) AS n_events, sum(amount) FILTER (WHERE {name}) AS total)"
        for name, (series, rule) in cases.items()
    )
    events = log.select("amount", *flags)
    per_log = events.groupBy("log_id").agg(F.expr(f"array({results_sql}) AS results"))
    return per_log.selectExpr("log_id", "inline(results)").where("n_events > 0")
