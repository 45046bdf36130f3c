"""Parse raw log lines into typed events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.functions.clock import replace_year
from raidmeter.functions.kinds import extract_tokens
from raidmeter.log_format import (
    CSV_OPTIONS,
    LEAP_YEAR,
    MAX_PARSER_FIELDS,
    DEFAULT_LOG_FORMAT,
    LogFormat,
)
from raidmeter.scaling.joins import with_join_hint
from raidmeter.scaling.limits import BLOCK_LINES
from raidmeter.scaling.scratch import checkpoint, checkpoint_with_stats, store

EVENT_COLUMNS = ["ts", "event_type", "actor", "target_unit", "spell", "amount"]

_FIELD_PATTERN = '(?:"[^"]*+"?)*+[^,]*+'
_TIMESTAMP_PATTERN = r"\d{1,2}/\d{1,2} \d\d:\d\d:\d\d\.\d{3}"
_HEAD_TIMESTAMP_PATTERN = rf"^({_TIMESTAMP_PATTERN})  +[^ ]"
_LINE_TIMESTAMP_PATTERN = rf'^(?:(?={_TIMESTAMP_PATTERN}  +[^ ,])|"(?={_TIMESTAMP_PATTERN}  +[^ "]))({_TIMESTAMP_PATTERN})'
_LEAP_TS_EXPR = (
    f"try_cast('{LEAP_YEAR}-' || replace(stamp, '/', '-') AS TIMESTAMP_NTZ) AS leap_ts"
)


def _unpack(struct_col: Column) -> Column:
    """Expand the fields of a struct into columns.

    Unlike a projection, a generator blocks predicate pushdown, which would otherwise evaluate
    the struct a second time.
    """
    return F.inline(F.array(struct_col))


def split_fields(
    lines: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Add the fields of ``line`` as ``c0``, ``c1`` and so on. Missing and empty fields are null."""
    truncated_line = F.regexp_extract(
        "line",
        f"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(log_format.fields)}}}+",
        0,
    )
    line = F.when(F.octet_length("line") < MAX_PARSER_FIELDS, F.col("line")).otherwise(
        truncated_line
    )
    return lines.select("*", _unpack(F.from_csv(line, log_format.schema, CSV_OPTIONS)))


def cast_fields(df: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT) -> DataFrame:
    """Replace the positional fields with ``head`` and the event columns, using ``leap_ts`` for ``ts``.

    ``event_type`` and ``leap_ts`` are null if the head is malformed; ``leap_ts`` is also null if
    the date or time is invalid. ``amount`` is null unless it is a valid 64-bit integer.
    """
    passthrough_cols = [name for name in df.columns if name not in log_format.fields]
    with_timestamp = df.withColumn(
        "stamp", F.regexp_extract("c0", _HEAD_TIMESTAMP_PATTERN, 1)
    )
    amount_col = f"c{log_format.amount}"
    typed_fields = F.struct(
        F.expr(_LEAP_TS_EXPR),
        F.expr(
            "IF(stamp = '', NULL, ltrim(substr(c0, length(stamp) + 1))) AS event_type"
        ),
        F.expr(
            rf"IF({amount_col} RLIKE r'^[+-]?\d+\z', try_cast({amount_col} AS BIGINT), NULL) AS amount"
        ),
    )
    return with_timestamp.select(
        *passthrough_cols,
        F.expr("c0 AS head"),
        F.expr(f"c{log_format.actor} AS actor"),
        F.expr(f"c{log_format.target_unit} AS target_unit"),
        F.expr(f"c{log_format.spell} AS spell"),
        _unpack(typed_fields),
    )


def with_inferred_year(df: DataFrame, timestamps: DataFrame, year: int) -> DataFrame:
    """Add ``ts``: ``leap_ts`` in ``year``, or the next year if its month precedes the log's first.

    Both inputs have ``log_id``, ``block`` and ``leap_ts``; ``timestamps`` is ordered by block and
    then by ``line_no``. The lookup table holds only the few blocks with rows after a year rollover.
    """
    months = timestamps.selectExpr(
        "log_id", "block", "line_no", "month(leap_ts) AS month"
    )
    blocks = months.groupBy("log_id", "block").agg(
        F.expr(
            "min_by(month, line_no) FILTER (WHERE month IS NOT NULL) AS opening_month"
        ),
        F.expr("min(month) AS least_month"),
    )
    log_window = Window.partitionBy("log_id").orderBy("block")
    first_month = F.first("opening_month", ignorenulls=True).over(log_window)
    rollover_blocks = checkpoint_with_stats(
        blocks.withColumn("first_month", first_month)
        .where("least_month < first_month")
        .select("log_id", "block", "first_month")
    )
    ts = F.col("leap_ts") if year == LEAP_YEAR else replace_year("leap_ts", F.lit(year))
    if rollover_blocks.n_rows:
        df = df.join(with_join_hint(rollover_blocks), ["log_id", "block"], "left")
        is_next_year = F.expr("month(leap_ts) < first_month")
        ts = F.when(is_next_year, replace_year("leap_ts", F.lit(year + 1))).otherwise(
            ts
        )
    return df.withColumn("ts", ts).drop("block", "first_month", "leap_ts")


def parse_lines(
    lines: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Add ``head`` and the event columns to every row of ``lines``; ``ts`` is null for non-events.

    ``lines`` has ``log_id``, ``line_no`` and ``line``. A cheap first pass parses only the
    timestamps to find the month in which each log begins.
    """
    with_block = lines.selectExpr(
        "*", f"line_no DIV {BLOCK_LINES.of(lines.sparkSession)} AS block"
    )
    timestamps = with_block.withColumn(
        "stamp", F.regexp_extract("line", _LINE_TIMESTAMP_PATTERN, 1)
    )
    parsed = cast_fields(split_fields(with_block, log_format), log_format)
    with_year = with_inferred_year(
        parsed, timestamps.selectExpr("*", _LEAP_TS_EXPR), log_format.year
    )
    return with_year.select(*lines.columns, "head", *EVENT_COLUMNS)


def parse_received_lines(
    lines: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Parse like ``parse_lines``, but infer each line's year independently, for use in streaming.

    Uses the year of ``received_at``, or the previous year if the line is over six months ahead.
    """
    year = F.expr("year(received_at) - int(month(leap_ts) - month(received_at) > 6)")
    parsed = cast_fields(split_fields(lines, log_format), log_format)
    with_year = parsed.withColumn("ts", replace_year("leap_ts", year))
    return with_year.select(*lines.columns, "head", *EVENT_COLUMNS)


def parse_events(
    lines: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Return the rows of ``parse_lines`` that are valid events."""
    return parse_lines(lines, log_format).where("ts IS NOT NULL").drop("head")


def select_lines_with_date_context(lines: DataFrame, condition: Column) -> DataFrame:
    """Checkpoint the few lines matching ``condition``, plus context for year inference, in one pass.

    Year inference needs only the month of the other lines, so they are collapsed to one placeholder
    line per block and month, at the group's first line number.
    """
    block = F.expr(f"line_no DIV {BLOCK_LINES.of(lines.sparkSession)} AS block")
    timestamps = lines.withColumn(
        "stamp", F.regexp_extract("line", _LINE_TIMESTAMP_PATTERN, 1)
    )
    matched_cols = [
        F.when(condition, F.col(name)).alias(f"kept_{name}")
        for name in ("line_no", "line")
    ]
    collapsed_lines = (
        timestamps.selectExpr("*", _LEAP_TS_EXPR)
        .groupBy("log_id", block, F.expr("month(leap_ts) AS month"), *matched_cols)
        .agg(F.expr("min(line_no) AS line_no"))
    )
    line_sql = "coalesce(kept_line, concat(month, '/1 00:00:00.000  OMITTED')) AS line"
    return checkpoint(collapsed_lines.selectExpr("log_id", "line_no", line_sql))


def parse_and_checkpoint_events(
    lines: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Parse like ``parse_events``, but read and parse the text only once for multi-pass callers."""
    return resolve_event_dates(
        store(parse_undated_events(lines, log_format)), log_format
    )


def parse_undated_events(
    lines: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Parse lines with a valid head into narrow rows that keep ``tokens`` instead of the raw text."""
    with_block = lines.selectExpr(
        "*", f"line_no DIV {BLOCK_LINES.of(lines.sparkSession)} AS block"
    )
    parsed = cast_fields(split_fields(with_block, log_format), log_format)
    events = parsed.where("leap_ts IS NOT NULL")
    return events.withColumn("tokens", extract_tokens("line")).drop("head", "line")


def resolve_event_dates(
    undated_events: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Infer the year for stored ``parse_undated_events`` rows and drop dates invalid in that year.

    ``tokens`` is renamed to ``line`` for use by whole-line match rules.
    """
    with_year = with_inferred_year(
        undated_events, undated_events, log_format.year
    ).where("ts IS NOT NULL")
    return with_year.withColumnRenamed("tokens", "line")


def rejection_reason() -> Column:
    """Return a ``reason`` column explaining why a parsed line was rejected; null for valid events."""
    return F.expr("""CASE WHEN ts IS NOT NULL THEN NULL
                WHEN coalesce(trim(line), '') = '' THEN 'blank'
                WHEN head = 'c0' THEN 'header'
                WHEN event_type IS NULL THEN 'malformed head'
                ELSE 'impossible date or time' END AS reason""")
