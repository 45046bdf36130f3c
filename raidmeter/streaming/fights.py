"""Streaming jobs over fights, whose boundaries can change when a marker arrives late."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidmeter.functions.kinds import (
    ALL_SERIES,
    MatchRule,
    in_series,
    is_marker,
    is_rotation_cast,
    series_from_suffix,
)
from raidmeter.functions.units import has_realm, is_non_boss_unit, is_player
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER, link_markers, markers
from raidmeter.operators.rotations import (
    NGRAM_LENGTHS,
    MIN_SUPPORT,
    NGRAM_KEY,
    find_frequent_ngrams,
)
from raidmeter.operators.sequences import SEPARATOR, SEQUENCE_KEY, SpellSequences
from raidmeter.scaling.repeats import PAGE_BITS
from raidmeter.scaling.spans import LINES
from raidmeter.session import run_concurrently
from raidmeter.sources.load_tables import upsert_by_key
from raidmeter.streaming.job import LiveJob
from raidmeter.streaming.journal import (
    LINE_KEY_COLUMNS,
    MARKER_COLUMNS,
    MARKER_SCHEMA,
    Journal,
    fights,
    get_tails_from_last_marker,
    latest_pages,
    get_revised_fight_keys,
)

_FIGHT_KEY_SCHEMA = "log_id BIGINT, start_line BIGINT"

# Maximum number of casts an n-gram can have on one side of a block boundary that it crosses.
_MAX_LOOKAHEAD = max(NGRAM_LENGTHS) - 1


class LiveEncounters(LiveJob):
    """Track whether each start marker's fight is open, finished or abandoned."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_FIGHT_KEY_SCHEMA}, boss STRING, status STRING, end_line BIGINT, duration_s BIGINT"
        self.table = self.tables.open("encounters", schema, upsert_by_key(*ENCOUNTER))
        self._markers = self.tables.open(
            "markers", MARKER_SCHEMA, lookup=LINE_KEY_COLUMNS
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.where(is_marker()).select(MARKER_COLUMNS)

    def apply(self, batch: DataFrame, load_id: int) -> None:
        tails, _ = run_concurrently(
            batch.sparkSession,
            lambda: get_tails_from_last_marker(batch, self._markers),
            lambda: self._markers.write(
                load_id, markers(batch, "received_at").hint("rebalance")
            ),
        )
        deliveries = tails.of(self._markers.appended())
        unique_markers = deliveries.groupBy(deliveries.drop("load").columns).agg(
            F.expr(f"min(load) = {load_id:d} AS is_new")
        )
        revised_fights = fights(
            link_markers(unique_markers).where("is_new OR next.is_new")
        ).selectExpr(
            *ENCOUNTER,
            "boss",
            "status",
            "IF(status = 'finished', end_line, NULL) AS end_line",
            "duration_s",
        )
        self.table.write(load_id, revised_fights)


class LiveMeters(LiveJob):
    """Aggregate damage and healing per player and fight. Rates are null until the fight finishes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        fields = (
            "page BIGINT, series STRING, actor STRING, duration_s BIGINT, total BIGINT"
        )
        self.table = self.tables.open(
            "meters", f"{_FIGHT_KEY_SCHEMA}, {fields}", latest_pages
        )
        self._journal = Journal(
            self.tables,
            keep=in_series(MatchRule.SUFFIX, *ALL_SERIES) & has_realm(),
            columns=["event_type", "actor", "amount"],
            unfinished=True,
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        return self._journal.narrow(df)

    def apply(self, batch: DataFrame, load_id: int) -> None:
        affected_log = self._journal.add(batch, load_id)
        events = affected_log.by_line(series_from_suffix(), "actor", "amount").where(
            is_player()
        )
        meters = events.groupBy(
            *ENCOUNTER, "page", "series", "actor", "duration_s"
        ).agg(F.expr("sum(amount) AS total"))
        self.table.write(load_id, meters, deleted=get_revised_fight_keys(affected_log))

    def result(self) -> DataFrame:
        page_totals = self.table.read()
        return page_totals.groupBy(*ENCOUNTER, "series", "actor").agg(
            F.expr("sum(total) AS total"),
            F.expr("try_divide(sum(total), greatest(max(duration_s), 0)) AS rate"),
        )


class LiveRotations(LiveJob):
    """Find each actor's frequent spell n-grams in every finished fight.

    For fights that fit in ``block_pages`` pages of lines, only the frequent n-grams are stored.
    Longer fights are stored per block: counts of all n-grams in the block, plus a row with its first
    and last casts for n-grams that cross block boundaries. A late cast then recomputes only its own
    block. Do not change ``block_pages`` while the folder is in use.
    """

    def __init__(self, spark: SparkSession, folder: str, block_pages: int = 64):
        super().__init__(spark, folder)
        schema = (
            f"{_FIGHT_KEY_SCHEMA}, page BIGINT, actor STRING, length INT, pattern STRING, support BIGINT,"
            " head ARRAY<STRING>, tail ARRAY<STRING>"
        )
        self.table = self.tables.open("rotations", schema, latest_pages)
        self._block_pages = block_pages
        self._block_lines = block_pages << PAGE_BITS
        self._journal = Journal(
            self.tables,
            keep=is_rotation_cast(),
            columns=["event_type", "actor", "spell"],
            block_pages=block_pages,
            whole_lines=self._block_lines,
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        return self._journal.narrow(df)

    def apply(self, batch: DataFrame, load_id: int) -> None:
        affected_log = self._journal.add(batch, load_id)
        if affected_log.spans.longest(LINES) <= self._block_lines:
            updates = _mine_whole_fights(affected_log)
        else:
            is_long = F.expr(f"end_line - start_line > {self._block_lines}")
            short_fights = CombatLog(
                affected_log.events, affected_log.encounters.where(~is_long)
            )
            casts = affected_log.by_line("actor", "spell").where(
                is_long & is_non_boss_unit()
            )
            updates = _mine_whole_fights(short_fights).unionByName(
                self._blocks(casts), allowMissingColumns=True
            )
        self.table.write(load_id, updates, deleted=get_revised_fight_keys(affected_log))

    def result(self) -> DataFrame:
        df = self.table.read()
        next_blocks = (
            Window.partitionBy(*SEQUENCE_KEY)
            .orderBy("page")
            .rowsBetween(1, _MAX_LOOKAHEAD)
        )
        lookahead = F.slice(
            F.flatten(F.collect_list("head").over(next_blocks)), 1, _MAX_LOOKAHEAD
        )
        boundaries = df.where("head IS NOT NULL").select(
            *SEQUENCE_KEY,
            F.size("tail").alias("cut"),
            F.concat("tail", lookahead).alias("spells"),
        )
        cross_block = (
            _explode_ngrams(boundaries)
            .where("pos < cut AND pos + length > cut")
            .selectExpr(*NGRAM_KEY, "1L")
        )
        counts = (
            df.where("head IS NULL").select(*NGRAM_KEY, "support").union(cross_block)
        )
        totals = counts.groupBy(NGRAM_KEY).agg(F.expr("sum(support) AS support"))
        return totals.where(f"support >= {MIN_SUPPORT}")

    def _blocks(self, casts: DataFrame) -> DataFrame:
        """Build the per-block rows for long fights. Each block is keyed by its first ``page``."""
        first_page = F.expr(f"page - pmod(page, {self._block_pages:d}) AS page")
        blocks = casts.groupBy(*SEQUENCE_KEY, first_page).agg(
            F.expr("sort_array(collect_list(struct(line_no, spell))).spell AS spells")
        )
        boundaries = blocks.selectExpr(
            *SEQUENCE_KEY,
            "page",
            f"slice(spells, 1, {_MAX_LOOKAHEAD}) AS head",
            f"slice(spells, -least(size(spells), {_MAX_LOOKAHEAD}), {_MAX_LOOKAHEAD}) AS tail",
        )
        ngram_counts = (
            _explode_ngrams(blocks)
            .groupBy(*NGRAM_KEY, "page")
            .agg(F.expr("count(*) AS support"))
        )
        return ngram_counts.unionByName(boundaries, allowMissingColumns=True)


def _mine_whole_fights(log: CombatLog) -> DataFrame:
    return find_frequent_ngrams(SpellSequences(log)).selectExpr(
        *NGRAM_KEY, "support", "0L AS page"
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``spells`` into one row per n-gram with ``pos``, ``length`` and ``pattern``."""
    ngram_fields = f"pos, length, array_join(slice(spells, pos + 1, length), '{SEPARATOR}') AS pattern"
    with_lengths = df.selectExpr("*", f"explode(array{NGRAM_LENGTHS}) AS length")
    return with_lengths.where("size(spells) >= length").selectExpr(
        "* EXCEPT (spells, length)",
        f"inline(transform(sequence(0, size(spells) - length), pos -> struct({ngram_fields})))",
    )
