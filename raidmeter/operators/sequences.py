"""Spell sequences: the damage spells of one actor in one encounter, in line order.

A sequence is stored as an array, so a single shuffle deduplicates, groups and sorts the casts.
An encounter longer than a block of lines is split into several chunks. Each chunk stores its
offset and the first casts of the following chunks, so n-grams that cross a chunk boundary are
emitted exactly once.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.functions.kinds import is_rotation_cast
from raidmeter.functions.units import is_non_boss_unit
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.scaling.limits import BLOCK_LINES
from raidmeter.scaling.scratch import checkpoint
from raidmeter.scaling.spans import LINES

SEQUENCE_KEY = [*ENCOUNTER, "actor"]
SEPARATOR = " > "


def ngram_columns(length: int) -> list[str]:
    """Return the names of the cast columns that form an n-gram of the given length."""
    return ["spell", *(f"next_{offset}" for offset in range(1, length))]


class SpellSequences:
    """Spell sequences per actor, excluding the boss and units whose name contains the boss's.

    ``where`` filters the input events, ``max_length`` is the maximum n-gram length that can be
    requested, and ``timed`` retains each cast's ``ts``.

    ``caster`` names an event column to attribute casts to instead of ``actor``. When it is set,
    the spell damage token is matched anywhere in the raw line.
    """

    def __init__(
        self,
        log: CombatLog,
        where: Column | None = None,
        *,
        max_length: int = 5,
        timed: bool = False,
        caster: str | None = None,
    ):
        is_cast = is_rotation_cast("line" if caster else "event_type")
        self.max_length = max_length
        self._log = log
        self._where = is_cast if where is None else is_cast & where
        self._fields = ["spell", "ts"] if timed else ["spell"]
        self._caster = caster
        self._width = BLOCK_LINES.of(log.spark)

    @property
    def most_chunks(self) -> int:
        """Upper bound on the number of chunks per sequence. Chunks are numbered from 0."""
        return max(self._log.spans.longest(LINES) - 1, 0) // self._width + 1

    @cached_property
    def pieces(self) -> DataFrame:
        """One row per sequence and ``chunk``, with its ``casts`` array and an ``is_whole`` flag.

        Rows also include the encounter's ``boss`` and ``start_ts``.
        """
        if self.most_chunks == 1:
            # Literals keep the rows partitioned by sequence key, which downstream steps reuse.
            return self._group_casts(chunk="0L", is_whole="true")
        return checkpoint(
            self._group_casts(
                chunk=f"(line_no - start_line) DIV {self._width}",
                is_whole=f"first(end_line - start_line <= {self._width})",
            )
        )

    def _unordered_casts(self) -> DataFrame:
        caster = F.col(self._caster or "actor")
        events = self._log.by_line(
            "actor",
            caster.alias("caster"),
            *self._fields,
            where=self._where & caster.isNotNull(),
            once=False,
        )
        return events.where(is_non_boss_unit()).withColumn("actor", F.col("caster"))

    def _group_casts(self, chunk: str, is_whole: str) -> DataFrame:
        cast_expr = f"struct(line_no, {', '.join(self._fields)})"
        return (
            self._unordered_casts()
            .groupBy(*SEQUENCE_KEY, F.expr(f"{chunk} AS chunk"))
            .agg(
                F.expr(f"sort_array(collect_set({cast_expr})) AS casts"),
                F.expr(f"{is_whole} AS is_whole"),
                F.expr("first(boss) AS boss"),
                F.expr("first(start_ts) AS start_ts"),
            )
        )

    @cached_property
    def chunks(self) -> DataFrame:
        """``pieces`` with each chunk's offset (``first_pos``) and lookahead casts (``ahead``)."""
        if self.most_chunks == 1:
            return self.pieces.selectExpr(
                "*", "0L AS first_pos", "slice(casts, 1, 0) AS ahead"
            )
        lookahead = max(self.max_length - 1, 1)
        chunk_heads = self.pieces.where("NOT is_whole").selectExpr(
            *SEQUENCE_KEY,
            "chunk",
            "size(casts) AS size",
            f"slice(casts, 1, {lookahead}) AS head",
        )
        window = Window.partitionBy(*SEQUENCE_KEY).orderBy("chunk")
        next_casts = F.flatten(
            F.collect_list("head").over(window.rowsBetween(1, lookahead))
        )
        boundaries = chunk_heads.select(
            *SEQUENCE_KEY,
            "chunk",
            (F.sum("size").over(window) - F.col("size")).alias("first_pos"),
            F.slice(next_casts, 1, lookahead).alias("ahead"),
        )
        # This join also partitions the rows by chunk before the arrays are exploded.
        joined = self.pieces.join(
            boundaries.hint("merge"), [*SEQUENCE_KEY, "chunk"], "left"
        )
        return joined.selectExpr(
            *self.pieces.columns,
            "coalesce(first_pos, 0) AS first_pos",
            "coalesce(ahead, slice(casts, 1, 0)) AS ahead",
        )

    def casts(self) -> DataFrame:
        """Return one row per cast with ``pos``, ``line_no``, ``spell`` and ``next_<n>`` columns.

        Timed sequences also include ``ts`` and ``next_ts``.
        """
        return self._unpack(self._with_successors())

    def runs(self, lengths: Sequence[int], min_support: int = 1) -> DataFrame:
        """Return one row per complete n-gram: its first cast, ``length`` and ``pattern``.

        N-grams that occur fewer than ``min_support`` times in their sequence may be pruned. The
        empty n-gram (length 0) is never pruned: it is emitted for every cast, so casts can be
        counted in the same pass.
        """
        if not 0 <= min(lengths) <= max(lengths) <= self.max_length:
            raise ValueError(f"run lengths must lie between 0 and {self.max_length}")
        chunks = self._with_successors()
        if min_support > 1 and 1 not in lengths:
            chunks = _prune_infrequent_pairs(chunks, min_support)
            if 0 not in lengths:
                chunks = chunks.where("size(repeated) > 0 OR repeated IS NULL")
        sep = f" || '{SEPARATOR}' || "
        patterns = {
            length: sep.join(ngram_columns(length)) if length else "''"
            for length in lengths
        }
        stack_args = ", ".join(
            f"{length}, {pattern}" for length, pattern in patterns.items()
        )
        stack_expr = f"stack({len(patterns)}, {stack_args}) AS (length, pattern)"
        return (
            self._unpack(chunks)
            .selectExpr("*", stack_expr)
            .where("pattern IS NOT NULL")
        )

    def _with_successors(self) -> DataFrame:
        successors_expr = (
            "slice(concat(casts.spell, ahead.spell), 2, size(casts) + size(ahead))"
        )
        return self.chunks.selectExpr("*", f"{successors_expr} AS successors")

    def _unpack(self, chunks: DataFrame) -> DataFrame:
        exprs = {"pos": "sequence(first_pos, first_pos + size(casts) - 1)"}
        for field in ("line_no", *self._fields):
            exprs[field] = f"casts.{field}"
        for offset in range(1, self.max_length):
            exprs[f"next_{offset}"] = f"slice(successors, {offset}, size(casts))"
        if "ts" in self._fields:
            exprs["next_ts"] = "slice(concat(casts.ts, ahead.ts), 2, size(casts))"
        chunk_cols = [*SEQUENCE_KEY, "chunk", "is_whole", "boss", "start_ts"]
        arrays = chunks.selectExpr(
            *chunk_cols, *(f"{sql} AS {name}" for name, sql in exprs.items())
        )
        return arrays.selectExpr(*chunk_cols, f"inline(arrays_zip({', '.join(exprs)}))")


def _prune_infrequent_pairs(chunks: DataFrame, min_support: int) -> DataFrame:
    """Null out successors whose spell pair is below ``min_support`` in a single-chunk sequence.

    An n-gram is at most as frequent as its rarest pair, so this avoids counting most distinct
    n-grams. Pairs are compared by hash, and a collision can only retain extra pairs. Frequent pairs
    are added as ``repeated``, which is null where pruning is unsafe: in partial sequences, and when
    a spell name contains the separator character, since different pairs could then produce the
    same pattern string.
    """
    with_pairs = chunks.selectExpr(
        "*",
        "zip_with(casts.spell, successors, (spell, next) -> xxhash64(spell, next)) AS pairs",
        "sort_array(pairs) AS sorted",
    )
    can_prune = (
        f"is_whole AND NOT contains(concat_ws('', casts.spell), '{SEPARATOR.strip()}')"
    )
    frequent = f"filter(sorted, (pair, i) -> pair = get(sorted, i + {min_support - 1}))"
    # Without explode, Spark would inline this into the lambda below and evaluate it for every cast.
    repeated_expr = (
        f"explode(array(IF({can_prune}, array_distinct({frequent}), NULL))) AS repeated"
    )
    prune_fn = "(pair, next) -> IF(repeated IS NULL OR array_contains(repeated, pair), next, NULL)"
    with_repeated = with_pairs.selectExpr("*", repeated_expr)
    return with_repeated.withColumn(
        "successors", F.expr(f"zip_with(pairs, successors, {prune_fn})")
    )
