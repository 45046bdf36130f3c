"""Cross-batch deduplication of redelivered lines, with no limit on how late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.scaling.joins import with_join_hint
from raidmeter.scaling.repeats import build_line_bitmaps
from raidmeter.scaling.scratch import Measured, checkpoint_with_stats
from raidmeter.session import run_concurrently
from raidmeter.sources.load_tables import TableFolder

_SCHEMA = "log_id BIGINT, word BIGINT, bits BIGINT, first_received BIGINT, last_received BIGINT"
_RECEIVED_RANGE_EXPRS = (
    "unix_timestamp(min(received_at)) AS first_received",
    "unix_timestamp(max(received_at)) AS last_received",
)


class SeenLines:
    """A persistent bitmap index of previously loaded lines, using about one bit per line.

    Duplicates of a line share the same ``received_at``, so a batch is compared only with bitmaps
    that overlap its time range; Parquet min/max statistics prune the rest.
    """

    def __init__(self, tables: TableFolder):
        self._table = tables.open("seen", _SCHEMA, lookup=["last_received"])

    def fresh(self, batch_df: DataFrame, load_id: int) -> DataFrame:
        """Add the batch to the index and return the rows not seen in an earlier load.

        Duplicates within the batch are kept, so the caller can drop them after column pruning.
        """
        batch_bitmaps = checkpoint_with_stats(
            build_line_bitmaps(batch_df, aggregates=_RECEIVED_RANGE_EXPRS),
            since="coalesce(min(first_received), 0)",
            until="coalesce(max(last_received), 0)",
        )
        seen_bitmaps, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: self._seen_before(batch_bitmaps, load_id),
            lambda: self._table.write(load_id, batch_bitmaps.rows),
        )
        if not seen_bitmaps.n_rows:
            return batch_df
        is_seen = F.expr(
            "log_id = seen_log_id AND shiftright(line_no, 6) = word"
            " AND getbit(seen_bits, int(line_no & 63)) = 1"
        )
        return batch_df.join(with_join_hint(seen_bitmaps), is_seen, "left_anti")

    def _seen_before(self, batch_bitmaps: Measured, load_id: int) -> Measured:
        """Return the stored bitmaps that share a line with the batch. There are normally few."""
        min_received = batch_bitmaps.facts["since"]
        max_received = batch_bitmaps.facts["until"]
        time_filter = (
            f"last_received >= {min_received} AND first_received <= {max_received}"
        )
        history_df = self._table.appended().where(
            f"load < {load_id:d} AND {time_filter}"
        )
        seen_df = history_df.selectExpr("log_id", "word", "bits AS seen_bits")
        overlap_df = seen_df.join(
            with_join_hint(batch_bitmaps), ["log_id", "word"]
        ).where("seen_bits & bits <> 0")
        return checkpoint_with_stats(
            overlap_df.selectExpr("log_id AS seen_log_id", "word", "seen_bits")
        )
