"""Scan pruning for growing tables: read only the tails of the logs that a batch can affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.scaling.joins import isin_integers, with_join_hint
from raidmeter.scaling.limits import INLINE_IDS
from raidmeter.scaling.scratch import checkpoint_with_stats

# Sentinel ``since`` value that selects the whole log.
MIN_LOWER_BOUND = f"{-(2**63)}L"

_MAX_RANGES = 32


class Tails:
    """A scan filter for log tails. ``lower_bounds`` has an integer ``since`` per ``log_id``.

    Any number of logs is summarized as a few id ranges, each with its minimum ``since``. In files
    sorted by log, Parquet predicate pushdown skips the data outside those ranges.
    """

    def __init__(self, lower_bounds: DataFrame):
        self.wanted = checkpoint_with_stats(
            lower_bounds,
            least="min(log_id)",
            greatest="max(log_id)",
            n_cut=f"count_if(since > {MIN_LOWER_BOUND})",
        )
        stats = self.wanted.facts
        range_width = (
            (stats["greatest"] or 0) - (stats["least"] or 0)
        ) // _MAX_RANGES + 1
        self._is_listed = self.wanted.n_rows <= INLINE_IDS.of(lower_bounds.sparkSession)
        id_ranges = self.wanted.rows.groupBy(
            F.floor(F.col("log_id") / range_width)
        ).agg(
            F.expr("min(log_id) AS least"),
            F.expr("max(log_id) AS greatest"),
            F.expr("min(since) AS since"),
            F.expr(f"collect_list(IF({self._is_listed}, log_id, NULL)) AS ids"),
        )
        self._ranges = id_ranges.collect()

    @classmethod
    def whole(cls, df: DataFrame) -> "Tails":
        """Create a filter that selects all rows of each log that appears in ``df``."""
        return cls(
            df.select("log_id")
            .distinct()
            .selectExpr("*", f"{MIN_LOWER_BOUND} AS since")
        )

    def of(self, df: DataFrame, position_col: str = "line_no") -> DataFrame:
        """Filter ``df`` to these logs from their ``since`` onward. Earlier rows may be included."""
        predicate_template = "log_id BETWEEN {0.least}L AND {0.greatest}L"
        if self.wanted.facts["n_cut"]:
            predicate_template += f" AND {position_col} >= {{0.since}}L"
        pruned = df.where(
            " OR ".join(map(predicate_template.format, self._ranges)) or "false"
        )
        if self._is_listed:
            log_ids = (log_id for id_range in self._ranges for log_id in id_range.ids)
            return pruned.where(isin_integers("log_id", log_ids))
        return pruned.join(with_join_hint(self.wanted), "log_id", "left_semi")
