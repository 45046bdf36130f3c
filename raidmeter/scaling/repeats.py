"""Deduplication of log lines that were delivered more than once.

Rows with the same ``log_id`` and ``line_no`` are exact duplicates.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.scaling.joins import with_join_hint
from raidmeter.scaling.limits import REPARTITION_ROWS
from raidmeter.scaling.scratch import checkpoint_with_stats

# A page is a range of 2 ** PAGE_BITS consecutive line numbers in one log.
PAGE_BITS = 10
PAGE_EXPR = f"shiftright(line_no, {PAGE_BITS}) AS page"
_PAGE_KEY = ["log_id", "page"]


def deduplicate_lines(df: DataFrame, *, dealt: bool = False) -> DataFrame:
    """Return deduplicated lines with a ``page`` column, partitioned by log and page.

    A plain ``distinct`` would spread an encounter's lines across the cluster and force another full
    shuffle downstream. Grouping by page keeps adjacent lines co-located, so later sums benefit from
    partial aggregation. Pages are bounded, so large logs are distributed evenly, and duplicates are
    removed map-side, so even a heavily duplicated line adds almost no shuffle cost.

    Map-side deduplication buffers a task's entire input, which is too large for full event rows.
    Set ``dealt`` for output of ``repartition_by_page`` to sort within its partitions instead.
    """
    if dealt:
        page_window = Window.partitionBy(_PAGE_KEY).orderBy(df.drop(*_PAGE_KEY).columns)
        is_first_occurrence = F.row_number().over(page_window) == F.rank().over(
            page_window
        )
        return (
            df.withColumn("is_kept", is_first_occurrence)
            .where("is_kept")
            .drop("is_kept")
        )
    fields = ", ".join(name for name in df.columns if name != "log_id")
    pages = df.groupBy("log_id", F.expr(PAGE_EXPR)).agg(
        F.expr(f"collect_set(struct({fields})) AS lines")
    )
    return pages.selectExpr("log_id", "page", "inline(lines)")


def repartition_by_page(df: DataFrame) -> DataFrame:
    """Add a ``page`` column and repartition by log and page into partitions of bounded size.

    A counting pass determines the number of partitions. Duplicates are removed only from pages
    that exceed the per-task row limit.
    """
    spark = df.sparkSession
    max_rows = REPARTITION_ROWS.of(spark)
    paged = df.selectExpr("*", PAGE_EXPR)
    page_sizes = checkpoint_with_stats(
        paged.groupBy(_PAGE_KEY).count(), total="sum(count)", most="max(count)"
    )
    if (page_sizes.facts["most"] or 0) > max_rows:
        oversized_pages = with_join_hint(
            checkpoint_with_stats(page_sizes.rows.where(f"count > {max_rows}"))
        )
        deduplicated = deduplicate_lines(
            paged.join(oversized_pages, _PAGE_KEY, "left_semi").drop("page")
        )
        paged = paged.join(oversized_pages, _PAGE_KEY, "left_anti").unionByName(
            deduplicated
        )
    n_partitions = math.ceil((page_sizes.facts["total"] or 0) / max_rows)
    return paged.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *_PAGE_KEY
    )


def build_line_bitmaps(
    df: DataFrame, keys: Sequence[str] = (), aggregates: Sequence[str] = ()
) -> DataFrame:
    """Build bitmaps of each log's lines: bit ``b`` of ``bits`` marks line ``64 * word + b``.

    Line numbers are dense, so this compresses them up to 64-fold before the shuffle, and duplicates
    just set the same bit. There is one set of bitmaps for each value of ``keys``.
    """
    return df.groupBy(*keys, "log_id", F.expr("shiftright(line_no, 6) AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(line_no & 63))) AS bits"),
        *map(F.expr, aggregates),
    )
