"""Window computations for groups that may be too large for one task.

A plain window sorts each group in a single task. These helpers split a group into ordered blocks
instead. Rows are sorted only within their block, and just one small summary row per block is
exchanged between blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from raidmeter.scaling.joins import skew_join, chunked_broadcast_join, with_join_hint
from raidmeter.scaling.scratch import Measured, checkpoint_with_stats, store

NamedColumns = Mapping[str, Column]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int | None
) -> DataFrame:
    """Add a 1-based ``rank`` per group and keep the top ``n`` rows, or all if ``n`` is ``None``.

    Spark also applies the limit in each task before the shuffle, which reduces large groups early.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked if n is None else ranked.where(f"rank <= {n:d}")


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_by: str, width: int
) -> DataFrame:
    """Deduplicate rows and add ``previous`` (lag) and ``next`` (lead) structs within each group.

    ``order_by`` is an integer column that identifies a row in its group. Neighbours are resolved
    in blocks of ``width`` values; only each block's first and last rows are compared across blocks.
    """
    fields = ", ".join(
        [order_by, *(name for name in df.columns if name not in (*keys, order_by))]
    )
    blocks = df.groupBy(*keys, F.expr(f"{order_by} DIV {width} AS block")).agg(
        F.expr(f"sort_array(collect_set(struct({fields}))) AS items")
    )
    block_neighbours = blocks.selectExpr(
        *keys,
        "block",
        "inline(transform(items, (item, i) ->"
        " named_struct('item', item, 'previous', get(items, i - 1), 'next', get(items, i + 1))))",
    )
    interior_block = "IF(previous IS NULL OR next IS NULL, NULL, block)"
    boundary_window = (
        f"PARTITION BY {', '.join(keys)}, {interior_block} ORDER BY item.{order_by}"
    )
    return block_neighbours.selectExpr(
        *keys,
        "item.*",
        f"coalesce(previous, lag(item) OVER ({boundary_window})) AS previous",
        f"coalesce(next, lead(item) OVER ({boundary_window})) AS next",
    )


def split_into_overlapping_blocks(
    df: DataFrame, position_col: str, width: int, *, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign rows to overlapping blocks based on a non-negative position column.

    Rows near a boundary are replicated to the blocks that need them. A sliding window partitioned
    by ``block`` is then exact for rows where ``is_own`` is true, if its frame fits the overlap.
    """
    first_block = f"greatest({position_col} - {after}, 0) DIV {width}"
    last_block = f"({position_col} + {before}) DIV {width}"
    replicated = df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    return replicated.selectExpr("*", f"block = {position_col} DIV {width} AS is_own")


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: NamedColumns | None = None,
    maxima: NamedColumns | None = None,
    single_block: bool = False,
) -> DataFrame:
    """Add the named running sums and maxima over the preceding rows of each group.

    The current row is excluded, so the first row has a sum of 0 and a null maximum. The maximum of
    a struct that starts with the ordering columns gives the latest preceding value.

    ``df`` must have non-null keys and a ``block`` column that is non-decreasing along ``order_by``.
    It is materialized and read twice, unless ``single_block`` guarantees one block per group.
    """
    sums, maxima = sums or {}, maxima or {}
    values = {**sums, **maxima}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    block_window = _preceding_rows_window([*keys, "block"], order_by)
    local_aggs = {
        name: func(values[name]).over(block_window) for name, func in agg_funcs.items()
    }
    local_aggs |= {name: F.coalesce(local_aggs[name], F.lit(0)) for name in sums}
    if single_block:
        return df.withColumns(local_aggs).drop("block")

    df = store(df)
    block_totals = df.groupBy(*keys, "block").agg(
        *(func(values[name]).alias(name) for name, func in agg_funcs.items())
    )
    group_window = _preceding_rows_window(keys, ["block"])
    prefix_aggs = F.struct(
        *(func(name).over(group_window).alias(name) for name, func in agg_funcs.items())
    )
    block_prefixes = block_totals.select(
        *keys,
        "block",
        F.when(F.count("*").over(group_window) > 0, prefix_aggs).alias("carry"),
    ).where("carry IS NOT NULL")
    joined = df.withColumns(local_aggs).join(
        with_join_hint(checkpoint_with_stats(block_prefixes)), [*keys, "block"], "left"
    )
    running_aggs = {
        name: F.expr(f"{name} + coalesce(carry.{name}, 0)") for name in sums
    }
    running_aggs |= {name: F.greatest(name, f"carry.{name}") for name in maxima}
    return joined.withColumns(running_aggs).drop("block", "carry")


def with_running_aggregates(
    table: Measured,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: NamedColumns | None = None,
    maxima: NamedColumns | None = None,
) -> DataFrame:
    """Apply ``with_running_aggregates_by_block``, using range partitions as blocks if needed."""
    single_block = table.groups_fit_task(keys)
    if single_block:
        df = table.rows.selectExpr("*", "0 AS block")
    else:
        partitioned = table.rows.repartitionByRange(*keys, *order_by)
        df = partitioned.selectExpr("*", "spark_partition_id() AS block")
    return with_running_aggregates_by_block(
        df, keys, order_by, sums=sums, maxima=maxima, single_block=single_block
    )


def with_rank_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``n_all`` (the group size) and ``n_below`` (rows in the group with a lower value).

    These counts are enough for exact percentiles and medians. Groups too large for one task are
    aggregated to their distinct values, which are then ranked in blocks.
    """
    table = checkpoint_with_stats(df)
    if table.groups_fit_task(keys):
        window = Window.partitionBy(*keys)
        return table.rows.withColumns(
            {
                "n_below": F.rank().over(window.orderBy(value_col)) - 1,
                "n_all": F.count("*").over(window),
            }
        )
    value_counts = checkpoint_with_stats(table.rows.groupBy(*keys, value_col).count())
    ranks = checkpoint_with_stats(
        with_running_aggregates(
            value_counts, keys, [value_col], sums={"n_below": F.col("count")}
        )
    )
    group_sizes = checkpoint_with_stats(
        value_counts.rows.groupBy(*keys).agg(F.expr("sum(count) AS n_all"))
    )
    return skew_join(
        skew_join(table.rows, group_sizes, keys), ranks, [*keys, value_col]
    ).drop("count")


def assign_row_numbers(
    df: DataFrame, keys: Sequence[str], split_cols: Sequence[str]
) -> DataFrame:
    """Convert ``row_id``, consecutive within each ordered split, to a 0-based ``row_no`` per key.

    Adding an offset per split avoids shuffling the rows. The input is materialized first, because
    recomputing it could produce different splits.
    """
    stored = store(df)
    split_stats = stored.groupBy(*keys, *split_cols).agg(
        F.expr("count(*) AS size"), F.expr("max(row_id) AS last_id")
    )
    last_row_no = F.sum("size").over(Window.partitionBy(*keys).orderBy(*split_cols)) - 1
    offsets = checkpoint_with_stats(
        split_stats.select(
            *keys, *split_cols, (last_row_no - F.col("last_id")).alias("shift")
        )
    )

    def apply_offsets(joined: DataFrame) -> DataFrame:
        return joined.selectExpr("*", "row_id + shift AS row_no").drop(
            *split_cols, "row_id", "shift"
        )

    if offsets.fits_broadcast:
        return apply_offsets(stored.join(with_join_hint(offsets), [*keys, *split_cols]))
    return chunked_broadcast_join(stored, offsets, [*keys, *split_cols], apply_offsets)


def with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a 1-based global row number. ``order_by`` must define a total order.

    The sort is distributed; only per-partition statistics are collected to the driver.
    """
    stored = store(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS row_id",
        )
    )
    partition_stats = sorted(
        stored.groupBy("part").agg(F.count("*"), F.min("row_id")).collect()
    )
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    next_position = 1
    for partition_id, n_rows, first_id in partition_stats:
        offsets[partition_id] = next_position - first_id
        next_position += n_rows
    offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[part]"
    return stored.selectExpr(*df.columns, f"row_id + {offset} AS position")
