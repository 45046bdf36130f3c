"""Group similar items into connected components without an all-pairs comparison.

Items can link only if they share a bucket. Items that are already connected need no comparison, so
each bucket first compares its members with a single pivot. This connects a group of near duplicates
of any size in linear work. Only the *outliers* (``is_stray``), which fall outside their bucket's
largest group, are then compared with members of other groups, so that no connection is missed. If
links are based on a distance metric, the triangle inequality prunes most of those pairs, and the
rest are compared in the task that generates them, so that it outputs only verified links.
"""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.llm.staging import join_aggregate, stage
from raidmeter.scaling.components import connected_components

# Filters candidate id pairs, ``a`` and ``b``, down to the true matches.
PairVerifier = Callable[[DataFrame], DataFrame]

# Up to this many items, comparing them directly is no slower than computing distance bounds.
_FEW_ITEMS = 8

_TILE = ["bucket", "tile_row", "tile_column"]
_LEAST_TILE, _TILES_PER_TASK = 32, 4
_ARE_APART = "(NOT is_stray OR own_group < group_id)"


class Metric(NamedTuple):
    """A distance metric that satisfies the triangle inequality.

    ``bounds`` adds ``low`` and ``high`` (null if unknown) to id pairs ``a`` and ``b``. ``low`` only
    needs to be tight where ``is_stray`` is true. ``reach`` is a SQL expression for the maximum
    distance at which items ``a`` and ``b`` link. ``contents`` holds the ``content`` of each ``id``,
    which is attached to outlier pairs as ``of_a`` and ``of_b`` for verification.
    """

    bounds: Callable[[DataFrame], DataFrame]
    reach: str
    contents: DataFrame


def linked_groups(
    members: DataFrame,
    may_link: str,
    verify: PairVerifier,
    tile: int = 256,
    metric: Metric | None = None,
) -> DataFrame:
    """Map each non-root ``id`` to its ``group_id``, the smallest id in its connected component.

    ``members`` is a materialized table with a ``bucket``, an ``item`` struct containing an ``id``,
    and a ``priority``, whose lowest value selects the first pivot. ``may_link`` is a cheap SQL
    predicate on items ``a`` and ``b`` that every link satisfies in at least one bucket. Large
    buckets are compared in tiles of about ``tile`` by ``tile`` members.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return stage(
            verify(pairs).selectExpr("greatest(a, b) AS child", "least(a, b) AS parent")
        )

    def find_pivot_links(candidates: DataFrame, priority: str) -> DataFrame:
        return verify_pairs(
            _filter_candidate_pairs(_build_pivot_pairs(candidates, priority), may_link)
        )

    if metric:
        item_pivots = stage(_pivots_by_item(members, may_link))
        links = verify_pairs(item_pivots.selectExpr("explode(pivots) AS a", "b"))
    else:
        links = find_pivot_links(members, "priority")
    edges = connected_components(links)
    unresolved = stage(_unsettled(members, edges))

    # Many outliers may indicate a second group of duplicates or a poor pivot. Resample pivots from
    # the outliers while each round connects at least 10% of them. A resolved bucket stays resolved.
    for attempt in count():
        outliers = unresolved.where(f"is_stray AND n_strays > {tile:d}")
        if outliers.isEmpty():
            break
        n_outliers = outliers.select("item.id").distinct().count()
        n_edges = edges.count()
        links = find_pivot_links(outliers, f"xxhash64({attempt}, bucket, item.id)")
        edges = _merged(edges, links)
        unresolved = stage(_unsettled(unresolved, edges))
        if 10 * (edges.count() - n_edges) < n_outliers:
            break

    if not unresolved.isEmpty():
        if metric:
            links = verify_pairs(
                _find_pairs_by_hub_distance(
                    unresolved, item_pivots, may_link, metric, tile
                )
            )
        else:
            links = verify_pairs(
                _filter_candidate_pairs(_stray_pairs(unresolved, tile), may_link)
            )
        edges = _merged(edges, links)
    return edges.selectExpr("child AS id", "parent AS group_id")


def every_link(
    members: DataFrame, may_link: str, verify: PairVerifier, tile: int = 256
) -> DataFrame:
    """Return all linked pairs ``a < b``, for callers that need more than ``linked_groups`` returns."""
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.expr("count(*) AS n_members"))
        .where("n_members > 1")
    )
    singletons = join_aggregate(members, bucket_sizes, "bucket").selectExpr(
        "*", "item.id AS group_id", "true AS is_stray", "n_members AS n_strays"
    )
    return verify(_filter_candidate_pairs(_stray_pairs(singletons, tile), may_link))


def _filter_candidate_pairs(pairs: DataFrame, may_link: str) -> DataFrame:
    candidates = pairs.where(f"a.id != b.id AND {may_link}")
    return candidates.selectExpr(
        "least(a.id, b.id) AS a", "greatest(a.id, b.id) AS b"
    ).distinct()


def _build_pivot_pairs(members: DataFrame, priority: str) -> DataFrame:
    pivots = members.groupBy("bucket").agg(
        F.expr(f"min_by(item, ({priority}, item.id)) AS a")
    )
    return join_aggregate(members.selectExpr("bucket", "item AS b"), pivots, "bucket")


def _pivots_by_item(members: DataFrame, may_link: str) -> DataFrame:
    """Collect the candidate ``pivots`` for each id ``b``."""
    candidates = _build_pivot_pairs(members, "priority").where(
        f"a.id != b.id AND {may_link}"
    )
    pairs = candidates.selectExpr("a.id AS a", "b.id AS b")
    return pairs.groupBy("b").agg(F.expr("collect_set(a) AS pivots"))


def _filter_unconnected_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the id pairs ``a`` and ``b`` whose groups, ``group_a`` and ``group_b``, differ."""
    for side in "ab":
        group_col = f"group_{side}"
        parents = edges.selectExpr(f"child AS {side}", f"parent AS {group_col}")
        pairs = pairs.join(parents, side, "left").withColumn(
            group_col, F.coalesce(group_col, side)
        )
    return pairs.where("group_a != group_b")


def _merged(edges: DataFrame, links: DataFrame) -> DataFrame:
    """Merge ``links`` into the existing components, contracting each component to a single node."""
    if links.isEmpty():
        return edges
    cross_group_edges = _filter_unconnected_pairs(
        links.selectExpr("child AS a", "parent AS b"), edges
    ).selectExpr(
        "greatest(group_a, group_b) AS child", "least(group_a, group_b) AS parent"
    )
    roots = connected_components(cross_group_edges)
    with_roots = edges.join(
        roots.selectExpr("child AS parent", "parent AS root"), "parent", "left"
    )
    return stage(
        with_roots.selectExpr("child", "coalesce(root, parent) AS parent").unionByName(
            roots
        )
    )


def _unsettled(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain multiple groups.

    Two-member buckets are skipped, since their only pair was already checked. A bucket's ``hub`` is
    the id with the lowest priority value in its largest group, and ``hub_rank`` is that value.
    """
    with_groups = members.join(edges, F.expr("item.id = child"), "left").selectExpr(
        "bucket", "item", "priority", "coalesce(parent, item.id) AS group_id"
    )
    bucket_stats = (
        with_groups.groupBy("bucket", "group_id")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("min_by(item.id, priority) AS hub"),
            F.expr("min(priority) AS hub_rank"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("max_by(group_id, (count, group_id)) AS largest"),
            F.expr("max_by(hub, (count, group_id)) AS hub"),
            F.expr("max_by(hub_rank, (count, group_id)) AS hub_rank"),
            F.expr("sum(count) AS n_members"),
            F.expr("sum(count) - max(count) AS n_strays"),
        )
        .where("n_strays > 0 AND n_members > 2")
    )
    is_outlier = F.expr("group_id != largest")
    return join_aggregate(with_groups, bucket_stats, "bucket").withColumn(
        "is_stray", is_outlier
    )


def _find_pairs_by_hub_distance(
    unresolved: DataFrame, choices: DataFrame, may_link: str, metric: Metric, tile: int
) -> DataFrame:
    """Generate pairs like ``_stray_pairs``, pruned using the triangle inequality.

    A pair is dropped if its items' distances to the hub differ by more than ``metric.reach``.
    Buckets with the same hub are processed together, and a pair is generated only at its first hub.
    Contents are shuffled once per tile instead of once per pair, and a skewed hub is spread across
    all tasks. Items are not compared again with their pivots in ``choices``.
    """
    preceding_frame = (
        "ORDER BY hub_rank, hub ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    earlier_buckets = f"flatten(collect_list(buckets) OVER (PARTITION BY item.id {preceding_frame})) AS earlier"
    hub_members = stage(
        unresolved.groupBy("hub", "hub_rank", "item", "group_id", "is_stray")
        .agg(F.expr("collect_list(bucket) AS buckets"))
        .selectExpr("*", earlier_buckets)
    )
    hub_sizes = hub_members.groupBy("hub").agg(
        F.expr("count(*) AS n_members"), F.expr("count_if(is_stray) AS n_strays")
    )
    hub_pairs = join_aggregate(hub_members, hub_sizes, "hub").selectExpr(
        "*", "hub AS a", "item.id AS b"
    )
    # An outlier's distance to the hub mostly prunes pairs with the hub's own group, so it is only
    # worth computing when that group is large.
    is_large_group = F.expr(f"n_members - n_strays > {_FEW_ITEMS}")
    with_bounds = metric.bounds(hub_pairs.where(is_large_group)).unionByName(
        hub_pairs.where(~is_large_group), allowMissingColumns=True
    )
    tried_pivots = "coalesce(pivots, array()) AS tried"
    item = (
        f"struct(item.*, buckets, earlier, {tried_pivots}, low, high, content) AS item"
    )
    passthrough_cols = "group_id", "is_stray", "n_members", "n_strays"
    enriched = with_bounds.join(metric.contents.withColumnRenamed("id", "b"), "b")
    enriched = enriched.join(choices, "b", "left")
    n_partitions = int(unresolved.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balanced_tile_size = (
        f"sqrt(n_strays / {_TILES_PER_TASK * n_partitions} * n_members)"
    )
    join_sides = _assign_tiles(
        stage(enriched.selectExpr("hub AS bucket", item, *passthrough_cols)),
        f"least(greatest({balanced_tile_size}, {_LEAST_TILE}), {tile:d})",
    )
    outliers, all_members = (
        side.repartition(n_partitions, *_TILE) for side in join_sides
    )
    # A single filter keeps these cheap checks ahead of verification when both are pushed into the join.
    pairs = outliers.join(all_members.hint("merge"), _TILE).where(
        f"{_ARE_APART} AND ({may_link})"
        f" AND greatest(a.low - b.high, b.low - a.high, 0) <= {metric.reach}"
        " AND NOT array_contains(a.tried, b.id) AND NOT array_contains(b.tried, a.id)"
        " AND arrays_overlap(a.buckets, b.buckets) AND NOT arrays_overlap(a.earlier, b.earlier)"
    )
    return pairs.selectExpr(
        "a.id AS a", "b.id AS b", "a.content AS of_a", "b.content AS of_b"
    )


def _stray_pairs(unresolved: DataFrame, tile: int) -> DataFrame:
    """Pair each outlier with the members of the other groups in its bucket."""
    outliers, all_members = _assign_tiles(unresolved, f"{tile:d}")
    return outliers.join(all_members, _TILE).where(_ARE_APART)


def _assign_tiles(unresolved: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """Replicate the outliers ``a`` and all members ``b`` across their ``side`` by ``side`` tiles."""
    n_rows = f"ceil(n_strays / {side})"
    n_columns = f"ceil(n_members / {side})"
    outliers = unresolved.where("is_stray").selectExpr(
        "bucket",
        f"pmod(xxhash64(item.id), {n_rows}) AS tile_row",
        f"explode(sequence(0L, {n_columns} - 1)) AS tile_column",
        "item AS a",
        "group_id AS own_group",
    )
    all_members = unresolved.selectExpr(
        "bucket",
        f"explode(sequence(0L, {n_rows} - 1)) AS tile_row",
        f"pmod(xxhash64(item.id), {n_columns}) AS tile_column",
        "item AS b",
        "group_id",
        "is_stray",
    )
    return outliers, all_members
