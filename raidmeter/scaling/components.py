"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.scaling.joins import skew_join
from raidmeter.scaling.scratch import checkpoint, checkpoint_with_stats, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Relink ``edges`` (``child``, ``parent``) so each child points to its component's minimum.

    Every parent must be less than its child. Uses the large-star/small-star algorithm (Kiveris
    et al., 2014), which converges in roughly O(log n) iterations even on long chains.
    """
    edges = checkpoint(edges.distinct())
    while (inner_nodes := checkpoint_with_stats(_find_inner_nodes(edges))).n_rows:
        large_star_edges = skew_join(edges, inner_nodes, ["parent"], "left").selectExpr(
            "child", "coalesce(least, parent) AS parent"
        )
        edges = store(_link_to_min_parent(checkpoint(large_star_edges)))
    return edges


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return non-root nodes of degree > 1 with their ``least`` parent. Star graphs have none."""
    return (
        edges.selectExpr("stack(2, child, parent, parent, NULL) AS (node, above)")
        .groupBy("node")
        .agg(F.expr("min(above) AS least"), F.expr("count(*) AS degree"))
        .where("least IS NOT NULL AND degree > 1")
        .selectExpr("node AS parent", "least")
    )


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each child and its other parents to its minimum parent (the small-star step)."""
    min_parents = checkpoint_with_stats(
        edges.groupBy("child").agg(F.expr("min(parent) AS least"))
    )
    relinked_edges = skew_join(edges, min_parents, ["child"]).selectExpr(
        "IF(parent = least, child, parent) AS child", "least AS parent"
    )
    return relinked_edges.distinct()
