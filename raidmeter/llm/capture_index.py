"""Build a single sorted index of web archive captures with an external merge sort.

Each task sorts its captures into a *run*. The runs are range-partitioned into partitions of bounded
size, and each partition's run segments are merged with a loser tree. Range boundaries use the full
sort key, so even the captures of a single heavily skewed URL are spread across tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidmeter.llm.batches import Batches, is_new
from raidmeter.llm.staging import join_aggregate, staged
from raidmeter.scaling.ordered import assign_row_numbers

_SORT_KEY = ["url_key", "timestamp", "page_id"]


def url_key(url: Column) -> Column:
    """Return a SURT-style key that sorts a site's pages together, like ``org,example)/a?x=1&y=2``.

    The URL is lowercased, its host labels are reversed and its query parameters are sorted. The
    scheme, user info, leading ``www``, default port and fragment are removed.
    """
    url_pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*)([^?#]*)\??([^#]*)"
    host, path, query = (
        F.regexp_extract(F.lower(url), url_pattern, group) for group in (1, 2, 3)
    )
    port = F.regexp_extract(host, r"(:(?!80$|443$)\d+)$", 1)
    host_labels = F.reverse(F.split(F.regexp_replace(host, r":\d+$", ""), r"\."))
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(host_labels, ","),
        port,
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def merge_captures(records: DataFrame, range_rows: int = 200_000) -> DataFrame:
    """Add ``url_key`` and a 0-based ``position`` ordered by that key, ``timestamp`` and ``page_id``.

    ``records`` is the output of ``read_archives``; payloads are dropped. ``range_rows`` is the
    target number of captures per merge task. It affects only performance, not the result.
    """
    position_columns = {
        "part": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    captures = records.drop("payload").withColumn("url_key", url_key(F.col("url")))
    with staged(
        captures.sortWithinPartitions(*_SORT_KEY).withColumns(position_columns)
    ) as runs:
        n_cores = records.sparkSession.sparkContext.defaultParallelism
        merged = (
            runs.repartitionByRange(
                max(runs.count() // range_rows + 1, n_cores), *_SORT_KEY
            )
            .sortWithinPartitions("row_id")
            .mapInArrow(_merge_range, runs.schema)
            .withColumns(position_columns)
        )
        return assign_row_numbers(merged, [], ["part"]).withColumnRenamed(
            "row_no", "position"
        )


def add_capture_numbers(index: DataFrame) -> DataFrame:
    """Add a 1-based ``capture_no`` and the total ``n_captures`` per URL key to a merged index."""
    url_stats = index.groupBy("url_key").agg(
        F.expr("min(position) AS oldest"), F.expr("count(*) AS n_captures")
    )
    with_stats = join_aggregate(index, url_stats, "url_key")
    return with_stats.withColumn("capture_no", F.expr("position - oldest + 1")).drop(
        "oldest"
    )


def loser_tree_merge(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Perform a k-way merge of sorted runs, with one comparison per item per tree level.

    Each internal node stores the run that lost its comparison. When the winning run advances, only
    the comparisons on its leaf-to-root path are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    losers = [0] * len(runs)
    winners = [0] * len(runs) + list(range(len(runs)))
    for node in range(len(runs) - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if precedes(b, a) else (a, b)
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = len(runs) + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _merge_range(batches: Batches) -> Batches:
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        keys = list(
            zip(*(table[name].to_pylist() for name in _SORT_KEY), range(len(table)))
        )
        boundaries = [*np.flatnonzero(is_new(table["part"].to_numpy())), len(table)]
        merged = loser_tree_merge(
            [keys[start:stop] for start, stop in pairwise(boundaries)]
        )
        yield from table.take([row_index for *_, row_index in merged]).to_batches()
