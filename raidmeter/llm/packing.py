"""Pack documents into training sequences using first-fit decreasing bin packing.

Each document is split into as few chunks as possible: full sequences plus one shorter remainder.
Chunks are randomly assigned to groups that are packed independently. Spark sorts each group by
descending length, so a task packs chunks in one streaming pass and tracks only the remaining
capacity of each sequence.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.llm.batches import (
    Batches,
    build_binary_column,
    flatten_bytes,
    split_batches,
    sizes_to_offsets,
    concat_ranges,
    use_small_batches,
)
from raidmeter.llm.corpus import documents
from raidmeter.llm.tokenizing import CHUNK_BYTES, Encoder, broadcast_encoder

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 1_024,
    group_documents: int = 4_096,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and assign its chunks to sequences.

    Returns one row per chunk with ``doc_id``, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``ids`` (binary: little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset``. Chunks are contiguous from offset 0 in each sequence. Sequence ids are unique but not
    consecutive. Larger groups need less padding. Ties in length are broken by id, so the result
    depends only on the data and seed.

    Null or empty text encodes to just the end id, and the chunks of a long document are spread
    across groups. Rows with a null id are dropped, and duplicate ids resolve to the row with the
    greatest text. Other columns are ignored, and empty input produces empty output.
    """
    if min(sequence_length, group_documents) < 1:
        raise ValueError("sequences and groups need a positive size")
    use_small_batches(docs.sparkSession)
    docs = documents(docs)
    n_groups = max(-(-docs.count() // group_documents), 1)
    n_partitions = min(
        n_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    return (
        docs.mapInArrow(partial(_pieces, encoder, sequence_length), _PIECE_SCHEMA)
        .withColumn(
            "group", F.expr(f"pmod(xxhash64({seed:d}, doc_id, start), {n_groups})")
        )
        .repartitionById(n_partitions, F.expr(f"int(group % {n_partitions})"))
        .sortWithinPartitions("group", F.desc("length"), "doc_id", "start")
        .mapInArrow(
            partial(_pack_pieces, sequence_length, n_groups),
            f"{_PIECE_SCHEMA}, sequence_id BIGINT, offset BIGINT",
        )
    )


def build_padded_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 1_024
) -> DataFrame:
    """Assemble the chunks from ``pack_documents`` into one training row per ``sequence_id``.

    ``ids`` holds ``n_tokens`` real tokens, right-padded with ``pad_id``. ``doc_ids`` and ``offsets``
    give each chunk's source document and start position, as needed for an attention mask.
    """
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.expr("sum(length) AS n_tokens")
    )
    concatenated_ids = (
        "aggregate(parts.ids, X'', (earlier, ids) -> concat(earlier, ids))"
    )
    padding = pad_id.to_bytes(4, "little").hex()
    return sequences.selectExpr(
        "sequence_id",
        f"rpad({concatenated_ids}, {4 * sequence_length:d}, X'{padding}') AS ids",
        "n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


class FirstFitPacker:
    """First-fit packer for equal-capacity bins, backed by a tournament tree.

    Each node stores the maximum remaining capacity of the bins in its subtree.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in, and return the bin index and offset within it."""
        if self._room[1] < size:
            self._double()
        free_space = self._room
        node = 1
        n_bins = len(self._room) // 2
        while node < n_bins:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        placement = node - n_bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        """Double the bin count, with the current tree on the left and empty bins on the right."""
        free_space, width = [0, self._capacity], 1
        while width < len(self._room):
            free_space += self._room[width : 2 * width] + [self._capacity] * width
            width *= 2
        self._room = free_space


def _pieces(
    encoder: Callable[[], Encoder], sequence_length: int, batches: Batches
) -> Batches:
    for batch in split_batches(batches, "text", CHUNK_BYTES):
        ids, offsets = encoder().encode(batch["text"])
        doc_lengths = np.diff(offsets)
        n_chunks = -(-doc_lengths // sequence_length)
        row_indices = np.repeat(np.arange(len(batch)), n_chunks)
        starts = concat_ranges(0, n_chunks) * sequence_length
        lengths = np.minimum(doc_lengths[row_indices] - starts, sequence_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[row_indices],
                "ids": build_binary_column(ids, sizes_to_offsets(lengths)),
            }
        )


def _pack_pieces(sequence_length: int, n_groups: int, batches: Batches) -> Batches:
    """Pack sorted chunks and upcast their token ids from the compact shuffle dtype to uint32."""
    current_group, packer = None, None
    for batch in split_batches(batches, "ids"):
        groups = batch["group"].to_numpy()
        lengths = batch["length"].to_numpy()
        placements = []
        for group, length in zip(groups.tolist(), lengths.tolist()):
            if group != current_group:
                current_group = group
                packer = FirstFitPacker(sequence_length)
            placements.append(packer.place(length))
        bin_index, offset = np.array(placements).T
        data, _ = flatten_bytes(batch["ids"])
        ids = data.view(f"<u{len(data) // lengths.sum()}").astype("<u4")
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("doc_id", "start", "length", "doc_tokens")
                },
                "ids": build_binary_column(ids, sizes_to_offsets(lengths)),
                "sequence_id": bin_index * n_groups + groups,
                "offset": offset,
            }
        )
