"""Compressed token id storage with random access by document.

Short documents compress poorly on their own, so all documents share a Zstandard dictionary trained
on serialized token ids. A store is a folder containing that ``dictionary``, a manifest and shard
files. Each shard holds a range of documents sorted by ascending id. Shard layout (little-endian):

    frames    one Zstandard frame per document, containing 2-byte or 4-byte token ids
    index     per document: document id, frame offset, frame size, token count
    trailer   dictionary SHA-256, document count, token id width, magic bytes
"""

import hashlib
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.llm.batches import (
    Batches,
    build_binary_column,
    split_batches,
    is_new,
    sizes_to_offsets,
    use_small_batches,
)
from raidmeter.llm.corpus import sample_by_hash, documents
from raidmeter.llm.task_files import (
    TaskFolder,
    new_file_name,
    repartition_by_file,
    create_output_folder,
    read_manifest,
    write_manifest,
)
from raidmeter.llm.tokenizing import CHUNK_BYTES, Encoder, broadcast_encoder
from raidmeter.scaling.ordered import with_running_aggregates
from raidmeter.scaling.scratch import checkpoint_with_stats

_DICTIONARY = "dictionary"
_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<u8"), ("size", "<u4"), ("n_tokens", "<u4")]
)
_TRAILER_FORMAT = "<32sQB7s"
_MAGIC = b"ZIDS\x00\x00\x01"
_MANIFEST_SCHEMA = (
    "filename STRING, first_doc_id BIGINT, last_doc_id BIGINT, n_tokens BIGINT"
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    dictionary_bytes: int = 112_640,
    sample_documents: int = 4_000,
    sample_text_bytes: int = 8_192,
    shard_bytes: int = 128 << 20,
) -> DataFrame:
    """Tokenize documents into a new store, appending ``end_id`` to each, and return the manifest.

    The compression dictionary targets short documents: ``sample_documents`` are sampled, and those
    of at most ``sample_text_bytes`` are used for training. If there are too few to train on, the
    concatenated samples are used as the dictionary.

    Null or empty text is encoded as just ``end_id``, and long text is not truncated. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the maximum text value. Other
    columns are ignored. Empty input produces a store with no shards.
    """
    spark, docs = docs.sparkSession, documents(docs)
    use_small_batches(spark)
    target = create_output_folder(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    sampled_ids = F.broadcast(sample_by_hash(docs.select("doc_id"), sample_documents))
    sample = docs.join(sampled_ids, "doc_id").where(
        f"octet_length(text) <= {sample_text_bytes:d}"
    )
    serialized = sample.mapInArrow(
        partial(_encode_batches, encoder), "doc_id BIGINT, ids BINARY"
    )
    dictionary = _train_dictionary(
        [bytes(row.ids) for row in sorted(serialized.collect())], dictionary_bytes
    )
    with target.create(_DICTIONARY) as file:
        file.write(dictionary)

    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_partition = partial(_write_shards, encoder, dictionary, target, shard_bytes)
    shards = checkpoint_with_stats(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    manifest = with_running_aggregates(
        shards, [], ["first_doc_id"], sums={"start": F.col("n_tokens")}
    )
    return write_manifest(manifest, folder)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    read_partition = partial(_read_shards, TaskFolder(spark, folder))
    shards = repartition_by_file(read_manifest(spark, folder))
    return shards.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray:
    """Read one document's token ids using the shard index. Raise ``KeyError`` if not found."""
    matching_shards = read_manifest(spark, folder).where(
        f"{doc_id:d} BETWEEN first_doc_id AND last_doc_id"
    )
    source = TaskFolder(spark, folder)
    if manifest_row := matching_shards.first():
        with source.open(manifest_row.filename) as file:
            shard = _ShardReader(file, source)
            entry = shard.index[np.searchsorted(shard.index["doc_id"], doc_id) :][:1]
            if entry["doc_id"][0] == doc_id:
                return shard.ids(entry)
    raise KeyError(doc_id)


def _encode_batches(encoder: Callable[[], Encoder], batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", CHUNK_BYTES):
        ids = build_binary_column(*encoder().encode(batch["text"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    try:
        return zstandard.train_dictionary(max_bytes, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:max_bytes]


def _compress_documents(
    encoder: Callable[[], Encoder], dictionary: bytes, batches: Batches
) -> Iterator[tuple[int, bytes, int]]:
    """Yield the id, compressed frame and token count of each document."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    for batch in _encode_batches(encoder, batches):
        width = encoder().id_type.itemsize
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            yield doc_id, compressor.compress(ids), len(ids) // width


def _write_shards(
    encoder: Callable[[], Encoder],
    dictionary: bytes,
    target: TaskFolder,
    shard_bytes: int,
    batches: Batches,
) -> Batches:
    frames = _compress_documents(encoder, dictionary, batches)
    digest = hashlib.sha256(dictionary).digest()
    for first_frame in frames:
        filename = new_file_name(".zids")
        entries = []
        offset = 0
        with target.create(filename) as file:
            for doc_id, frame, n_tokens in chain([first_frame], frames):
                entries.append((doc_id, offset, len(frame), n_tokens))
                offset += file.write(frame)
                if offset + len(entries) * _INDEX_DTYPE.itemsize >= shard_bytes:
                    break
            index, width = np.array(entries, _INDEX_DTYPE), encoder().id_type.itemsize
            file.write(index.tobytes())
            file.write(struct.pack(_TRAILER_FORMAT, digest, len(index), width, _MAGIC))
        yield pa.record_batch(
            {
                "filename": [filename],
                "first_doc_id": [entries[0][0]],
                "last_doc_id": [entries[-1][0]],
                "n_tokens": [int(index["n_tokens"].sum())],
            }
        )


class _ShardReader:
    """Random-access reader for an open shard file, exposing its ``index``."""

    def __init__(self, file: pa.NativeFile, source: TaskFolder):
        with source.open(_DICTIONARY) as dictionary_file:
            dictionary = dictionary_file.read()
        index_end = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), index_end)
        digest, n_docs, self._width, magic = struct.unpack(_TRAILER_FORMAT, trailer)
        if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(
                "the shard is damaged or was written with another dictionary"
            )
        index_bytes = n_docs * _INDEX_DTYPE.itemsize
        self.index = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), _INDEX_DTYPE
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def ids(self, entries: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids for consecutive index entries."""
        frame_offsets = sizes_to_offsets(entries["size"]).tolist()
        data = self._file.read_at(frame_offsets[-1], int(entries["offset"][0]))
        frames = (data[start:end] for start, end in pairwise(frame_offsets))
        serialized = b"".join(map(self._decompressor.decompress, frames))
        return np.frombuffer(serialized, f"<u{self._width}").astype("<u4")


def _read_shards(source: TaskFolder, batches: Batches) -> Batches:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with source.open(manifest_row["filename"]) as file:
            shard = _ShardReader(file, source)
            all_starts = (
                manifest_row["start"] + sizes_to_offsets(shard.index["n_tokens"])[:-1]
            )
            split_points = np.flatnonzero(is_new(all_starts // _TOKENS_PER_BATCH))[1:]
            for entries, starts in zip(
                np.split(shard.index, split_points), np.split(all_starts, split_points)
            ):
                yield pa.record_batch(
                    {
                        "doc_id": entries["doc_id"],
                        "start": starts,
                        "n_tokens": entries["n_tokens"].astype(np.int64),
                        "ids": build_binary_column(
                            shard.ids(entries), sizes_to_offsets(entries["n_tokens"])
                        ),
                    }
                )
