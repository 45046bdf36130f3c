"""Text encoding with a ``tokenizers`` file, cached so that cost scales with distinct words.

A BPE tokenizer pre-tokenizes text into words and encodes each independently. This module splits
text into segments at boundaries where the tokenizer is guaranteed to split too, tokenizes each
distinct segment once, and assembles each text's token ids from the cached results.
"""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from raidmeter.llm.batches import build_binary_column, flatten_bytes, sizes_to_offsets

# Bytes of text to encode per call. Each call also scans the entire segment cache.
CHUNK_BYTES = 4 << 20

_MAX_REMEMBERED_BYTES = 12 << 20
_PIECES_PER_CALL = 256
_PROBE = "It's 1,024 words.\nNo,  really!\n\n  Café: (yes) ; end?\" x.y a ́b <b>\t \n"


def get_tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching tokenizer that appends ``end_id`` to each text and adds no other special tokens.

    Falls back to encoding whole texts if a probe string shows that the tokenizer does not split
    at word and punctuation boundaries.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.id_type)))
        self._may_cut = True
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        self._may_cut = self.encode(pa.array([_PROBE]))[0][:-1].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets delimiting each text."""
        data, offsets = flatten_bytes(texts)
        is_split = (
            _mark_safe_split_points(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        segment_tokens = self._look_up(build_binary_column(data, split_points))
        id_offsets = segment_tokens.offsets.to_numpy()[
            np.searchsorted(split_points, offsets)
        ]
        ids = np.insert(segment_tokens.values.to_numpy(), id_offsets[1:], self._end_id)
        return ids, id_offsets + np.arange(len(offsets))

    def _look_up(self, segments: pa.Array) -> pa.LargeListArray:
        if self._pieces.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent segments are cached early, so evict the newer half of the cache.
            n_retained = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        dict_encoded = segments.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _remember(self, distinct_segments: pa.Array) -> np.ndarray:
        """Return each segment's cache index, tokenizing and caching any misses."""
        # Build the hash table on the smaller input and probe it with the larger cache.
        input_indices = pc.index_in(self._pieces, distinct_segments)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        batch_starts = range(0, len(misses), _PIECES_PER_CALL)
        encoded = [
            self._tokenize(misses.slice(start, _PIECES_PER_CALL))
            for start in batch_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        return cache_indices

    def _tokenize(self, segments: pa.Array) -> pa.LargeListArray:
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        values = np.fromiter(chain.from_iterable(ids), self.id_type)
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(list(map(len, ids))), values
        )


def _mark_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark spaces and line feeds after a visible character, and punctuation after an ASCII letter."""
    is_split = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    is_split[1:-1] = ((current == 0x20) | (current == 0x0A)) & (previous > 0x20)
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    is_split[2:] &= data[:-1] != 0xC2
    is_split[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_punct = np.logical_or.reduce([current == punct for punct in b",.!?:;"])
    is_split[1:-1] |= (
        is_punct & ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    )
    return is_split


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a getter for the worker-local encoder.

    Only the driver needs the file. Workers retain broadcast values between tasks, so the encoder
    and its cache are reused.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"], end_id)
        return state["encoder"]

    return get_encoder
