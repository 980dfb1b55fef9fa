"""Cached tokenization that encodes each distinct word once instead of at every occurrence.

Texts are split only at boundaries no token can span, so the token ids match those produced by
encoding the full text.
"""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

# Approximate amount of text a task processes at a time. A larger document is processed whole.
SLICE_BYTES = 4 * 2**20

MAX_CACHED_CHUNKS = 800_000
MAX_CACHED_CHUNK_LENGTH = 64


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(
    spark: SparkSession, path: str, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a vocabulary file and return a getter for the tokenizer.

    The getter builds the tokenizer lazily, once per worker process.
    """
    vocab_broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_tokenizer() -> Built:
        state = vocab_broadcast.value
        if "built" not in state:
            state["built"] = build(state["file"])
        return state["built"]

    return get_tokenizer


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` of a text, binary or token id column."""
    for batch in filter(len, batches):
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = 4 * np.diff(values.offsets.to_numpy()).astype(np.int64)
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls.

    The offsets hold the start of each value, followed by the end of the last one.
    """
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of :func:`bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class ChunkedEncoder:
    """Encodes texts chunk by chunk, using a bounded cache of token ids.

    ``may_cut`` returns a mask over every UTF-8 byte but the first, true where a chunk may start.
    ``encode_chunks`` returns each chunk's token ids as packed 32-bit integers.
    """

    def __init__(
        self,
        may_cut: Callable[[np.ndarray], np.ndarray],
        encode_chunks: Callable[[list[str]], list[bytes]],
    ):
        self._may_cut = may_cut
        self._encode_chunks = encode_chunks
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, offsets = bytes_and_offsets(texts.fill_null(""))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._may_cut(data)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        chunks = to_binary_array(data, starts).dictionary_encode()
        encoded = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = bytes_and_offsets(
            pa.array(encoded, pa.binary()).take(chunks.indices)
        )
        return ids.view(np.int32), id_offsets[np.searchsorted(starts, offsets)] // 4

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        encoded = list(map(self._cache.get, chunks))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        new_ids = self._encode_chunks(
            [chunks[index].decode(errors="replace") for index in misses]
        )
        # Frequent chunks tend to be cached early, so evict the newest entries first.
        while self._cache and len(self._cache) + len(misses) > MAX_CACHED_CHUNKS:
            self._cache.popitem()
        for index, ids in zip(misses, new_ids):
            encoded[index] = ids
            if len(chunks[index]) <= MAX_CACHED_CHUNK_LENGTH:
                self._cache[chunks[index]] = ids
        return encoded
