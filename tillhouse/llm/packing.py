"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Best-fit packing never splits a document that fits in one sequence (Ding et al., 2024). It depends
only on lengths, and pieces of equal length are interchangeable. It therefore runs once on the
corpus's length histogram, and each piece's placement is derived from its rank in a distributed
sort. The result matches sequential packing, with no wasted space at partition boundaries.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.byte_bpe import load_encoder
from tillhouse.llm.chunked import broadcast_tokenizer, slice_batches
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.storage import materialize

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0

# Tokenize in small batches, since tokenization uses many times the input size in memory.
TOKENIZED_BYTES = 2**20

_PIECE_COLUMNS = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each document is tokenized and terminated with ``eos_token_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full length. Each
    row also has ``doc_id``, the ``piece`` index, its ``start`` in the document, its ``length``, the
    CRC-32 of its ids as little-endian 32-bit integers and, if ``with_ids`` is set, the ``ids``. The
    ids match the tokenizer's, so a special token's literal text is encoded as that token.

    Null or empty text yields only the EOS token. Ties in length are ordered by ``doc_id``. All rows
    are packed, including duplicates and rows with a null id. Other columns are ignored, and empty
    input returns an empty result.
    """
    tokenized = _split_into_pieces(
        docs, tokenizer_path, capacity, eos_token_id, with_ids
    )
    pieces = materialize(
        tokenized.withColumn("serial", F.monotonically_increasing_id())
    )
    placements = _place(pieces.drop("ids"), capacity)
    if with_ids:
        placements = placements.join(pieces.select("serial", "ids"), "serial")
    return placements.drop("serial")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``input_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class PlacementRun(NamedTuple):
    """Pieces from ``rank`` onward, assigned ``per_sequence`` at a time to consecutive sequences."""

    rank: int
    sequence_id: int
    per_sequence: int
    offset: int


class OpenSequences:
    """Sequence id ranges indexed by free space, backed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        """Register sequences that each have ``free_space`` tokens of capacity left."""
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range with the least free space that fits ``length``, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._ranges[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_runs(
    length_counts: Mapping[int, int], capacity: int
) -> list[PlacementRun]:
    """Compute best-fit decreasing placements from the number of pieces of each length.

    A sequence remains the best fit until it cannot hold another piece of the same length, so one
    lookup places a whole run. The number of runs depends on the capacity, not on the counts.
    """
    open_sequences = OpenSequences(capacity)
    runs = []
    rank = 0
    num_opened = 0
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            if best_fit := open_sequences.take_tightest(length):
                free_space, sequences = best_fit
            else:
                num_needed = -(-remaining // (capacity // length))
                free_space = capacity
                sequences = range(num_opened, num_opened + num_needed)
                num_opened += num_needed
            per_sequence = min(free_space // length, remaining)
            filled = min(len(sequences), remaining // per_sequence)
            runs.append(
                PlacementRun(rank, sequences.start, per_sequence, capacity - free_space)
            )
            open_sequences.add(free_space - per_sequence * length, sequences[:filled])
            open_sequences.add(free_space, sequences[filled:])
            rank = rank + filled * per_sequence
            remaining = remaining - filled * per_sequence
    return runs


def _split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_path, load_encoder)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", TOKENIZED_BYTES):
            ids, offsets = encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<i4", copy=False)
            doc_lengths = np.diff(offsets).astype(np.int64) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx))
                - (np.cumsum(piece_counts) - piece_counts)[row_idx]
            )
            end = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            bounds = np.concatenate([[0], np.cumsum(end - start)])
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids_crc32": [
                    zlib.crc32(piece_ids) for piece_ids in np.split(ids, bounds[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(bounds, ids)
            yield pa.record_batch(columns)

    schema = _PIECE_COLUMNS + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        split_documents, schema
    )


def _place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a sequence id and an offset.

    The driver collects at most ``capacity`` counts and sends the resulting runs to every task.
    """
    counts = dict(pieces.groupBy("length").count().collect())
    runs = PlacementRun(
        *np.array(best_fit_runs(counts, capacity), np.int64).reshape(-1, 4).T.copy()
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["position"].to_numpy() - 1
            run_idx = np.searchsorted(runs.rank, rank, side="right") - 1
            seq_idx, num_preceding = np.divmod(
                rank - runs.rank[run_idx], runs.per_sequence[run_idx]
            )
            offset = runs.offset[run_idx] + num_preceding * batch["length"].to_numpy()
            yield (
                batch.drop_columns("position")
                .append_column(
                    "sequence_id", pa.array(runs.sequence_id[run_idx] + seq_idx)
                )
                .append_column("offset", pa.array(offset))
            )

    ranked = add_row_numbers(
        pieces, F.desc("length"), "doc_id", "piece", "ids_crc32", "serial"
    )
    return ranked.mapInArrow(
        assign, f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    )
