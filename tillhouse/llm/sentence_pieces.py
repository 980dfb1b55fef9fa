"""Encode documents to SentencePiece ids and decode them back to text, without a shuffle.

The ``sentencepiece`` library loads the model and normalizes text, and :mod:`tillhouse.llm.viterbi`
handles segmentation. The ids match the library's for BPE and unigram models, except for models
with user-defined symbols, which are treated as normal pieces here.
"""

from array import array
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm import chunked
from tillhouse.llm.expressions import row_as_struct
from tillhouse.llm.viterbi import StreamingViterbi, merge_transition, unigram_transition

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the model file's protobuf schema.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2
_TRANSITIONS = {_UNIGRAM: unigram_transition, _BPE: merge_transition}


def encode(
    docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Tokenize ``text_col`` into ``ids_col`` and drop the original text.

    Out-of-vocabulary characters fall back to UTF-8 bytes, or to one unknown id if the model has no
    byte pieces. Null text returns null, empty text returns no ids, and long texts are not
    truncated. Rows are processed independently, so duplicates pass through and empty input returns
    an empty result. Other columns are preserved, but an existing ``ids_col`` is overwritten.
    """
    encoder = chunked.broadcast_tokenizer(docs.sparkSession, model_path, PieceEncoder)
    return _apply_converters(
        docs, F.col(text_col), {ids_col: ("array<int>", encoder)}, dropped=text_col
    )


def decode(
    df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` and add the result as ``text_col``.

    The result is the normalized text, with U+2581 as a space. Control ids are skipped; null or
    unknown ids and invalid UTF-8 decode to U+FFFD. Other edge cases match :func:`encode`.
    """
    decoder = chunked.broadcast_tokenizer(df.sparkSession, model_path, PieceDecoder)
    return _apply_converters(
        df,
        F.col(ids_col).cast("array<int>"),
        {text_col: ("string", decoder)},
        dropped=text_col,
    )


def round_trip(
    docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    spark = docs.sparkSession
    steps = {
        ids_col: (
            "array<int>",
            chunked.broadcast_tokenizer(spark, model_path, PieceEncoder),
        ),
        text_col: (
            "string",
            chunked.broadcast_tokenizer(spark, model_path, PieceDecoder),
        ),
    }
    return _apply_converters(docs, F.col(text_col), steps, dropped=text_col)


class PieceEncoder:
    """Encodes an Arrow array of strings into an array of token id lists."""

    def __init__(self, model: bytes):
        self._library = sp = SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        normal_ids = [
            n for n in range(len(sp)) if not any(check(n) for check in special_checks)
        ]
        self._ids = {sp.id_to_piece(n): array("i", [n]).tobytes() for n in normal_ids}
        scores = {sp.id_to_piece(n): sp.get_score(n) for n in normal_ids}
        if (model_type := _parse_model_type(model)) not in _TRANSITIONS:
            raise ValueError("only unigram and BPE models are supported")
        self._viterbi = StreamingViterbi(scores, _TRANSITIONS[model_type](scores))

        # Splitting between two characters is safe if no piece contains the byte pair at their
        # boundary, since all Viterbi paths converge there.
        self._separates = np.ones((256, 256), bool)
        self._separates[:, 0x80:0xC0] = False
        for pair in {pair for piece in scores for pair in pairwise(piece.encode())}:
            self._separates[pair] = False
        self._chunked = chunked.ChunkedEncoder(self._may_cut, self._encode_chunks)

    def __call__(self, texts: pa.Array) -> pa.Array:
        raw = texts.fill_null("").cast(pa.binary()).to_pylist()
        normalized = [
            self._library.normalize(text.decode(errors="replace")) for text in raw
        ]
        ids, offsets = self._chunked.encode(pa.array(normalized, pa.string()))
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._separates.ravel().take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        lookup_id = self._ids.get
        segment = self._viterbi.segment
        return [
            b"".join(
                [lookup_id(piece) or self._fallback(piece) for piece in segment(chunk)]
            )
            for chunk in chunks
        ]

    def _fallback(self, character: str) -> bytes:
        ids = [
            self._library.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()
        ]
        return array("i", ids if self._library.is_byte(ids[0]) else ids[:1]).tobytes()


class PieceDecoder:
    """Decodes an Arrow array of token id lists into an array of strings."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        replacement = "\N{REPLACEMENT CHARACTER}".encode()

        def decode_token(token_id: int) -> bytes:
            piece = sp.id_to_piece(token_id)
            if sp.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            if sp.is_unknown(token_id):
                return replacement
            return (
                b""
                if sp.is_control(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )

        self._surfaces = pa.array([*map(decode_token, range(len(sp))), replacement])
        self._added_prefix = " " if sp.normalize("a").startswith(SPACE_MARKER) else ""

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_idx = len(self._surfaces) - 1
        surfaces = self._surfaces.take(np.minimum(ids.view(np.uint32), unknown_idx))
        data, offsets = chunked.bytes_and_offsets(surfaces)
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        joined = chunked.to_binary_array(
            data, offsets[np.concatenate([[0], ends])]
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self._added_prefix)
            for text in joined
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def _apply_converters(
    df: DataFrame,
    value: Column,
    steps: Mapping[str, tuple[str, Callable]],
    dropped: str,
) -> DataFrame:
    """Apply a chain of converters to ``value``, adding one output column per step.

    ``steps`` maps each column name to its data type and converter. Each converter receives the
    previous step's output. The remaining columns are passed through in a single struct.
    """
    converters = [converter for _, converter in steps.values()]
    result_cols = [f"result{i}" for i in range(len(steps))]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked.slice_batches(batches, "value"):
            values = [batch["value"]]
            for converter in converters:
                values.append(converter()(values[-1]))
            yield pa.record_batch([batch["row"], *values[1:]], ["row", *result_cols])

    packed = df.select(
        row_as_struct(df.drop(dropped, *steps)).alias("row"), value.alias("value")
    )
    typed_nulls = (F.lit(None).cast(data_type) for data_type, _ in steps.values())
    schema = packed.select("row", *typed_nulls).toDF("row", *result_cols).schema
    converted = packed.mapInArrow(convert, schema)
    return converted.select(
        "row.*", *(F.col(old).alias(new) for old, new in zip(result_cols, steps))
    )


def _parse_model_type(model: bytes) -> int:
    """Parse the model type from the protobuf, since the library does not expose it."""
    trainer_spec = b"".join(
        value for field, value in _iter_protobuf_fields(model) if field == _TRAINER_SPEC
    )
    return dict(_iter_protobuf_fields(trainer_spec)).get(_MODEL_TYPE, _UNIGRAM)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        offset += 1
        byte = message[offset - 1]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
