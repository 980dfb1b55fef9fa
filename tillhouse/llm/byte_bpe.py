"""Encode text to token ids with a ``tokenizers`` file, tokenizing each distinct word only once."""

import json
from array import array

import numpy as np
from tokenizers import Tokenizer

from tillhouse.llm.chunked import ChunkedEncoder

CHUNKS_PER_CALL = 4096


def load_encoder(file: bytes) -> ChunkedEncoder:
    """Load an encoder equivalent to ``encode(text, add_special_tokens=False)`` without truncation.

    Plain byte-level tokenizers run on individual words; all others run on whole texts.
    """
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        return [
            array("i", encoding.ids).tobytes()
            for start in range(0, len(chunks), CHUNKS_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(
                chunks[start : start + CHUNKS_PER_CALL], add_special_tokens=False
            )
        ]

    find_boundaries = (
        _find_word_boundaries
        if _is_plain_byte_level(json.loads(file))
        else _no_boundaries
    )
    return ChunkedEncoder(find_boundaries, encode_chunks)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether only the standard ByteLevel regex applies and chunking keeps added tokens whole."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or _find_word_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in config.get("added_tokens", ())
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the ByteLevel regex splits regardless of context.

    These are before a space or line feed that follows a visible character, and before a comma or
    period that follows an ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = prev_bytes > 0x20
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    is_visible[1:] &= prev_bytes[:-1] != 0xC2
    is_visible[2:] &= (prev_bytes[:-2] < 0xE1) | (prev_bytes[:-2] > 0xE3)
    lowercased = prev_bytes | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_space = (next_bytes == 0x20) | (next_bytes == 0x0A)
    is_punct = (next_bytes == ord(",")) | (next_bytes == ord("."))
    return (is_visible & is_space) | (is_letter & is_punct)


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.zeros_like(data[1:], bool)
