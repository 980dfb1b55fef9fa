"""Test sequence packing against the reference tokenizer and naive best-fit decreasing."""

import json
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tillhouse.llm import chunked
from tillhouse.llm.byte_bpe import load_encoder
from tillhouse.llm.packing import assemble_sequences, best_fit_runs, pack_documents
from tillhouse.llm.queries import BYTE_BPE_FILE

TOKENIZER_PATH = chunked.get_tokenizer_path(BYTE_BPE_FILE)


def naive_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by naive best-fit decreasing."""
    sequence_sizes = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in sequence_sizes if size + length <= capacity]:
            sequence_sizes[sequence_sizes.index(max(candidates))] += length
        else:
            sequence_sizes.append(length)
    return sorted(sequence_sizes)


@settings(deadline=None, max_examples=300, database=None)
@given(st.data(), st.integers(1, 40))
def test_runs_match_naive_best_fit(data, capacity):
    lengths = sorted(
        data.draw(st.lists(st.integers(1, capacity), max_size=80)), reverse=True
    )
    runs = best_fit_runs(Counter(lengths), capacity)
    sequence_sizes = Counter()
    for rank, length in enumerate(lengths):
        run = max(run for run in runs if run.rank <= rank)
        sequence_index, slot = divmod(rank - run.rank, run.per_sequence)
        assert (
            sequence_sizes[run.sequence_id + sequence_index]
            == run.offset + slot * length
        )
        sequence_sizes[run.sequence_id + sequence_index] += length
    assert sorted(sequence_sizes.values()) == naive_best_fit(lengths, capacity)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(8)
    counts = {length: rng.randint(1, 10**9) for length in range(1, 2049)}
    assert len(best_fit_runs(counts, 2048)) < 20 * 2048


@pytest.mark.parametrize("prefix_space", [False, True])
def test_chunked_encoding_matches_reference_tokenizer(monkeypatch, prefix_space):
    monkeypatch.setattr(chunked, "MAX_CACHED_CHUNKS", 500)
    config = json.loads(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = prefix_space
    config_bytes = json.dumps(config).encode()
    encoder = load_encoder(config_bytes)
    tokenizer = Tokenizer.from_buffer(config_bytes)
    rng = random.Random(9)
    parts = [
        *"ab.,' \n\t\r1é漢😀\u00a0\u2003\u3000\u0085\x1c",
        "'s",
        "  ",
        "<|endoftext|>",
        "...",
    ]
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(parts, k=30)) for _ in range(500)),
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        for text, start, end in zip(texts, offsets, offsets[1:]):
            expected = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[start:end].tolist() == expected, repr(text)


def test_sequences_contain_every_token_once_and_match_naive_best_fit(spark):
    capacity = 64
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    boundary_cases = [" a" * n for n in (62, 63, 64, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        *(generate_text(n, n % 37) for n in range(200)),
        generate_text(1, 20_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (30, texts[30])]
    pieces_df = pack_documents(
        with_clashing_columns(documents(spark, rows)), TOKENIZER_PATH, capacity
    )
    sequences = {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(pieces_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            expected[doc_id, piece, start, tuple(ids[start:end])] += 1
    pieces = pieces_df.collect()
    assert (
        Counter((p.doc_id, p.piece, p.start, tuple(p.ids)) for p in pieces) == expected
    )
    for piece in pieces:
        assert (
            sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
            == piece.ids
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece.ids)
        )
    assert sorted(map(len, sequences.values())) == naive_best_fit(
        [p.length for p in pieces], capacity
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, []), TOKENIZER_PATH, with_ids=False).collect()
        == []
    )
