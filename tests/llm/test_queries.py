"""Tests comparing the built-in corpus queries with brute-force results on sample data."""

import hashlib
import math
import struct
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import assert_rows, collect_rows
from tests.llm import (
    test_licenses,
    test_line_dedup,
    test_near_dedup,
    test_pii,
    test_quality_rules,
)
from tillhouse.llm import queries
from tillhouse.llm.chunked import get_tokenizer_path
from tillhouse.llm.license_templates import MARKER_PHRASES
from tillhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> list[tuple]:
    return sorted(
        collect_rows(read_table(spark, small_dir, "documents").select("doc_id", "text"))
    )


def select_leading_columns(df, schema: str):
    """Assert that the leading columns match the names and types in `schema`, then select them."""
    expected = [tuple(column.split()) for column in schema.split(",")]
    assert df.dtypes[: len(expected)] == expected
    return df.select(*dict(expected))


def test_packed_pieces(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_BPE_FILE))
    expected = []
    for doc_id, text in texts:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range(len(token_ids), 0, -2048)[::-1]):
            chunk = token_ids[max(end - 2048, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, piece, end - len(chunk), len(chunk), checksum))
    pieces_df = select_leading_columns(
        queries.packed_pieces(spark, small_dir),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,"
        " sequence_id bigint, offset bigint",
    )
    assert_rows(pieces_df.drop("sequence_id", "offset"), expected)
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert (
        pieces_df.select("sequence_id").distinct().count() <= 1.02 * min_sequences + 1
    )


def test_shard_manifest(spark, small_dir, texts):
    manifest_df = select_leading_columns(
        queries.shard_manifest(spark, small_dir),
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint,"
        " grown_shard int",
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    ]
    assert_rows(manifest_df.drop("shard", "slot"), expected)
    assert_rows(manifest_df.filter("slot = 0").select("shard"), zip(range(16)))


def test_near_duplicates(spark, small_dir, texts):
    doc_ids, doc_texts = zip(*texts)
    components = test_near_dedup.brute_force(doc_texts, 85)
    schema = "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    assert_rows(
        select_leading_columns(queries.near_duplicates(spark, small_dir), schema),
        [
            (doc_ids[i], n_shingles, doc_ids[root_index], is_kept)
            for i, n_shingles, root_index, is_kept in components
        ],
    )


def test_personal_data(spark, small_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = test_pii.brute_force(text)
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in test_pii.REFERENCE_RECOGNIZERS
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    pii_df = select_leading_columns(
        queries.personal_data(spark, small_dir),
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint,"
        " base_sha256 string, spans string",
    )
    assert_rows(pii_df.drop("spans"), expected)


def test_sentence_piece_ids(spark, small_dir, texts):
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.SENTENCE_PIECE_FILE)
    )
    encoded = [(doc_id, processor.encode(text)) for doc_id, text in texts]
    expected = [
        (doc_id, len(token_ids), token_ids, True) for doc_id, token_ids in encoded
    ]
    assert_rows(queries.sentence_piece_ids(spark, small_dir), expected)


def test_nearest_vectors(spark, small_dir):
    table = read_table(spark, small_dir, "embeddings").toArrow()
    vec_ids = table["vec_id"].to_pylist()
    vectors = np.floor(64 * np.array(table["embedding"].to_pylist())).astype(int)
    expected = []
    for query_id, scores in zip(vec_ids, (vectors @ vectors.T).tolist()):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in zip(vec_ids, scores)
            if vec_id != query_id
        )
        if query_id % 20 == 0:
            expected += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(ranked[:20], 1)
            ]
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    assert_rows(
        select_leading_columns(queries.nearest_vectors(spark, small_dir), schema),
        expected,
    )


def test_quality_verdicts_match_labels(spark, small_dir, texts):
    verdicts_df = select_leading_columns(
        queries.quality_verdicts(spark, small_dir),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean",
    )
    signals = [
        (doc_id, *test_quality_rules.brute_force(text)) for doc_id, text in texts
    ]
    expected = [(*row, row[1] < 50 or 2 * row[-1] > row[1]) for row in signals]
    assert_rows(verdicts_df.drop("kept"), expected)
    labelled_rows = verdicts_df.join(
        read_table(spark, small_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in labelled_rows
    )


def test_deduplicated_lines(spark, small_dir, texts):
    result_df = queries.deduplicated_lines(spark, small_dir).drop("removed")
    assert_rows(result_df, test_line_dedup.brute_force(texts))


def test_license_findings(spark, small_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = test_licenses.brute_force(text, MARKER_PHRASES)
        n_words = len(test_licenses.split_words(text))
        first_last_positions = (spans[0][0], spans[-1][0]) if spans else (None, None)
        labels = ",".join(sorted({span[3] for span in spans}))
        expected.append((doc_id, n_words, len(spans), *first_last_positions, labels))
    findings_df = select_leading_columns(
        queries.license_findings(spark, small_dir),
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
        " base_labels string, labels string, score double",
    )
    assert_rows(findings_df.drop("labels", "score"), expected)
