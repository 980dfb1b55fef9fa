"""Test deduplication of three-line windows against a brute-force reference."""

import random

from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    with_clashing_columns,
)
from tillhouse.llm.line_dedup import dedup_lines, remove_repeated_lines


def brute_force(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        nonblank_indices = [
            n for n, line in enumerate(lines) if line.strip(" \t\x0b\x0c\r")
        ]
        removed_indices = set()
        for window in zip(nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]):
            content = tuple(lines[n] for n in window)
            if content in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        remaining = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results.append(
            (doc_id, None if text is None else remaining, len(removed_indices))
        )
    return results


def test_matches_brute_force_with_skewed_windows(spark, no_broadcast):
    rng = random.Random(3)
    lines = ["a", "b", "c", "d ", "d", "é", "", " ", "A"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(200)]
    skewed_texts = [f"x\ny\nz\nown {n}" for n in range(400)]
    long_text = "\n".join(f"line {n % 9000}" for n in range(20_000))
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts, *skewed_texts, long_text]))
    result = dedup_lines(documents(spark, rows[::-1]))
    assert_rows(result.select("doc_id", "text", "n_removed_lines"), brute_force(rows))


def test_merges_overlapping_windows_and_keeps_shorter_repeats(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\na\nb\n\nc\nd\nmid\nb\nc\nd"),
        (3, "a\nb\nother"),
    ]
    _, second, third = sorted(dedup_lines(documents(spark, rows)).collect())
    assert (second.text, second.removed) == ("new\nmid", [(1, 6), (7, 10)])
    assert (third.text, third.removed) == ("a\nb\nother", [])


def test_drops_emptied_documents_and_keeps_edge_case_rows(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc\n"),
        (2, "a\nb\nc\nown"),
        (3, None),
        (4, ""),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (5, "x\ny\nz"), (5, "x\ny\nz")])
    )
    result = remove_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert_extra_columns_preserved(result.collect(), docs)
    assert_rows(
        result.select("doc_id", "text", "n_chars"),
        [(None, "a\nb\nc", 5), (2, "own", 3), (3, None, None), (4, "", 0)]
        + [(5, "x\ny\nz", 5)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
