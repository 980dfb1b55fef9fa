"""Test license detection against a brute-force search and on notices with known edits."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tillhouse.llm.license_templates import LICENSE_NOTICES, MARKER_PHRASES
from tillhouse.llm.licenses import scan_licenses

MIT = dict(LICENSE_NOTICES)["mit"]


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text: str | None, templates) -> list[tuple]:
    words = split_words(text)
    phrases = [(label, split_words(phrase)) for label, phrase in templates]
    return [
        (start, start + len(phrase), template_id, label, 1.0)
        for start in range(len(words))
        for template_id, (label, phrase) in enumerate(phrases)
        if words[start : start + len(phrase)] == phrase
    ]


def test_short_phrases_match_brute_force(spark):
    rng = random.Random(7)
    parts = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "license",
        "All rights",
        "reserved.",
        "é",
        "\n",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc\u00a0by",
        "all rİghts reserved",
        generate_text(1, 50_000) + " cc by" * 2000,
    ]
    templates = [*MARKER_PHRASES, ("word", "é"), ("echo", "by by by by")]
    rows = [*enumerate(texts), (0, texts[0]), (0, "cc by"), (None, "cc by, cc by")]
    result = scan_licenses(
        with_clashing_columns(documents(spark, rows)), templates
    ).collect()
    expected = [
        (doc_id, len(split_words(text)), brute_force(text, templates))
        for doc_id, text in rows
    ]
    actual = [
        (doc_id, n_words, list(map(tuple, spans))) for doc_id, n_words, spans in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    words = split_words(MIT)
    edited = [*words[:20], "truly", "and", "forever", *words[20:40], *words[42:]]
    swapped = [*words[35:], *words[:35]]
    texts = [
        f"{generate_text(1, 30)} {' '.join(edited)} {generate_text(2, 30)}",
        f"{MIT} {MIT}",
    ]
    texts += [" ".join(words[:30]), " ".join(swapped), generate_text(3, 300)]
    edited_row, repeated_row, *other_rows = sorted(
        scan_licenses(documents(spark, enumerate(texts))).collect()
    )
    (span,) = edited_row.spans
    assert (span.label, span.start, span.end) == ("mit", 30, 30 + len(edited))
    assert span.similarity == pytest.approx(1 - 5 / len(words))
    assert [(span.start, span.similarity) for span in repeated_row.spans] == [
        (0, 1.0),
        (len(words), 1.0),
    ]
    assert [row.spans for row in other_rows] == [[]] * 3


def test_matches_every_notice_in_full_with_correct_label(spark):
    docs = documents(spark, enumerate(text.upper() for _, text in LICENSE_NOTICES))
    for (label, _), row in zip(LICENSE_NOTICES, sorted(scan_licenses(docs).collect())):
        assert (label, 0, row.n_words) in [
            (span.label, span.start, span.end) for span in row.spans
        ]


def test_empty_input_returns_no_rows_and_empty_template_raises(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [("blank", "...")])
