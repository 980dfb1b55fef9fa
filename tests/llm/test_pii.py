"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    with_clashing_columns,
)
from tillhouse.llm.pii import detect_pii, redact_pii


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (n % 2 + 1), 10))
        for n, d in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts: list) -> list[list]:
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    return [row.spans for row in sorted(detect_pii(docs).collect())]


def test_base_pii_types_match_brute_force(spark):
    rng = random.Random(4)
    parts = [
        *(
            "a@b.c",
            "_d@e.fg",
            "@",
            ".",
            "-",
            " ",
            "+",
            "😀",
            "é",
            "\n",
            "1",
            "256",
            "0001",
            "(",
        ),
        *(
            "10.0.0.1",
            "4111 1111 1111 1111",
            "4111111111111112",
            "+1 (555) 010-0199",
            " order ",
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)),
    ]
    texts.append("é x@y.example " * 700)
    for text, spans in zip(texts, collect_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RECOGNIZERS
        ] == brute_force(text), text


def test_long_runs_avoid_quadratic_time_and_stack_overflow(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 100_000, "+1" + " " * 300_000]
    spans_per_doc = collect_spans(spark, [f"{run}, me@mail.example" for run in runs])
    assert [[span.kind for span in spans] for spans in spans_per_doc] == [["email"]] * 4


def test_detects_many_card_numbers_in_linear_time(spark):
    (spans,) = collect_spans(spark, ["4111111111111111, " * 30_000])
    assert [span[:2] for span in spans] == [("card", 18 * n) for n in range(30_000)]


def test_detects_additional_pii_types_using_checksums_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.9)],
        "IBAN: GB83WEST12345698765432": [],
        "my SSN is 123-45-6789": [("ssn", 0.6)],
        "part 123-45-6789": [],
        "ssn 666-45-6789": [],
        "call (555) 010-0199": [("local_phone", 0.6)],
        "call about order 555-010-0199": [],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.55)],
        "4111 1111 1111 1111 12 29": [("adjoined_card", 0.6)],
        "visa 4111111111111111": [("card", 1.0)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


def find_matches_by_text(spark, texts: list, kind: str) -> dict[str, list[str]]:
    return {
        text: [text[span.start : span.end] for span in spans if span.kind == kind]
        for text, spans in zip(texts, collect_spans(spark, texts))
    }


def test_iban_match_excludes_trailing_uppercase_words_and_numbers(spark):
    ibans = ["BE68 5390 0754 7034", "DE89370400440532013000", "NO93 8601 1117 947"]
    cases = {
        f"{iban}{suffix}": [iban]
        for iban in ibans
        for suffix in ("", ".", " BIC ABCDBEBB", " 250 EUR", " 2026")
    }
    cases |= {
        " ".join(ibans): ibans,
        "BE68 5390 0754 7035 EUR": [],
        "BE68539007547034X": [],
    }
    assert find_matches_by_text(spark, list(cases), "iban") == cases


def test_distinguishes_ipv6_addresses_from_times_code_and_fingerprints(spark):
    full = "2001:0DB8:0:0:8:800:200c:417a"
    compressed = "2001:db8::8a2e:7334"
    non_matches = [
        "12:30:45",
        "x[1::2]",
        "1 face::add:bad",
        "00:1a:2b:3c:4d:5e",
        "1::2::3",
    ]
    cases = {
        f"from {full}.": [full],
        f"[{compressed}]:443, ip:{compressed}": [compressed, compressed],
    }
    cases |= dict.fromkeys([*non_matches, "1f:" * 100_000], [])
    assert find_matches_by_text(spark, list(cases), "ipv6") == cases


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "😀 a@b.example\ufeff or 10.0.0.1": "😀 [EMAIL]\ufeff or [IP]",
        "root@10.0.0.1.example!": "[EMAIL]!",
        "é a@b.c " * 3000: "é [EMAIL] " * 3000,
        "no card: 4111111111111112": "no card: 4111111111111112",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = [*enumerate(cases), (None, "a@b.c"), (None, "a@b.c")]
    docs = with_clashing_columns(documents(spark, rows))
    redacted = redact_pii(docs).collect()
    assert_extra_columns_preserved(redacted, docs)
    assert [row.text for row in redacted] == [*cases.values(), "[EMAIL]", "[EMAIL]"]
    assert all(row.n_chars == len(row.text) for row in redacted if row.text is not None)


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(documents(spark, [])).collect() == []
