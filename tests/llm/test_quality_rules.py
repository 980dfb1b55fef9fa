"""Tests for document quality signals and host filtering by smoothed failure rate."""

import random
import re
from collections import Counter

import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tillhouse.llm.quality_rules import (
    STRONGEST_PRIOR,
    fit_prior,
    evaluate_documents,
    filter_documents_by_quality,
)
from tillhouse.session import create_local_df

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#é \n\t", k=rng.randint(0, 200))) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a",
        "a b c a b c",
        generate_text(1, 60_000) + " " + generate_text(1, 40),
    ]
    rows = [*enumerate(texts), (None, "a b a b a"), (7, texts[7])]
    evaluated_df = evaluate_documents(with_clashing_columns(documents(spark, rows)))
    assert_rows(
        evaluated_df.select("doc_id", *SIGNALS),
        [(doc_id, *brute_force(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_independently(spark):
    cases = {
        "": generate_text(1, 50),
        "too_short": generate_text(2, 49),
        "repeated_words": generate_text(3, 30, 99) + " " + generate_text(3, 30, 99),
        "repeated_lines": "\nmenu\n".join(generate_text(4, 96).split("\n"))
        + "\nmenu" * 5,
        "symbols": generate_text(5, 60).replace(" ", "# "),
        "word_length": " ".join(word * 5 for word in generate_text(6, 60).split()),
    }
    docs_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(cases.values())]
    )
    rows = sorted(evaluate_documents(docs_df).collect())
    assert [",".join(row.failed_rules) for row in rows] == list(cases)
    assert [row.kept for row in rows] == [True] + [False] * 5


def test_rejects_entire_low_quality_host_unless_sample_is_small(spark):
    counts_by_host = {f"good{i}.example": (38, 2) for i in range(12)}
    counts_by_host |= {
        "https://WWW.Spam.example/page?x=1": (12, 28),
        "small.example": (1, 2),
        None: (1, 9),
    }
    rows = [
        (generate_text(i, 60) if i < n_passing else "short", host)
        for host, (n_passing, n_failing) in counts_by_host.items()
        for i in range(n_passing + n_failing)
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    rejected_hosts_df = (
        evaluate_documents(docs_df).filter("host_rejected").select("host").distinct()
    )
    assert_rows(rejected_hosts_df, [("spam.example",)])
    accepted_rows = filter_documents_by_quality(docs_df).collect()
    assert_extra_columns_preserved(accepted_rows, docs_df)
    expected = {
        host: n_passing
        for host, (n_passing, _) in counts_by_host.items()
        if "Spam" not in (host or "")
    }
    assert Counter(row.source for row in accepted_rows) == expected


def test_filters_skewed_host_without_broadcast_joins(spark, no_broadcast):
    rows = [
        (doc_id, generate_text(doc_id, 60) if doc_id % 4 == 0 else "", "hot")
        for doc_id in range(600)
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "map('cannot', 'be hashed') AS headers"
    )
    assert filter_documents_by_quality(docs_df).count() == 150


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(2)
    doc_counts = [rng.randint(1, 80) for _ in range(4000)]
    schema = "host_documents bigint, host_failed bigint"
    failure_rates = [rng.betavariate(2, 8) for _ in doc_counts]
    host_stats = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in zip(doc_counts, failure_rates)
    ]
    prior = fit_prior(create_local_df(spark, host_stats, schema))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)
    assert (
        fit_prior(create_local_df(spark, [(50, 10)] * 9, schema)).strength
        == STRONGEST_PRIOR
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_documents_by_quality(documents(spark, [])).collect() == []
