"""Quality filters for documents and their source hosts.

If a host serves mostly low-quality content, even its passing documents are rejected. Each host's
failure rate is first shrunk towards the corpus mean, so a small host is not rejected for one or
two bad pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    WORD_PATTERN,
    bind,
    row_key,
    text_or_empty,
    row_as_struct,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.storage import materialize

REPEAT_WINDOW = 3

# Bounds on the prior's strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A host is rejected if its smoothed pass rate is below ``min_host_pass_ratio`` times the corpus
    pass rate.
    """

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_repeated_line_percent: int = 50
    max_symbols_per_100_words: int = 10
    mean_word_length: tuple[int, int] = (2, 15)
    min_host_pass_ratio: float = 0.5

    def failures(self) -> Column:
        """Return the names of the rules that a row's quality signals fail."""
        n_words = F.col("n_words")
        n_lines = F.col("n_lines")
        n_chars = F.col("word_chars")
        n_repeated, (min_length, max_length) = (
            F.col("n_repeat_words"),
            self.mean_word_length,
        )
        conditions = {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * n_repeated
            > self.max_repeated_word_percent * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_repeated_line_percent * n_lines,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "word_length": ~n_chars.between(min_length * n_words, max_length * n_words),
        }
        return F.array_compact(
            F.array(*(F.when(cond, name) for name, cond in conditions.items()))
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, defined by its mean and its strength in documents."""

    mean: float
    strength: float

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def evaluate_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, signals, ``failed_rules``, host failure rate and ``kept`` for each row.

    ``source_col`` names a column of URLs or host names. A document is kept if it passes every rule
    and its host is not rejected. Null or empty text has no words and fails as too short. Documents
    without a host skip the host check. All rows are counted, including duplicates and rows with a
    null id. Long texts are not truncated, other columns are ignored, and empty input returns an
    empty result.
    """
    return _evaluate_quality(
        docs, F.col("doc_id"), thresholds, source_col
    ).withColumnRenamed("carried", "doc_id")


def filter_documents_by_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` keeps, with all columns unchanged."""
    join_key = F.struct(row_key().alias("document"), F.col(source_col).alias("origin"))
    rejected = _evaluate_quality(docs, join_key, thresholds, source_col).filter(
        ~F.col("kept")
    )
    keyed_docs = docs.select(
        join_key.alias("carried"), row_as_struct(docs).alias("row")
    )
    return keyed_docs.join(rejected, "carried", "left_anti").select("row.*")


def extract_host(source: Column) -> Column:
    """Return the URL's host, or else the trimmed input, lowercased and without a leading www."""
    host = F.lower(F.coalesce(F.try_parse_url(source, F.lit("HOST")), F.trim(source)))
    return F.nullif(F.regexp_replace(host, r"\Awww\.", ""), F.lit(""))


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace."""

    def get_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        all_words,
        lambda words: bind(nonblank_lines, lambda lines: get_counts(words, lines)),
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to ``host_failed`` out of ``host_documents`` by the method of moments.

    Hosts are weighted by size, following Kleinman (1973). If sampling noise explains all variation
    between hosts (no overdispersion), the prior has maximum strength.
    """
    size = F.col("host_documents").cast("double")
    failed = F.col("host_failed").cast("double")
    sums = map(F.sum, (size, failed, size * size, failed * failed / size))
    n_hosts, n_docs, n_failed, squared_sizes, squared_failures = host_stats.agg(
        F.count("*"), *sums
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, STRONGEST_PRIOR)
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    excess = squared_failures - n_docs * mean**2 - (n_hosts - 1) * variance
    max_excess = variance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    strength = (
        max_excess / excess - 1 if excess > 0 and max_excess > 0 else STRONGEST_PRIOR
    )
    return BetaPrior(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))


def evaluate_hosts(
    evaluated_docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a smoothed rate and a rejection flag."""
    host_stats = materialize(
        evaluated_docs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            F.count_if(F.size("failed_rules") > 0).alias("host_failed"),
        )
    )
    prior = fit_prior(host_stats)
    failure_rate = prior.shrink(F.col("host_failed"), F.col("host_documents"))
    is_rejected = 1 - failure_rate < thresholds.min_host_pass_ratio * (1 - prior.mean)
    return host_stats.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def _evaluate_quality(
    docs: DataFrame, key: Column, thresholds: QualityThresholds, source_col: str
) -> DataFrame:
    """Compute signals once per text and join host results back without shuffling hot keys."""
    signals = docs.select(
        key.alias("carried"),
        extract_host(F.col(source_col)).alias("host"),
        F.inline(F.array(compute_text_signals(text_or_empty()))),
    )
    evaluated = signals.withColumn("failed_rules", thresholds.failures())
    materialized = materialize(
        evaluated.withColumn("serial", F.monotonically_increasing_id())
    )
    hosts = evaluate_hosts(materialized, thresholds)
    joined = lookup_join(
        materialized, hosts, "host", base=materialized.select("host", "serial")
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return joined.select(
        *evaluated.columns,
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        ((F.size("failed_rules") == 0) & ~host_rejected).alias("kept"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting makes the duplicates adjacent."""
    ngram_count = F.size(words) - REPEAT_WINDOW + 1
    field_names = [f"word{n}" for n in range(REPEAT_WINDOW)]
    shifted = [
        F.slice(words, n + 1, ngram_count).alias(name)
        for n, name in enumerate(field_names)
    ]
    ngrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), ngram_count).alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_at(ngram: Column, index: Column) -> Column:
            other = F.get(sorted_ngrams, index)
            first, second, third = (ngram[name] == other[name] for name in field_names)
            return third & second & first

        duplicates = F.filter(
            sorted_ngrams, lambda x, i: equals_at(x, i - 1) | equals_at(x, i + 1)
        )
        positions = F.transform(
            duplicates["start"], lambda n: F.sequence(n, n + REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return F.when(
        ngram_count > 1, bind(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)
