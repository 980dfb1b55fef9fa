"""Detect license text in documents using n-gram matching and diagonal voting.

Each word n-gram in a document is joined to its positions in the templates. Every match votes for a
diagonal (document position minus template position), so a copied template accumulates votes on one
diagonal. An inserted or deleted word shifts later matches to a nearby diagonal, so nearby diagonals
are merged before the span is verified. Only the votes are shuffled, never the document text.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import bind, row_key, drop_first, text_or_empty
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.session import create_local_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MIN_SIMILARITY = 0.8

# Templates with fewer words require an exact match.
MIN_FUZZY_WORDS = 12

# Maximum gap between diagonals that are merged into one run.
MAX_DRIFT = 8

# Template n-grams are broadcast, so the total template size is capped.
MAX_TEMPLATE_WORDS = 500_000

# Spark's Levenshtein distance compares characters, so each template word is encoded as one.
_FIRST_SYMBOL_CODE_POINT = 0x10000
_UNKNOWN_WORD_SYMBOL = "?"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` matching a template for each input row.

    ``templates`` are ``(label, text)`` pairs. Words are runs of ASCII letters, digits and non-ASCII
    characters; only A-Z are lowercased. Each span has ``start`` and ``end`` (zero-based word
    offsets, end exclusive), its ``template`` index, its ``label`` and a ``similarity``: one minus
    the word-level edit distance per template word. A word outside every matched n-gram counts as
    an edit. Spans are sorted by start, and all templates matching a position are reported.

    Null or empty text has no words and no spans, and long texts are never truncated. Rows with null
    or duplicate ids each get the result for their own text. Other columns are ignored, and empty
    input returns an empty result.
    """
    tokenized_templates = [
        (label, re.findall(WORD_PATTERN, text.translate(_ASCII_LOWER)))
        for label, text in templates
    ]
    lengths = [len(words) for _, words in tokenized_templates]
    if not all(lengths) or not 0 < sum(lengths) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"each template needs a word, and all at most {MAX_TEMPLATE_WORDS}"
        )
    spark, text = docs.sparkSession, text_or_empty()
    ngram_sizes = sorted({min(NGRAM_SIZE, length) for length in lengths})

    matches_df = _build_document_ngrams(docs, ngram_sizes).join(
        F.broadcast(_build_template_ngrams(spark, tokenized_templates)), "hash"
    )
    candidates_df = _merge_diagonals(_find_candidate_diagonals(matches_df)).join(
        F.broadcast(_encode_templates(spark, tokenized_templates)), "template"
    )
    verified_df = _verify_candidates(candidates_df).filter(
        F.col("similarity") >= min_similarity
    )
    span = F.struct("start", "end", "template", "label", "similarity")
    spans_df = verified_df.groupBy("document").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )

    n_words = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")
    word_counts_df = docs.select(row_key().alias("document"), n_words.alias("n_words"))
    return word_counts_df.join(spans_df, "document", "left").select(
        "document.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _build_document_ngrams(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return an n-gram hash for each word position and size, with the words starting there."""
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    field_names = [f"word{n}" for n in range(max(ngram_sizes))]
    tokenized_df = docs.select(
        row_key().alias("document"),
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    word_windows = F.arrays_zip(
        *(
            drop_first(F.col("words"), n).alias(name)
            for n, name in enumerate(field_names)
        )
    )
    words = [F.col("ahead")[name] for name in field_names]
    hashes = F.array(*(F.xxhash64(F.lit(size), *words[:size]) for size in ngram_sizes))
    positions_df = tokenized_df.select(
        "document", F.posexplode(word_windows).alias("place", "ahead")
    )
    ngrams_df = positions_df.withColumn("hash", F.explode(hashes))
    return ngrams_df.select("document", "place", "hash", F.array(*words).alias("ahead"))


def _encode_words(words: Sequence[str]) -> str:
    symbols = {
        word: chr(_FIRST_SYMBOL_CODE_POINT + n)
        for n, word in enumerate(dict.fromkeys(words))
    }
    return "".join(symbols[word] for word in words)


def _encode_templates(
    spark: SparkSession, templates: Sequence[tuple[str, list[str]]]
) -> DataFrame:
    rows = [
        (template_id, label, _encode_words(words))
        for template_id, (label, words) in enumerate(templates)
    ]
    return create_local_df(spark, rows, "template int, label string, spelling string")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[tuple[str, list[str]]]
) -> DataFrame:
    rows = []
    for template_id, (_, words) in enumerate(templates):
        size, encoded = min(NGRAM_SIZE, len(words)), _encode_words(words)
        rows += [
            (
                template_id,
                len(words),
                pos,
                words[pos : pos + size],
                encoded[pos : pos + size],
            )
            for pos in range(len(words) - size + 1)
        ]
    schema = "template int, length int, template_place int, gram array<string>, symbols string"
    return create_local_df(spark, rows, schema).withColumn(
        "hash", F.xxhash64(F.size("gram"), "gram")
    )


def _find_candidate_diagonals(matches_df: DataFrame) -> DataFrame:
    """Return diagonals with enough votes: all n-grams of a short template, or two of a long one.

    A diagonal has at most one vote per template word.
    """
    size = F.size("gram")
    is_fuzzy = F.col("length") >= MIN_FUZZY_WORDS
    return (
        matches_df.filter(F.slice("ahead", 1, size) == F.col("gram"))
        .groupBy(
            "document",
            "template",
            (F.col("place") - F.col("template_place")).alias("diagonal"),
            F.when(is_fuzzy, MAX_DRIFT).otherwise(0).alias("drift"),
            F.when(is_fuzzy, 2).otherwise(F.col("length") - size + 1).alias("quorum"),
        )
        .agg(F.collect_set(F.struct("place", "symbols")).alias("votes"))
        .filter(F.size("votes") >= F.col("quorum"))
    )


def _merge_diagonals(diagonals_df: DataFrame) -> DataFrame:
    """Merge each run of nearby diagonals into one row, with votes sorted by document position."""
    window_spec = Window.partitionBy("document", "template").orderBy("diagonal")
    is_new_run = F.col("diagonal") - F.lag("diagonal").over(window_spec) > F.col(
        "drift"
    )
    return (
        diagonals_df.repartition("document")
        .withColumn("run", F.count_if(is_new_run).over(window_spec))
        .groupBy("document", "template", "run")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Rebuild each encoded span from its votes and score it by edit distance to the template."""
    votes = F.col("votes")

    def encode_segment(vote: Column, index: Column) -> Column:
        width = F.get(votes, index + 1)["place"] - vote["place"]
        return F.rpad(
            vote["symbols"],
            F.coalesce(width, F.length(vote["symbols"])),
            _UNKNOWN_WORD_SYMBOL,
        )

    def score_span(encoded_span: Column) -> Column:
        start = votes[0]["place"].cast("bigint")
        length = F.length("spelling")
        similarity = (length - F.levenshtein(encoded_span, F.col("spelling"))) / length
        end = start + F.length(encoded_span)
        return F.struct(
            start.alias("start"), end.alias("end"), similarity.alias("similarity")
        )

    scored_span = bind(F.array_join(F.transform(votes, encode_segment), ""), score_span)
    return candidates_df.select(
        "document", "template", "label", F.inline(F.array(scored_span))
    )
