"""Detect and redact personally identifiable information (PII) in one pass, without a shuffle.

A regex finds candidate spans, a validator confirms them, and context words adjust their score.
The patterns are possessive and anchored to the start of a character run, so they match in linear
time and cannot overflow the stack on any input.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import bind, prefix_scan, text_or_empty, with_text

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.2
MIN_SCORE = 0.5

# Context words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
)

# Country codes by IBAN length, per ISO 13616.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def passes_luhn(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x
        )
        return F.size(digits).between(13, 19) & (checksum % 10 == 0)

    return bind(F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), is_valid)


def passes_mod97(value: Column) -> Column:
    """Check that the value has a valid IBAN length and ISO 7064 check digits."""

    def step(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    characters = F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0)
    return F.size(characters).between(15, 34) & (
        F.aggregate(characters, F.lit(0), step) == 1
    )


def _iban_pattern() -> str:
    """Build the IBAN regex, trying country lengths first to exclude a trailing BIC or amount."""
    country_patterns = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    ]
    generic_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return (
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join([*country_patterns, generic_pattern])})\b"
    )


def _has_ipv6_groups(value: Column) -> Column:
    """Check for eight groups, or fewer with exactly one ``::``.

    A digit is also required, since a match without one is more likely to be source code.
    """
    num_gaps, num_groups = (
        F.regexp_count(value, F.lit(pattern)) for pattern in ("::", "[^:]+")
    )
    return value.rlike("[0-9]") & (num_gaps == (num_groups < 8).cast("int"))


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_phone_length(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(9, 15)


def _is_issuable_ssn(value: Column) -> Column:
    return ~value.rlike(r"\A(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A ``fallback`` recognizer's span is dropped if a non-fallback span contains it.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    validator: Callable[[Column], Column] | None = None
    fallback: bool = False


_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
)
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_HEX = "[0-9A-Fa-f]"

# The first four base scores are high enough that negative context cannot push them below MIN_SCORE.
RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        ("ip", "host", "address"),
        _has_valid_octets,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.8, _CARD_CONTEXT_WORDS, passes_luhn),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        _has_phone_length,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        0.9,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        passes_mod97,
    ),
    Recognizer(
        "ipv6",
        rf"\b(?<!{_HEX}:)(?<!::){_HEX}{{1,4}}+(?:::?{_HEX}{{1,4}}+){{2,7}}+(?!:{{0,2}}\w)",
        0.6,
        ("ip", "ipv6", "host", "address"),
        _has_ipv6_groups,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        ("ssn", "social security", "taxpayer"),
        _is_issuable_ssn,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
    # A card number adjacent to other numbers, such as its expiry date.
    Recognizer(
        "adjoined_card",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?![0-9])",
        0.6,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
        fallback=True,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (kind, start, end, score) for each input row.

    Offsets are zero-based code point positions with an exclusive end. Spans are ordered by
    recognizer, then by start. Matches of one kind are leftmost and non-overlapping; a match that
    fails validation is dropped without retrying a shorter one. Spans of different kinds may
    overlap. Every pattern must match a digit or an ``@``, since texts with neither are skipped.

    Null or empty text has no spans, and long texts are not truncated. Rows are processed
    independently, so null ids and duplicates pass through. Other columns are ignored, and empty
    input returns an empty result.
    """
    spans = _detect_spans(text_or_empty(), recognizers, min_score)
    return docs.select("doc_id", F.explode(F.array(spans)).alias("spans"))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with ``[KIND]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _replace_spans(text, spans)).otherwise(text)

    return with_text(
        docs, bind(_detect_spans(text_or_empty(), recognizers, min_score), redact)
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    validated = F.concat(
        *(_find_validated_spans(text, recognizer) for recognizer in recognizers)
    )
    accepted = F.filter(validated, lambda span: span["score"] >= min_score)
    return F.when(
        text.rlike("[0-9@]"), _drop_contained_fallbacks(accepted, recognizers)
    ).otherwise(F.array())


def _drop_contained_fallbacks(
    spans: Column, recognizers: Sequence[Recognizer]
) -> Column:
    """Drop fallback spans that are fully contained in a non-fallback span."""
    fallback_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.fallback
    ]

    def add_sort_key(span: Column, index: Column) -> Column:
        is_fallback = span["kind"].isin(fallback_kinds).alias("yields")
        return F.struct(
            span["start"],
            is_fallback,
            F.struct(index, span.alias("span")).alias("entry"),
        )

    def nullify_contained(sorted_spans: Column) -> Column:
        ends = F.transform(
            sorted_spans, lambda s: F.when(s["yields"], 0).otherwise(s.entry.span.end)
        )
        return F.zip_with(
            sorted_spans,
            prefix_scan(ends, lambda a, b: F.greatest(a, b)),
            lambda s, max_end: F.when(
                ~s["yields"] | (s.entry.span.end > max_end), s.entry
            ),
        )

    entries = bind(F.sort_array(F.transform(spans, add_sort_key)), nullify_contained)
    return F.sort_array(F.array_compact(entries))["span"]


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a recognizer's valid spans, deriving offsets from cumulative match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, index: Column) -> Column:
            value = matches[index]
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                _score_with_context(recognizer, gaps[index], gaps[index + 1]).alias(
                    "score"
                ),
            )
            return (
                F.when(recognizer.validator(value), span)
                if recognizer.validator
                else span
            )

        lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.array_compact(
            F.transform(prefix_scan(lengths, lambda a, b: a + b), to_span)
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    window_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))

    def has_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")

    adjustment = SUPPORT * has_any(recognizer.context) - DOUBT * has_any(
        NEGATIVE_CONTEXT_WORDS
    )
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging any that overlap.

    With starts and ends sorted independently, unredacted text runs from each end to the next start.
    The text is sliced as fixed-width UTF-32, so seeking to an offset needs no scan.
    """
    sorted_starts = F.sort_array(
        F.transform(spans, lambda s: F.struct(s["start"], s["kind"]))
    )
    # The decoder strips one byte-order mark, so prepend one to preserve any in the text itself.
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)

    def rebuild(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substr(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(byte_order_mark, part), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            prev_end, start = ends[index], span["start"]
            return F.when(
                prev_end <= start, F.concat(slice_text(prev_end, start), placeholder)
            )

        redacted = F.array_join(F.transform(sorted_starts, build_segment), "")
        return F.concat(redacted, slice_text(F.element_at(ends, -1), F.length(text)))

    all_ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("bigint"))
    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: bind(all_ends, lambda e: rebuild(utf32, e)),
    )
