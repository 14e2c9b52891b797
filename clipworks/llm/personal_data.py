"""Detect and mask personally identifiable information (PII) using only built-in Spark functions, with no shuffle.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm
them, and context words raise or lower their scores. The patterns are possessive and anchored at the
start of a run, so matching takes linear time and cannot overflow the stack on long runs of digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipworks.llm.expressions import let, prefix_scan

# For each PII kind, the (positive, negative) context words that raise or lower a nearby span's score.
CONTEXT_PATTERNS = {
    "email": ("e-?mail|contact|write|reach", "example|placeholder"),
    "ip": ("ip|address|host|server|client", "version|release|section"),
    "card": (
        "card|credit|debit|visa|mastercard|amex",
        "order|invoice|tracking|serial|isbn",
    ),
    "phone": (
        "phone|telephone|tel|call|mobile|fax",
        "order|invoice|tracking|serial|isbn",
    ),
    "iban": ("iban|bank|account|transfer", "example|placeholder"),
    "ssn": ("ssn|social security|taxpayer", "order|invoice|tracking|serial|isbn"),
}
PII_KINDS = tuple(CONTEXT_PATTERNS)
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3
# Countries whose IBANs end with a full four-character group, keyed by IBAN length.
IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string, score: double, base: boolean>>"
_PAGE_CHARACTERS = 1024


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    ) & passes_luhn(_extract_digits(value))


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one PII kind. By default, valid spans from a ``base`` recognizer bypass the score threshold."""

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    base: bool = False
    needs_digit: bool = True


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![A-Za-z0-9]){pattern}(?![A-Za-z0-9])"


def _iban_pattern() -> str:
    """Build the IBAN regex.

    Most IBANs end with a short group. The rest are matched by country-specific length, because a
    trailing ``BIC`` would otherwise be included in the match and fail the checksum.
    """
    group = "(?: ?[A-Z0-9]{4})"
    fixed_length = (
        f"(?:{countries})[0-9]{{2}}{group}{{{n // 4 - 1}}}"
        for n, countries in IBAN_COUNTRIES.items()
    )
    generic = f"[A-Z]{{2}}[0-9]{{2}}{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return _with_word_boundaries(
        f"(?=[A-Z]{{2}}[0-9])(?:{'|'.join(fixed_length)}|{generic})"
    )


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
RECOGNIZERS = (
    Recognizer("email", _EMAIL_PATTERN, 0.9, base=True, needs_digit=False),
    Recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, _is_valid_ipv4, base=True
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        0.7,
        _make_card_validator(16, 19),
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        lambda x: F.length(_extract_digits(x)).between(8, 15),
        base=True,
    ),
    # The patterns above greedily consume trailing digits. The next two also match a number adjacent to another.
    Recognizer(
        "card",
        _with_word_boundaries(r"[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
        0.6,
        _make_card_validator(16, 16),
    ),
    Recognizer(
        "phone",
        _with_word_boundaries(r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}"),
        0.6,
    ),
    Recognizer("iban", _iban_pattern(), 0.8, passes_mod_97),
    # These formats are prone to false positives, so they need a context word to reach the default threshold.
    Recognizer(
        "card",
        _with_word_boundaries(r"[3-6](?:[ -]?[0-9]){12,14}+"),
        0.3,
        _make_card_validator(13, 15),
    ),
    Recognizer(
        "phone", _with_word_boundaries(r"[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"), 0.3
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.3,
        lambda x: ~x.rlike("^(000|666|9)|-00-|-0000"),
    ),
)


def _split_into_pages(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}+"), 0)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    # Seeking to a character is linear in its offset, so only scan the pages that cover the range.
    first_page, last_page = (
        F.floor(position / _PAGE_CHARACTERS).cast("int") for position in (start, end)
    )
    page_text = F.array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return F.substring(
        page_text, (start % _PAGE_CHARACTERS + 1).cast("int"), (end - start).cast("int")
    )


def _extract_context(pages: Column, start: Column, end: Column) -> Column:
    """Return the text on both sides of a span, including any other spans it contains."""
    left_context = _paged_substring(
        pages, F.greatest(start - CONTEXT_CHARACTERS, F.lit(0)), start
    )
    return F.concat_ws(
        " ", left_context, _paged_substring(pages, end, end + CONTEXT_CHARACTERS)
    )


def _score_span(recognizer: Recognizer, context: Column) -> Column:
    has_positive, has_negative = (
        context.rlike(rf"(?i)\b({words})\b").cast("int")
        for words in CONTEXT_PATTERNS[recognizer.kind]
    )
    return F.round(
        F.least(
            recognizer.score + CONTEXT_WEIGHT * (has_positive - has_negative),
            F.lit(1.0),
        ),
        2,
    )


def _recognize(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's valid spans, or null if its pattern has no matches.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column, pages: Column) -> Column:
        def build_scored_span(start: Column, end: Column) -> Column:
            score = let(
                _extract_context(pages, start, end),
                lambda context: _score_span(recognizer, context),
            )
            return F.struct(
                start, end, F.lit(recognizer.kind), score, F.lit(recognizer.base)
            )

        def build_span_if_valid(offset: Column, i: Column) -> Column:
            match = F.get(matches, i)
            span = let(
                offset + F.length(F.get(gaps, i)),
                lambda start: build_scored_span(start, start + F.length(match)),
            )
            return F.when(match.isNotNull() & recognizer.is_valid(match), span)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        return F.filter(
            F.transform(prefix_scan(segment_lengths, add), build_span_if_valid),
            lambda span: span.isNotNull(),
        ).cast(_SPANS_SCHEMA)

    def build_spans_if_matched(matches: Column) -> Column:
        split_text = F.split(text, recognizer.pattern)
        spans = let(
            split_text,
            lambda gaps: let(
                _split_into_pages(text), lambda pages: build_spans(matches, gaps, pages)
            ),
        )
        return F.when(F.size(matches) > 0, spans)

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _drop_contained_spans(spans: Column) -> Column:
    """Drop spans fully contained in an earlier span, except those from a base recognizer."""
    running_max_end = prefix_scan(spans.end, F.greatest)
    return let(
        running_max_end,
        lambda max_ends: F.filter(
            spans, lambda span, i: span.base | (span.end > F.get(max_ends, i))
        ),
    )


def detect_pii_spans(
    text: Column, min_score: float = 0.5, trust_base: bool = True
) -> Column:
    """Return an array of ``start, end, kind, score, base`` structs, sorted by ``start``.

    Offsets are in code points and ``end`` is exclusive. With ``trust_base``, spans from base recognizers
    bypass ``min_score``. Spans of different kinds may overlap. A null or empty text has no spans.
    """

    def run_recognizers(has_digit: Column) -> Column:
        spans_per_recognizer = (
            F.when(
                has_digit if recognizer.needs_digit else text.contains("@"),
                _recognize(text, recognizer),
            )
            for recognizer in RECOGNIZERS
        )
        return F.flatten(
            F.filter(F.array(*spans_per_recognizer), lambda spans: spans.isNotNull())
        )

    candidates = let(text.rlike("[0-9]"), run_recognizers)
    accepted = F.filter(
        candidates, lambda span: (span.base & trust_base) | (span.score >= min_score)
    )
    with_sort_keys = F.transform(
        accepted,
        lambda span: F.struct(span.start, -span.end, ~span.base, span.alias("span")),
    )
    return let(F.sort_array(with_sort_keys).span, _drop_contained_spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a ``<KIND>`` placeholder. Overlapping spans share the first one's placeholder."""

    def build_masked_text(pages: Column, max_ends: Column) -> Column:
        def build_segment(prev_end: Column, i: Column) -> Column:
            span = F.get(spans, i)
            segment = F.concat(
                _paged_substring(pages, prev_end, span.start),
                F.lit("<"),
                F.upper(span.kind),
                F.lit(">"),
            )
            return F.when(
                span.isNull(), _paged_substring(pages, prev_end, F.length(text))
            ).when(span.start >= prev_end, segment)

        return F.array_join(F.transform(max_ends, build_segment), "")

    masked = let(
        _split_into_pages(text),
        lambda pages: let(
            prefix_scan(spans.end, F.greatest),
            lambda max_ends: build_masked_text(pages, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add or replace the ``spans`` column (see ``detect_pii_spans``).

    Duplicate rows and rows with a null id are scanned like any other, and long texts are not truncated.
    Empty input produces empty output.
    """
    return docs.withColumn("spans", detect_pii_spans(F.col("text"), min_score))


def mask_personal_data(
    docs: DataFrame, min_score: float = 0.5, trust_base: bool = True
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``. Null texts and texts without PII are unchanged.

    With ``trust_base``, every valid email, IP, card or phone match from a base recognizer is masked, even in
    "version 1.2.3.4". Without it, negative context words can suppress a match. Empty input produces empty output.
    """
    text = F.col("text")
    return docs.withColumn(
        "text",
        let(
            detect_pii_spans(text, min_score, trust_base),
            lambda spans: mask_spans(text, spans),
        ),
    )
