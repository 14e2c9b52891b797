"""Detect license notices and SPDX tags in texts and classify their terms.

A single Aho-Corasick automaton finds every notice phrase and identifier tag in one pass over a
text's words. The expression after a tag is parsed with the shunting-yard algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from clipworks.llm.texts import map_texts


class LicenseTerms(IntEnum):
    """License categories, ordered from most restrictive to most permissive."""

    RESERVED = 0
    UNKNOWN = 1
    RESTRICTED = 2
    COPYLEFT = 3
    WEAK_COPYLEFT = 4
    PERMISSIVE = 5
    PUBLIC_DOMAIN = 6


class LicenseFamily(NamedTuple):
    terms: LicenseTerms
    phrases: tuple[str, ...]


# Creative Commons license prefixes (full name, abbreviation and URL form) and the spellings of each condition.
_CC_PREFIXES = ("creative commons attribution", "cc by", "licenses by")
_CC_CONDITIONS = {
    "cc-by-nc": ("nc", "noncommercial", "non commercial"),
    "cc-by-nd": (
        "nd",
        "noderivs",
        "noderivatives",
        "no derivs",
        "no derivative",
        "no derivatives",
    ),
    "cc-by-sa": ("sa", "sharealike", "share alike"),
}
_CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
_CC_FILLERS = (
    "[0-9]",
    "and",
    "works",
    "international",
    "unported",
    "generic",
    "public",
    "licen[cs]e",
)


def _build_cc_phrases(suffixes: Iterable[str]) -> tuple[str, ...]:
    return tuple(f"{prefix} {suffix}" for prefix in _CC_PREFIXES for suffix in suffixes)


# License families and their notice phrases. A family's SPDX identifiers start with its label.
LICENSE_FAMILIES = {
    "cc0": LicenseFamily(
        LicenseTerms.PUBLIC_DOMAIN, ("cc0 1 0", "public domain dedication")
    ),
    "unlicense": LicenseFamily(
        LicenseTerms.PUBLIC_DOMAIN,
        ("free and unencumbered software released into the public domain",),
    ),
    "mit": LicenseFamily(
        LicenseTerms.PERMISSIVE,
        ("mit license", "mit licence", "permission is hereby granted free of charge"),
    ),
    "apache": LicenseFamily(
        LicenseTerms.PERMISSIVE,
        ("apache license", "apache licence", "apache org licenses"),
    ),
    "bsd": LicenseFamily(
        LicenseTerms.PERMISSIVE,
        ("bsd license", "redistribution and use in source and binary forms"),
    ),
    "isc": LicenseFamily(LicenseTerms.PERMISSIVE, ("isc license",)),
    "zlib": LicenseFamily(LicenseTerms.PERMISSIVE, ("zlib license",)),
    "cc-by": LicenseFamily(
        LicenseTerms.PERMISSIVE,
        ("creative commons attribution", *_build_cc_phrases(_CC_VERSIONS)),
    ),
    "lgpl": LicenseFamily(
        LicenseTerms.WEAK_COPYLEFT,
        ("lesser general public license", "library general public license"),
    ),
    "mpl": LicenseFamily(LicenseTerms.WEAK_COPYLEFT, ("mozilla public license",)),
    "epl": LicenseFamily(LicenseTerms.WEAK_COPYLEFT, ("eclipse public license",)),
    "gpl": LicenseFamily(
        LicenseTerms.COPYLEFT,
        ("general public license", "general public licence", "gnu gpl"),
    ),
    "agpl": LicenseFamily(LicenseTerms.COPYLEFT, ("affero general public license",)),
    "gfdl": LicenseFamily(LicenseTerms.COPYLEFT, ("free documentation license",)),
    "cc-by-sa": LicenseFamily(
        LicenseTerms.COPYLEFT, _build_cc_phrases(_CC_CONDITIONS["cc-by-sa"])
    ),
    "cc-by-nc": LicenseFamily(
        LicenseTerms.RESTRICTED, _build_cc_phrases(_CC_CONDITIONS["cc-by-nc"])
    ),
    "cc-by-nd": LicenseFamily(
        LicenseTerms.RESTRICTED, _build_cc_phrases(_CC_CONDITIONS["cc-by-nd"])
    ),
    "reserved": LicenseFamily(LicenseTerms.RESERVED, ("all rights reserved",)),
}
# SPDX exceptions that allow other works to link to copyleft code.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)
SPDX_TAG = "spdx license identifier"

# Confidence that a single well-formed tag, or a single notice phrase, declares the text's own license.
_TAG_CONFIDENCE, _NOTICE_CONFIDENCE = 0.95, 0.7
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[^\s()]+")
# An expression ends at the end of the line, at a comment terminator, or at the next tag.
_EXPRESSION = re.compile(
    rb"[ \t]*:((?:[ \t()]|(?!spdx-)[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)*)", re.IGNORECASE
)
_CC_LABELS = {
    spelling.encode(): label
    for label, spellings in _CC_CONDITIONS.items()
    for spelling in spellings
}
_CC_PART = re.compile(
    b"(%b) " % b"|".join([*_CC_LABELS, *(filler.encode() for filler in _CC_FILLERS)])
)
# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_TAG_TYPE = pa.struct(
    {"word": pa.int64(), "expression": pa.string(), "terms": pa.string()}
)
_REPORT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "tags": pa.list_(_TAG_TYPE),
    }
    | {"labels": pa.list_(pa.string()), "terms": pa.string(), "score": pa.float64()}
)


def get_license_family(identifier: str) -> str | None:
    """Return the most specific family for a lowercase SPDX identifier, or None if none matches."""
    normalized = f"{identifier.removesuffix('+')}-"
    return max(
        (label for label in LICENSE_FAMILIES if normalized.startswith(f"{label}-")),
        key=len,
        default=None,
    )


def to_postfix(expression: str) -> list[str]:
    """Convert a license expression to postfix with the shunting-yard algorithm. WITH binds tightest, then AND, then OR."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in _TOKEN.findall(expression.lower()):
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"Misplaced {token!r}.")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token in _PRECEDENCE:
                operator_stack.append(token)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                raise ValueError("A bracket closes that was never opened.")
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression is unfinished.")
    return output + operator_stack[::-1]


def evaluate_expression(expression: str) -> tuple[LicenseTerms, set[str]]:
    """Return the terms of a license expression and the families it references. Raises ValueError if it is malformed.

    OR takes the more permissive operand and AND the more restrictive. WITH applies an exception to a
    single license, and a linking exception turns copyleft into weak copyleft.
    """
    labels = set()

    def resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
        if isinstance(operand, LicenseTerms):
            return operand
        label = get_license_family(operand)
        labels.add(label or "other")
        return LICENSE_FAMILIES[label].terms if label else LicenseTerms.UNKNOWN

    stack = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (max if token == "or" else min)(
                    resolve_terms(left), resolve_terms(right)
                )
            )
        elif isinstance(left, LicenseTerms) or isinstance(right, LicenseTerms):
            raise ValueError("WITH joins one licence to one exception.")
        else:
            is_linkable_copyleft = resolve_terms(
                left
            ) == LicenseTerms.COPYLEFT and right.startswith(LINKING_EXCEPTIONS)
            stack.append(
                LicenseTerms.WEAK_COPYLEFT
                if is_linkable_copyleft
                else resolve_terms(left)
            )
    return resolve_terms(stack.pop()), labels


def strip_trailing_prose(line: str) -> str:
    """Return the leading license expression of a line, up to the first non-operator after a complete expression."""
    depth, is_complete = 0, False
    for token in _TOKEN.finditer(line):
        is_operator = token[0].lower() in _PRECEDENCE
        if is_complete and not is_operator:
            return line[: token.start()].strip()
        depth += (token[0] == "(") - (token[0] == ")")
        is_complete = depth == 0 and not is_operator
    return line.strip()


class _PhraseMatch(NamedTuple):
    first_word: int
    last_word: int
    phrase: str
    label: str | None


@cache
def _get_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    labels = {
        phrase: label
        for label, family in LICENSE_FAMILIES.items()
        for phrase in family.phrases
    } | {SPDX_TAG: None}
    for phrase, label in labels.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def _find_phrases(words: list[bytes]) -> Iterator[_PhraseMatch]:
    padded_text = f" {b' '.join(words).decode('latin-1')} "
    prev_end, last_word = 0, -1
    for end, (phrase, label) in _get_automaton().iter(padded_text):
        last_word += padded_text.count(" ", prev_end, end)
        prev_end = end
        yield _PhraseMatch(last_word - phrase.count(" "), last_word, phrase, label)


def _extend_cc_match(match: _PhraseMatch, words: list[bytes]) -> Iterator[_PhraseMatch]:
    """Yield an extended match for each stricter condition after a Creative Commons phrase, in any order."""
    end = match.last_word + 1
    label = match.label or ""
    while label.startswith("cc-by") and (
        part := _CC_PART.match(b" ".join([*words[end : end + 2], b""]))
    ):
        end += part[0].count(b" ")
        if (
            LICENSE_FAMILIES[condition := _CC_LABELS.get(part[1], label)].terms
            < LICENSE_FAMILIES[label].terms
        ):
            label = condition
            yield _PhraseMatch(
                match.first_word,
                end - 1,
                b" ".join(words[match.first_word : end]).decode(),
                label,
            )


def _resolve_notice_terms(notices: Iterable[_PhraseMatch]) -> LicenseTerms | None:
    """Return the strictest terms, ignoring matches nested in longer ones. Any license overrides "all rights reserved"."""
    matched_terms, max_end = set(), -1
    for match in sorted(
        notices, key=lambda match: (match.first_word, -match.last_word)
    ):
        if match.last_word > max_end:
            matched_terms.add(LICENSE_FAMILIES[match.label].terms)
            max_end = match.last_word
    return min(matched_terms - {LicenseTerms.RESERVED} or matched_terms, default=None)


def _scan_text(text: bytes) -> dict:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    matches = sorted(
        {
            x
            for match in _find_phrases(words)
            for x in (match, *_extend_cc_match(match, words))
        }
    )
    notices = [match for match in matches if match.label]
    labels = {match.label for match in notices}
    tags = []
    tag_terms = []
    word_ends = (
        [word.end() for word in re.finditer(rb"[^ ]+", normalized)]
        if len(matches) > len(notices)
        else []
    )
    for match in matches:
        if match.phrase == SPDX_TAG and (
            expression_match := _EXPRESSION.match(text, word_ends[match.last_word])
        ):
            tags.append(
                {
                    "word": match.first_word,
                    "expression": strip_trailing_prose(expression_match[1].decode()),
                }
            )
            try:
                terms, tag_labels = evaluate_expression(tags[-1]["expression"])
            except ValueError:
                continue
            tags[-1]["terms"] = terms.name.lower()
            tag_terms.append(terms)
            labels |= tag_labels
    terms = min(tag_terms, default=_resolve_notice_terms(notices))
    return {
        "n_words": len(words),
        "notices": [
            {"word": match.first_word, "phrase": match.phrase, "label": match.label}
            for match in notices
        ],
        "tags": tags,
        "labels": sorted(labels),
        "terms": None if terms is None else terms.name.lower(),
        "score": 1
        - (1 - _TAG_CONFIDENCE) ** len(tag_terms)
        * (1 - _NOTICE_CONFIDENCE) ** len(notices),
    }


def _scan_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_scan_text(text) for text in texts.cast(pa.large_binary()).to_pylist()],
        _REPORT_TYPE,
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add a ``license`` struct column with the license information found in each text. Requires no shuffle.

    - ``n_words``: the number of runs of ASCII letters, digits and non-ASCII characters. Positions are 0-based word indices.
    - ``notices``: every occurrence of a ``LICENSE_FAMILIES`` phrase, ignoring case and punctuation.
      Conditions that follow a Creative Commons phrase are matched together with it.
    - ``tags``: every SPDX tag, with its expression (trailing prose removed) and its terms (null if malformed).
    - ``labels``: the families referenced by notices or tags, with ``other`` for unknown identifiers.
    - ``terms``: the strictest terms among the well-formed tags, falling back to the notices; null if there are neither.
    - ``score``: the confidence, from 0 to 1, that the text declares any license.

    Null and empty texts have no words and no matches. Duplicate rows and rows without an ID are scanned
    like any other, an empty input gives an empty result, and an existing ``license`` column is replaced.
    """
    report = map_texts(
        docs.sparkSession, _scan_texts, from_arrow_type(_REPORT_TYPE).simpleString()
    )
    return docs.withColumn("license", report)
