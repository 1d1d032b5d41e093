"""Regex patterns for finding PII spans, and features for scoring ambiguous candidates.

All patterns run in linear time and constant stack space on any input: quantifiers are bounded or
possessive, and a lookbehind prevents retrying the match at every character of a long run.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from basingrid.llm.expressions import bind_once, prefix_scan

# Keywords preceding a value that suggest each PII kind, and those that suggest it is not PII.
PII_KEYWORDS = {
    "email": ("mail", "contact", "write to", "reach", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "server"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "tél", "mobile", "fax", "handy", "móvil"),
    "id_number": ("ssn", "social security", "passport", "tax id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "sku",
    "serial",
    "version",
    "commit",
    "checksum",
)
PII_KINDS = tuple(PII_KEYWORDS)

CONTEXT_CHARS = 24

_MATCHES_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, value: string, valid: boolean>>"
)
_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT_PATTERN = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.ascii(F.when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_ip(value: Column) -> Column:
    return value.rlike(f"^{_OCTET_PATTERN}(?:[^0-9]++{_OCTET_PATTERN}){{3}}$")


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` with a cheap prefilter (``needs``) and a format validator (``check``).

    Every match of the pattern must contain a match of the prefilter.
    """

    kind: str
    needs: str
    pattern: str
    check: Callable[[Column], Column]


# Matches that pass validation are treated as PII regardless of context.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)

# For these generators, the validation result is only one of the model's features.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"@|[\[({ ][Aa][Tt][\])} ] ?[\w-]++ ?[\[({.Dd]",
        rf"(?i)(?<![\w%+-])[\w%+-]++(?:{_DOT_PATTERN}[\w%+-]++){{0,3}}+{_AT_PATTERN}"
        rf"[a-z0-9-]++(?:{_DOT_PATTERN}[a-z0-9-]++){{1,8}}+",
        _make_regex_validator(r"(?i)\W(?:com|org|net|edu|gov|info|io|uk|de|fr|es)$"),
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}(?![0-9])",
        _is_ip,
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![\w:])(?=[:A-Fa-f]*+[0-9])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _make_regex_validator("::|(?::.*){7}"),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])"
        r"(?:[0-9]{6}\1[0-9]{5}|(?:[0-9]{4}\1){2}[0-9]{4}))(?![0-9])",
        _passes_luhn,
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:(?:\+|00)[0-9]{1,3}[ .-]?|1[ .-])?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]?"
        r"[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])|(?<![0-9])0[1-9](?:[ .-][0-9]{2}){4}(?![0-9])",
        _is_phone,
    ),
    CandidateGenerator(
        "id_number",
        "[0-9]",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        _make_regex_validator("^(?!000|666|9)"),
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
    ),
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        _make_regex_validator("^(?:AKIA|gh[pos]_|sk[-_]|xox[abp]-|AIza)"),
    ),
)


def _empty_matches() -> Column:
    return F.array().cast(_MATCHES_SCHEMA)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's leftmost matches. Offsets are prefix sums of gap and match lengths."""

    def build_match(value: Column, end: Column) -> Column:
        fields = (
            F.lit(generator.kind),
            end - F.length(value),
            end,
            value,
            generator.check(value),
        )
        return F.struct(*fields)

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, generator.pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(values, prefix_scan(lengths, operator.add), build_match)
        return F.when(F.size(values) > 0, matches.cast(_MATCHES_SCHEMA)).otherwise(
            _empty_matches()
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), add_offsets
    )


def find_candidates(text: Column, generators: Sequence[CandidateGenerator]) -> Column:
    """Return the matches of all generators, with zero-based, end-exclusive code point offsets."""
    match_arrays = (
        F.when(
            text.rlike(prefilter), F.concat(*(_find_matches(text, g) for g in group))
        ).otherwise(_empty_matches())
        for prefilter, group in itertools.groupby(
            generators, lambda generator: generator.needs
        )
    )
    return F.concat(*match_arrays)


def wide(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so any code point offset is reached in constant time."""
    return F.encode(text, "UTF-32")


def slice_code_points(utf32_text: Column, start: Column, end: Column) -> Column:
    """Decode the code points in ``[start, end)`` from text encoded by ``wide``."""
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    with_bom = F.concat(
        F.lit(b"\0\0\xfe\xff"),
        F.substring(utf32_text, 4 * start + 1, 4 * (end - start)),
    )
    return F.decode(with_bom, "UTF-32")


def _ends_with_keyword(left_context: Column, keywords: Sequence[str]) -> Column:
    """Check whether a keyword appears within the last three words."""
    return left_context.rlike(
        rf"(?iu)(?:{'|'.join(keywords)})(?!\p{{L}})\S*+(?:\s++\S++){{0,2}}\s*+$"
    )


def _build_features(
    match: Column, left_context: Column, right_context: Column
) -> Column:
    value = match["value"]
    format_features = [
        F.array_position(F.lit(list(PII_KINDS)), match["kind"]),
        match["valid"],
        F.length(value),
        F.length(_extract_digits(value)),
        F.regexp_count(value, F.lit("[A-Za-z0-9]+")),
        F.length(F.regexp_extract(value, "^[^0-9]*+([0-9]*+)", 1)),
        F.length(F.regexp_extract(F.reverse(value), "^[0-9]*+", 0)),
        value.rlike("^[+0]"),
        value.rlike(r"[\[({@]"),
        value.rlike(r"(?i)\bdot\b"),
        value.contains("."),
        value.contains("-"),
    ]
    keyword_flags = (
        F.when(
            match["kind"] == kind, _ends_with_keyword(left_context, PII_KEYWORDS[kind])
        )
        for kind in PII_KINDS
    )
    context_features = [
        F.coalesce(*keyword_flags),
        _ends_with_keyword(left_context, NON_PII_KEYWORDS),
        left_context.rlike("[=:] *[\"']?$"),
        left_context.rlike(r"[A-Za-z0-9_/]\z") | right_context.rlike("^[A-Za-z0-9_/]"),
        left_context.rlike(r"[0-9][.,:-]\z") | right_context.rlike("^[.,:-][0-9]"),
        left_context.rlike(r"[0-9] \z") | right_context.rlike("^ [0-9]"),
    ]
    return F.array(
        *(feature.cast("int") for feature in (*format_features, *context_features))
    )


def candidates(text: Column) -> Column:
    """Return the ``LOOSE_GENERATORS`` matches as ``(kind, start, end, features)`` structs."""

    def featurize_match(match: Column, utf32_text: Column) -> Column:
        start, end = match["start"], match["end"]
        left_context = slice_code_points(
            utf32_text, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
        )
        context = F.array(left_context, slice_code_points(utf32_text, end, end + 2))
        features = bind_once(
            context, lambda ctx: _build_features(match, ctx[0], ctx[1])
        )
        return match.withField("features", features).dropFields("value", "valid")

    def featurize_matches(matches: Column) -> Column:
        encoded = wide(F.when(F.size(matches) > 0, text))
        return bind_once(
            encoded,
            lambda utf32_text: F.transform(
                matches, lambda match: featurize_match(match, utf32_text)
            ),
        )

    return bind_once(find_candidates(text, LOOSE_GENERATORS), featurize_matches)
