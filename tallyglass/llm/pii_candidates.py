"""Regex recognizers for candidate PII spans, and the features used to score them.

Every pattern runs in linear time: quantifiers are bounded or possessive, and a lookbehind prevents
a pattern from retrying inside a run of characters that it has just failed to match.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import any_of
from tallyglass.llm.expressions import let, prefix_scan

_CONTEXT_CHARS = 32


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(_digits(value)).between(14, 19), checksum % 10 == 0)


@dataclass(frozen=True)
class PiiRecognizer:
    """A regex recognizer for one kind of PII.

    ``signs`` is a prefilter: the pattern runs only on text containing one of these substrings, or a
    digit if none are given. ``cues`` are context keywords that often precede a value. ``proof`` is
    an optional format validator; matches that pass it are accepted without model scoring.
    """

    kind: str
    pattern: str
    cues: tuple[str, ...]
    signs: tuple[str, ...] = ()
    proof: Callable[[Column], Column] | None = None


_EMAIL_CUES = ("email", "mail", "contact", "write to")
_PHONE_CUES = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_ACCOUNT_CUES = ("account", "card", "iban", "visa", "konto", "compte", "cuenta")
_DEVICE_CUES = ("ip", "mac", "host", "device")
_SECRET_CUES = (
    "password",
    "passwd",
    "secret",
    "token",
    "key",
    "bearer",
    "passwort",
    "contraseña",
)

RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUES,
        signs=("@",),
        proof=F.isnotnull,
    ),
    PiiRecognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DEVICE_CUES, proof=_is_ip_address
    ),
    PiiRecognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", _ACCOUNT_CUES, proof=_is_card_number
    ),
    PiiRecognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _PHONE_CUES, proof=_is_phone_number
    ),
    PiiRecognizer(
        "tel", r"[+(0-9](?<![\w+-].)[0-9](?:[ ()./-]{0,2}[0-9]){5,14}\b", _PHONE_CUES
    ),
    PiiRecognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        ("ssn", "social security number", "tax id"),
    ),
    PiiRecognizer("account", r"[0-9](?<!\w.)(?:[ .-]?[0-9]){7,22}\b", _ACCOUNT_CUES),
    PiiRecognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _ACCOUNT_CUES,
    ),
    PiiRecognizer(
        "birthdate",
        r"[0-9](?<![\w.].)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}\b",
        (
            "born",
            "date of birth",
            "birthday",
            "dob",
            "geboren",
            "naissance",
            "nacimiento",
        ),
    ),
    PiiRecognizer(
        "device",
        r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}(?:::?\p{XDigit}{1,4}){2,7}\b",
        _DEVICE_CUES,
        signs=(":",),
    ),
    PiiRecognizer(
        "address",
        r"[0-9](?<!\w.)[0-9]{0,4}(?: \p{Lu}\p{L}{1,20}){1,3} (?:Street|Avenue|Road|Lane|Drive)\b",
        ("address", "lives at", "ship to"),
    ),
    PiiRecognizer(
        "mailbox",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        _EMAIL_CUES,
        signs=("[at]", "(at)"),
    ),
    PiiRecognizer("secret", r"(?<![\w+/-])[\w+/-]{20,}+", _SECRET_CUES, signs=("",)),
    PiiRecognizer(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"'=:,;]{6,}+""",
        _SECRET_CUES,
        signs=("=", ":"),
    ),
)

PII_KINDS = list(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))

# Context keywords indicating that the following number or code is not PII.
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "commit",
    "checksum",
    "published",
)


def propose_spans(text: Column) -> Column:
    """Return all candidate spans in the text. Spans from different recognizers may overlap.

    Each span has its recognizer index (``generator``), ``kind``, ``start`` and ``end`` offsets in
    code points, matched ``value``, left context (``before``) and validation flag (``proven``).
    """

    def extract_matches(recognizer: PiiRecognizer, has_digit: Column) -> Column:
        prefilter = (
            any_of(map(text.contains, recognizer.signs))
            if recognizer.signs
            else has_digit
        )
        return F.when(
            prefilter, F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
        )

    def locate_matches(values: Column, recognizer_idx: Column) -> Column:
        pattern = F.get(
            F.lit([recognizer.pattern for recognizer in RECOGNIZERS]), recognizer_idx
        )
        spans = let(
            F.split(text, pattern),
            lambda gaps: _matches_to_spans(values, gaps, recognizer_idx),
        )
        return F.when(F.size(values) > 0, spans)

    matches = let(
        text.rlike("[0-9]"),
        lambda has_digit: F.array(
            *(extract_matches(r, has_digit) for r in RECOGNIZERS)
        ),
    )
    return F.flatten(F.array_compact(F.transform(matches, locate_matches)))


def needs_scoring(span: Column) -> Column:
    """Return whether the span needs model scoring because its recognizer has no validator."""
    return span["generator"].isin([i for i, r in enumerate(RECOGNIZERS) if not r.proof])


def span_features(span: Column) -> Column:
    """Build a numeric feature array from the span's recognizer, format and left context."""
    value = span["value"]
    context = F.lower(span["before"])
    cue_pattern = F.get(
        F.lit([_last_cue_pattern(r.cues) for r in RECOGNIZERS]), span["generator"]
    )
    features = [
        *(span["generator"] == i for i, r in enumerate(RECOGNIZERS) if not r.proof),
        F.length(value),
        *(
            _count_matches(value, pattern)
            for pattern in ("[0-9]", "[A-Z]", "[a-z]", " ", "-", "[./]", ":", "_")
        ),
        _count_matches(value, "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"),
        value.rlike(r"\A\p{XDigit}++\z"),
        value.rlike(r"\A[+(]"),
        value.rlike(r"\A(?:AKIA|ASIA|AIza|gh[ops]_|sk[-_]|xox[abp]-)"),
        F.length(F.regexp_replace(context, cue_pattern, F.lit(""))),
        F.regexp_like(context, cue_pattern),
        context.rlike(_last_cue_pattern(NON_PII_CUES)),
        context.rlike(r"""[=:] ?["']?\z"""),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _last_cue_pattern(cues: tuple[str, ...]) -> str:
    """Build a regex that matches from the start of the text through the last cue word."""
    return rf"(?s)\A.*(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})"


def _matches_to_spans(values: Column, gaps: Column, recognizer_idx: Column) -> Column:
    """Convert one recognizer's matches to spans, deriving offsets from the gaps between them."""
    kind = F.get(F.lit([recognizer.kind for recognizer in RECOGNIZERS]), recognizer_idx)

    def build_span(end: Column, index: Column) -> Column:
        value = F.get(values, index)
        checks = [
            F.when(recognizer_idx == i, r.proof(value))
            for i, r in enumerate(RECOGNIZERS)
            if r.proof
        ]
        return F.struct(
            recognizer_idx.alias("generator"),
            kind.alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            F.right(F.get(gaps, index), F.lit(_CONTEXT_CHARS)).alias("before"),
            F.coalesce(*checks, F.lit(False)).alias("proven"),
        )

    offset_deltas = F.transform(
        values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
    )
    return F.transform(prefix_scan(offset_deltas, operator.add), build_span)
