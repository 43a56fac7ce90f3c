"""Defines the kinds of PII and the labelers that vote on candidate spans.

A labeler returns +1 (PII), -1 (not PII) or 0 (abstain) based on a candidate's ``kind``,
``value`` and the text ``before`` and ``after`` it.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given and family names, and words that rule out a capitalised pair as a person's name.
GIVEN_NAMES = """Ahmed Alice Ana Andreas Anna Anne Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco Hans Isabel James Jane Javier Jean Jennifer John Jose José Joseph Juan Julia
    Karen Klaus Laura Linda Lucas Luis Manuel Maria María Marie Mark Mary Michael Michel Mohammed Nicolas Olivia
    Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas Ursula Wei William""".split()
FAMILY_NAMES = """Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García
    González Hernández Jackson Johnson Jones Khan Kim Lee López Martin Martínez Meyer Miller Moore Moreau Müller
    Nguyen Patel Pérez Petit Rodriguez Rodríguez Sánchez Schmidt Schneider Singh Smith Taylor Wagner Wang Weber
    Williams Wilson""".split()
NON_PERSON_WORDS = """Airport Avenue Bank Church City College Commons Company Foundation General Hospital Hotel Inc
    Institute Kingdom License Licence Ltd Museum New North Park Public Road School Software South States Street The
    United University""".split()
ROLE_MAILBOXES = "abuse admin contact help info no-reply noreply office postmaster sales support webmaster".split()
STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()


def _regex_alternation(words: list[str]) -> str:
    return "(?:" + "|".join(words) + ")"


class PiiKind(NamedTuple):
    """A kind of PII. ``prior`` is the probability that a pattern match is PII; ``cues`` are words that often precede it."""

    clue: str
    pattern: str
    prior: float
    cues: str


_MAILBOX_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_PHONE_CUES = "phone|tel|telephone|mobile|cell|fax|call|telefon|téléphone|teléfono"
_EMAIL_CUES = "e-?mail|mailto|contact|write|reach|correo|courriel"
_NEGATIVE_CUES = "version|order|invoice|isbn|serial|part|ticket|build|sku"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows without changing the matches.
BASE_KINDS = {
    "email": PiiKind(
        "@",
        rf"(?:\G|(?<!{_MAILBOX_CHAR_PATTERN})){_MAILBOX_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        _EMAIL_CUES,
    ),
    "ip": PiiKind(
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.5,
        "ip|host|address|client|login|from",
    ),
    "card": PiiKind(
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        0.5,
        "card|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    "phone": PiiKind("[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", 0.5, _PHONE_CUES),
}
LEARNED_KINDS = {
    "spelled_email": PiiKind(
        r"[(\[]",
        rf"(?<!{_MAILBOX_CHAR_PATTERN}){_MAILBOX_CHAR_PATTERN}++ ?[(\[](?i:at)[)\]] ?[\w-]++(?:(?: ?[(\[](?i:dot)[)\]] ?|\.)[\w-]++)++",
        0.45,
        _EMAIL_CUES,
    ),
    "local_phone": PiiKind(
        "[0-9]",
        r"(?<![\w.+-])(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}(?:[ /-]\d{2,8}){1,4}+)(?![\w-]|\.\d)",
        0.25,
        _PHONE_CUES,
    ),
    "national_id": PiiKind(
        "[0-9]",
        r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        0.3,
        "ssn|social security|taxpayer|tin",
    ),
    "iban": PiiKind(
        "[0-9]",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?\b",
        0.2,
        "iban|account|konto|compte|cuenta",
    ),
    "birth_date": PiiKind(
        "[0-9]",
        r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?![\w/-])",
        0.3,
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    "address": PiiKind(
        "[0-9]",
        rf"\b\d{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}} {_regex_alternation([*STREET_TYPES, 'Court', 'Place', 'Square', 'Way'])}\b",
        0.3,
        "address|lives?|living|resides?|home|ship|deliver",
    ),
    "person": PiiKind(
        "",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?: \p{{Lu}}\.)? {_CAPITALISED_WORD_PATTERN}(?!\p{{L}}| {_CAPITALISED_WORD_PATTERN})",
        0.3,
        "mr|mrs|ms|dr|prof|dear|name|named|patient|herr|frau|monsieur|madame|señor|señora",
    ),
}
KINDS = BASE_KINDS | LEARNED_KINDS


def _dispatch_by_kind(conditions: Mapping[str, Column]) -> Column:
    """Evaluate the condition for the candidate's kind, or return null if none is defined."""
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, condition)
            for kind, condition in conditions.items()
        )
    )


def _matches_kind_pattern(patterns: Mapping[str, str]) -> Column:
    return _dispatch_by_kind(
        {kind: F.col("value").rlike(pattern) for kind, pattern in patterns.items()}
    )


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), to_luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def well_formed() -> Column:
    """Return whether a candidate passes its kind's validation rules and checksums; null for kinds without any."""
    value, digits = F.col("value"), _extract_digits()
    return _dispatch_by_kind(
        {
            "email": F.lit(True),
            "ip": F.forall(
                F.split(value, r"\."),
                lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
            ),
            "card": F.when(
                F.length(digits).between(13, 19), _passes_luhn(digits)
            ).otherwise(False),
            "phone": F.length(digits).between(9, 15),
            "national_id": ~value.rlike("^(?:000|666|9)|-00-|-0000"),
            "iban": _passes_mod_97(value),
        }
    )


def _vote(in_favour: Column | None = None, against: Column | None = None) -> Column:
    votes = [
        F.when(condition, vote)
        for condition, vote in ((against, -1), (in_favour, 1))
        if condition is not None
    ]
    return F.coalesce(*votes, F.lit(0))


def _preceded_by(cues: str, max_words_between: int) -> Column:
    return F.col("before").rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}+\p{{L}}+){{0,{max_words_between}}}\P{{L}}+\z"
    )


def build_labeler_columns() -> dict[str, Column]:
    """Return the vote columns of the regex, gazetteer and context labelers, keyed by name."""
    tld_pattern = r"(?i)\b(?:com|org|net|edu|gov|de|fr|es|uk|io)$"
    role_pattern = rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}\b"
    common_formats = {
        "card": r"^(?:\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})$",
        "phone": r"^\+\d{1,3}[ .-]",
        "local_phone": r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d-)\d{3}-\d{4}$",
    }
    unlikely_formats = {
        "local_phone": r"^(?:\D*\d){1,8}$",
        "birth_date": r"^(?!.*(?:19|20)\d\d)",
        "ip": r"^(?:0|127|255)\.",
    }
    known_prefixes = {
        "card": "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        "phone": r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
        "iban": f"^{_regex_alternation(IBAN_COUNTRIES)}",
        "person": f"^{_regex_alternation(GIVEN_NAMES)} ",
    }
    known_suffixes = {
        "email": tld_pattern,
        "spelled_email": tld_pattern,
        "address": f" {_regex_alternation(STREET_TYPES)}$",
        "person": f" {_regex_alternation(FAMILY_NAMES)}$",
    }
    non_pii_patterns = {
        "email": role_pattern,
        "spelled_email": role_pattern,
        "person": f"(?:^| ){_regex_alternation(NON_PERSON_WORDS)}(?: |$)",
    }
    cue_conditions = {
        name: _preceded_by(kind.cues, 0 if name == "person" else 2)
        for name, kind in KINDS.items()
    }
    return {
        "regex_rules": _vote(well_formed(), ~well_formed()),
        "regex_layout": _vote(
            _matches_kind_pattern(common_formats),
            _matches_kind_pattern(unlikely_formats)
            | _extract_digits().rlike(r"^(\d)\1{7,}+$"),
        ),
        "gazetteer_start": _vote(_matches_kind_pattern(known_prefixes)),
        "gazetteer_end": _vote(_matches_kind_pattern(known_suffixes)),
        "gazetteer_impersonal": _vote(against=_matches_kind_pattern(non_pii_patterns)),
        "context_cue": _vote(_dispatch_by_kind(cue_conditions)),
        "context_counter_cue": _vote(against=_preceded_by(_NEGATIVE_CUES, 1)),
    }


def build_feature_columns() -> dict[str, Column]:
    """Return features that no labeler votes on. The classifier learns their weights from the soft labels."""
    features = {
        "after_label": F.col("before").rlike(r"[:=]\s*\z"),
        "starts_sentence": F.col("before").rlike(r"(?:^|[.!?\n])\s*\z"),
        "ends_clause": F.col("after").rlike(r"^(?:[.,;)\n]|\z)"),
        "long": F.length("value") > 24,
    }
    return {name: feature.cast("int") for name, feature in features.items()}
