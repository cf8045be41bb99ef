"""PII candidate patterns and the labeling functions that vote on each candidate.

A labeling function is a column expression over a candidate's `kind`, its `value` and the text
`before` it. It returns 1 for PII, -1 for non-PII and 0 to abstain. Individual votes may be noisy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    conv,
    exists,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    try_element_at,
    when,
)

_TITLES = "mr|mrs|ms|miss|dr|prof|dear|herr|frau|monsieur|madame|señor|señora"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

# Regex for each candidate kind. Possessive quantifiers and lookbehinds keep matching linear and
# avoid stack overflows on arbitrarily long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "spelled_email": rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Z0-9])",
    "birth_date": r"(?<![\d.])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)",
    "address": rf"(?<![0-9.-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{2,4}}",
    "name": rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{_TITLES}) ){_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{1,2}}",
}

# Typical format of a valid value, by kind.
_FORMAT_PATTERNS = {
    "email": r"\.[A-Za-z]{2,}$",
    "ip": r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$",
    "card": r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{3,6}){2,4})$",
    "phone": r"^\+[1-9](?:[ ().-]{0,2}[0-9]){8,14}$",
    "local_phone": r"^\(?[2-9][0-9]{2}\D{1,2}[2-9]",
    "spelled_email": r"[A-Za-z]{2}$",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}

# Context keywords that precede each kind of PII. Negative cues indicate a non-PII number or name.
_PHONE_CUES = "phone|tel|telephone|telefon|téléphone|teléfono|mobile|cell|fax|call"
_MAIL_CUES = "mail|email|contact|write|correo|courriel"
_CUES = {
    "email": _MAIL_CUES,
    "ip": "ip|host|client|server|login",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "spelled_email": _MAIL_CUES,
    "national_id": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "address": "address|lives|living|resides|adresse|dirección",
    "name": f"{_TITLES}|name|named|signed|regards|sincerely",
}
_NEGATIVE_CUES = (
    "version|release|build|isbn|order|invoice|serial|sku|section|chapter|ticket"
)


@dataclass(frozen=True)
class Gazetteer:
    """Lowercase lookup lists. The defaults are a starting point; customize them for each corpus."""

    given_names: Sequence[str] = tuple(
        "alice anna antonio barbara carlos carmen claire daniel david elizabeth emma francisco"
        " hans james jane javier jean jennifer john josé juan julia klaus laura linda lucía"
        " maria marie mary michael patricia paul peter pierre robert sarah sophie stefan susan"
        " thomas ursula william".split()
    )
    family_names: Sequence[str] = tuple(
        "becker bernard brown davis dubois dupont fernández fischer garcia garcía gonzález"
        " johnson jones lópez martin martínez meyer miller moreau müller rodríguez sánchez"
        " schmidt schneider smith taylor wagner weber williams wilson".split()
    )
    street_types: Sequence[str] = tuple(
        "avenue boulevard court drive lane road street way".split()
    )
    mail_domains: Sequence[str] = tuple("com de edu es fr gov io net org uk".split())
    card_prefixes: Sequence[str] = tuple("34 35 37 4 51 52 53 54 55 6011 65".split())
    impersonal_words: Sequence[str] = tuple(
        "airport bank college commons company foundation general hospital hotel institute license"
        " limited museum national public school station united university".split()
    )


def passes_check(kind: Column, value: Column) -> Column:
    """Validate a value with the checksum, range or length check for its kind; null if it has none."""
    digits = regexp_replace(value, "[^0-9]+", "")
    octet = "0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return _by_kind(
        kind,
        {
            "ip": value.rlike(rf"^(?:{octet}\.){{3}}{octet}$"),
            "card": when(
                length(digits).between(13, 19), _passes_luhn(digits)
            ).otherwise(False),
            "phone": length(digits).between(9, 15),
            "iban": _iban_remainder(value) == 1,
        },
    )


def build_labeling_functions(gazetteer: Gazetteer) -> dict[str, Column]:
    """Build the three pattern, four gazetteer and two context labeling functions, keyed by name."""
    kind = col("kind")
    value = col("value")
    left_context = lower("before")
    words = regexp_extract_all(lower(value), lit(r"\p{L}+"), 0)
    last_word = try_element_at(words, lit(-1))

    def has_any(terms: Sequence[str]) -> Column:
        return arrays_overlap(words, _array_literal(terms))

    def ends_with(terms: Sequence[str]) -> Column:
        return array_contains(_array_literal(terms), last_word)

    format_matches = {
        name: value.rlike(pattern) for name, pattern in _FORMAT_PATTERNS.items()
    }
    has_issuer_prefix = exists(
        _array_literal(gazetteer.card_prefixes), lambda p: value.startswith(p)
    )
    suffix_matches = {
        "name": ends_with(gazetteer.family_names),
        "address": ends_with(gazetteer.street_types),
        "email": ends_with(gazetteer.mail_domains),
        "spelled_email": ends_with(gazetteer.mail_domains),
    }
    cue_pattern = r"(?U)\b(?:{})\b\W*(?:\w+\W+){{0,2}}$"
    cue_matches = {
        name: left_context.rlike(cue_pattern.format(cue)) for name, cue in _CUES.items()
    }
    return {
        "layout": _vote(_by_kind(kind, format_matches), 1, -1),
        "check": _vote(passes_check(kind, value), 1, -1),
        "repetition": _vote(
            value.rlike(r"^(?:(\p{L}++)(?: \1)++|\W*+(\d)(?:\W|\2)*+)$"), -1
        ),
        "given_name": _vote((kind == "name") & has_any(gazetteer.given_names), 1),
        "card_issuer": _vote(
            (kind == "card") & (length(value) >= 13) & has_issuer_prefix, 1
        ),
        "known_end": _vote(_by_kind(kind, suffix_matches), 1),
        "impersonal_word": _vote(
            (kind == "name") & has_any(gazetteer.impersonal_words), -1
        ),
        "cue": _vote(_by_kind(kind, cue_matches), 1),
        "counter_cue": _vote(
            left_context.rlike(cue_pattern.format(_NEGATIVE_CUES)), -1
        ),
    }


def span_features() -> list[Column]:
    """Return the classifier features that supplement the votes: span kind, shape and context."""
    value = col("value")
    left_context = col("before")
    flags = [
        *(col("kind") == name for name in PATTERNS),
        length(value) < 10,
        length(value) > 24,
        value.contains(" "),
        left_context.rlike(r"(?:^|[.!?\n])\s*\z"),
        left_context.rlike(r"[:=]\s*\z"),
    ]
    return [flag.cast("int") for flag in flags]


def _vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
    return coalesce(if_false + condition.cast("int") * (if_true - if_false), lit(0))


def _by_kind(kind: Column, cases: Mapping[str, Column]) -> Column:
    return coalesce(*(when(kind == name, case) for name, case in cases.items()))


def _array_literal(words: Sequence[str]) -> Column:
    return array_remove(split(lit("\n".join(words)), "\n"), "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).try_cast("int") % 97

    rearranged = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder)
