"""Regex detectors for candidate PII spans, and the labeling functions that vote on them.

Patterns use Java regex syntax. Possessive quantifiers and look-behind anchors don't change the matches,
but keep matching linear and avoid stack overflows on long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from marketfeed.functions.columns import once

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "secret",
    "iban",
    "ssn",
    "birth_date",
    "address",
    "name",
)
CONTEXT_CHARACTERS = 40

# Gazetteers: common names, street words and function words in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emma François Hans Isabel
    Jacques James Jane Javier Jean Jennifer John José Joseph Juan Julia Jürgen Klaus Laura Linda Luis Manuel Maria
    María Marie Mary Michael Michel Monika Nathalie Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang
"""
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer García González Hoffmann Johnson
    Jones Laurent Leroy López Martin Martínez Meyer Miller Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt
    Schneider Smith Taylor Wagner Weber Williams Wilson
"""
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
FUNCTION_WORDS = "A And As Das De Del Der Des Die El For In La Le Les Los New Of On Que The This To Und"
TOP_LEVEL_DOMAINS = "com de edu es eu fr gov info io net org uk"
# API key and token prefixes of widely used services.
KEY_PREFIXES = "AIza AKIA eyJ gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-"
TITLES = "Call Contact Dear Dr Frau Hello Herr Hi Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"

# Context keywords that indicate each kind of PII, and keywords that indicate non-PII values.
CUES = {
    "email": "contact correo courriel e-mail email mail write",
    "ip": "address client from host ip server",
    "card": "amex card carte credit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "secret": "api_key apikey bearer key passwd password pwd secret token",
    "iban": "account bank compte cuenta iban konto",
    "ssn": "security social ssn",
    "birth_date": "birth birthday born dob geboren nacida nacido né née",
    "address": "address adresse dirección live lives resides ship",
    "name": f"{TITLES} name named regards signed sincerely",
}
NON_PII_CUES = "build checksum commit hash invoice isbn md5 order release serial sha1 sha256 sku version"


class Finder(NamedTuple):
    """Detects candidate spans with `pattern`, in texts that match the cheaper prefilter pattern `hint`.

    If `decides` is true, `check` alone determines whether a match is PII. Otherwise it counts as one vote.
    """

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    decides: bool = False


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return forall(split(value, r"\."), lambda part: part.rlike(f"^{octet_pattern}$"))


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def passes_luhn_check(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        weighted_digits = transform(
            reversed_digits, lambda digit, index: digit * (index % 2 + 1)
        )
        total = aggregate(
            weighted_digits,
            lit(0),
            lambda acc, term: acc + term - (term > 9).cast("int") * 9,
        )
        return when(length(digits).between(13, 19), total % 10 == 0).otherwise(False)

    return once(_extract_digits(value), passes_luhn_check)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda remainder, n: (remainder * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_LABEL = "[A-Za-z0-9-]++"
_YEAR = "(?:19|20)[0-9]{2}"
_SPELLED_AT = r"[\[(]at[\])]"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

DETECTORS = (
    Finder(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++",
        isnotnull,
        True,
    ),
    Finder(
        "ip",
        _DIGIT,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        True,
    ),
    Finder("card", _DIGIT, "[0-9](?:[ -]?[0-9]){12,}+", _is_card_number, True),
    Finder(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        True,
    ),
    Finder(
        "email",
        _SPELLED_AT,
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?{_SPELLED_AT} ?[\w-]++(?:{_SPELLED_DOT}[\w-]++)++",
    ),
    Finder(
        "phone",
        _DIGIT,
        r"[(0-9](?<![0-9.-].)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,5}(?![ .-]?[0-9])",
    ),
    Finder(
        "secret",
        _DIGIT,
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?![0-9-]++(?![\w+/]))[\w+/-]{20,}+={0,2}",
    ),
    Finder(
        "secret", "(?i)passw", r"""(?<=(?i:password|passwd) ?[=:] ?["']?)[^\s"']{4,}+"""
    ),
    Finder(
        "iban",
        _DIGIT,
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        _is_iban,
    ),
    Finder("ssn", _DIGIT, "[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])"),
    Finder(
        "birth_date",
        _DIGIT,
        f"[0-3]?[0-9][./][0-3]?[0-9][./]{_YEAR}|{_YEAR}-[01][0-9]-[0-3][0-9]",
    ),
    Finder(
        "address", _DIGIT, rf"[0-9](?<![\w.-].)[0-9]{{0,4}}+(?: {_CAPITALISED}){{2,4}}+"
    ),
    Finder(
        "name",
        r"\p{Ll} \p{Lu}",
        rf"(?<!\p{{L}})(?!{_any_of(TITLES)} ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}+",
    ),
)


def _matches_kind_pattern(
    span: Column, text: Column, patterns: dict[str, str]
) -> Column:
    return coalesce(
        *(
            when(span.kind == kind, text.rlike(pattern))
            for kind, pattern in patterns.items()
        )
    )


def _whole_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}}){_any_of(words)}(?!\p{{L}})"


def _preceding_cue_pattern(words: str) -> str:
    """Build a regex matching any of `words` at the end of the text, allowing up to two trailing stop words."""
    return rf"(?iu){_whole_word_pattern(words)}(?:\P{{L}}+(?:at|is|me|no|number|of|on|to|us)){{0,2}}[^\p{{L}}\n]*\z"


def _vote_if(condition: Column, vote: int) -> Column:
    return when(condition, vote).otherwise(0)


def checksum(span: Column) -> Column:
    return when(span.passes, 1).when(~span.passes, -1).otherwise(0)


def customary_format(span: Column) -> Column:
    patterns = {
        "email": rf"^[a-z][a-z0-9._]*+(?:@| ?{_SPELLED_AT})",
        "ip": r"^(?:[1-9][0-9]{0,2}\.)(?:[0-9]{1,3}\.){2}[0-9]{1,3}$",
        "card": r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        "phone": r"(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
        "ssn": "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    }
    return _vote_if(_matches_kind_pattern(span, span.value, patterns), 1)


def monotony(span: Column) -> Column:
    """Vote against spans that repeat one character or word, which suggests placeholder or filler text."""
    return _vote_if(
        span.value.rlike(r"^\W*+(\w)(?:\1|\W)*+$|(?<!\S)(\p{L}++) \2(?!\S)"), -1
    )


def known_part(span: Column) -> Column:
    patterns = {
        "email": rf"{_whole_word_pattern(TOP_LEVEL_DOMAINS)}$",
        "card": "^(?:3[47]|4|5[1-5]|6011)",
        "phone": r"^\+(?:1|3[1-49]|4[1349])\b",
        "secret": f"^{_any_of(KEY_PREFIXES)}",
        "address": _whole_word_pattern(STREET_WORDS),
        "name": f"{_whole_word_pattern(GIVEN_NAMES)} ",
    }
    return _vote_if(_matches_kind_pattern(span, span.value, patterns), 1)


def family_name(span: Column) -> Column:
    return _vote_if(
        (span.kind == "name")
        & span.value.rlike(f" {_whole_word_pattern(FAMILY_NAMES)}"),
        1,
    )


def function_word(span: Column) -> Column:
    return _vote_if(
        span.kind.isin("name", "address")
        & span.value.rlike(_whole_word_pattern(FUNCTION_WORDS)),
        -1,
    )


def cue(span: Column) -> Column:
    return _vote_if(
        _matches_kind_pattern(
            span,
            span.before,
            {kind: _preceding_cue_pattern(words) for kind, words in CUES.items()},
        ),
        1,
    )


def harmless_cue(span: Column) -> Column:
    return _vote_if(span.before.rlike(_preceding_cue_pattern(NON_PII_CUES)), -1)


def fragment(span: Column) -> Column:
    """Vote against spans that are part of a longer word or number."""
    return _vote_if(
        span.before.rlike(r"[\p{L}\p{N}]\z") | span.after.rlike(r"^[\p{L}\p{N}]"), -1
    )


# Each labeler returns 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS = (
    checksum,
    customary_format,
    monotony,
    known_part,
    family_name,
    function_word,
    cue,
    harmless_cue,
    fragment,
)
