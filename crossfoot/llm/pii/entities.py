"""Detect structured PII, such as email addresses and phone numbers, in a single text."""

from ipaddress import IPv6Address
from typing import NamedTuple

import regex

# RE2 prefilter: a text that does not match cannot contain structured PII.
PREFILTER_PATTERN = r"[@\p{Nd}]"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# PII patterns by entity kind, in matching order.
_ENTITY_PATTERNS = {
    "email": r"(?<![\w.%+-])[.%+-]*+\K[\w.%+-]++@[\w-]+(?:\.[\w-]+){0,125}\.\pL{2,}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": rf"(?<!\w|\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "ipv6": r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?!\w|:\w)",
    "card": r"(?<![\w+])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "phone": r"(?<!\w)(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}\b"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}(?!\w|[.-]\d)"
    r"|(?<!\d[ .,:/-])(?:0[1-9](?:\.\d\d){4}|\(?[0۰][1-9۱-۹]\d{0,3}(?:\) ?|/)?(?:[ -]?\d){5,10})(?!\w|[.:-]\d))",
}
_ENTITY_RE = regex.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _ENTITY_PATTERNS.items())
)
_REST_OF_LINE_RE = regex.compile(rf"{PREFILTER_PATTERN}[^\n]*+")
# Minimum lengths of a national phone number (excluding its leading zero) and of an IBAN.
_PHONE_DIGITS, _ACCOUNT_LENGTH = 8, 15


class Mention(NamedTuple):
    """A single occurrence of an entity. All spellings of an entity share the same ``kind`` and ``value``.

    A name may have a ``gender``. If ``hangs_on`` is set, the mention only counts when corpus statistics confirm
    that word as a name.
    """

    start: int
    end: int
    kind: str
    value: str
    spelling: str
    gender: str | None = None
    hangs_on: str | None = None


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _value(kind: str, spelling: str) -> str | None:
    """Normalise a spelling to its canonical entity value, or return None if it fails validation."""
    normalised = "".join(
        str(int(character)) if character.isdecimal() else character
        for character in spelling
    )
    compact = "".join(filter(str.isalnum, normalised))
    match kind:
        case "email" | "ip":
            return normalised.lower()
        case "ipv6":
            try:
                return IPv6Address(normalised).compressed
            except ValueError:
                return None
        case "iban":
            return (
                compact
                if len(compact) >= _ACCOUNT_LENGTH and iban_remainder(compact) == 1
                else None
            )
        case "card":
            return (
                compact if len(compact) == 16 or luhn_remainder(compact) == 0 else None
            )
        case "phone" if compact[0] == "0":
            return compact[1:] if len(compact) > _PHONE_DIGITS else None
        case "phone":
            return "".join(
                filter(
                    str.isdecimal,
                    regex.sub(r"^\+(?:\d{1,3}\b|[17]|\d\d)", "", normalised),
                )
            )
    return compact


def _checked(match: "regex.Match") -> Mention | None:
    """Convert a match to a mention, or None if invalid. Trims trailing words that an IBAN match may have captured."""
    kind, spelling = match.lastgroup, match[0]
    while not (value := _value(kind, spelling)) and kind == "iban" and " " in spelling:
        spelling = spelling.rpartition(" ")[0]
    return (
        Mention(match.start(), match.start() + len(spelling), kind, value, spelling)
        if value
        else None
    )


def find_pattern_mentions(text: str) -> list[Mention]:
    """Find structured PII. Any 16-digit number counts as a card, since a mistyped number is still sensitive."""
    line_spans = (
        (text.rfind("\n", 0, match.start()) + 1, match.end())
        for match in _REST_OF_LINE_RE.finditer(text)
    )
    return [
        mention
        for span in line_spans
        for mention in map(_checked, _ENTITY_RE.finditer(text, *span))
        if mention
    ]
