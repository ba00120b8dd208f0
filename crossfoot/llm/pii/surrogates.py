"""Generate keyed surrogates that preserve an entity's kind, gender, script and format."""

import hmac
import string
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import count

import regex

from crossfoot.llm.pii.entities import iban_remainder, luhn_remainder
from crossfoot.llm.pii.names import (
    GIVEN_NAME,
    GIVEN_NAMES,
    GIVEN_NAME_LOOKUP,
    NAME_KINDS,
    SURNAME,
)

# Each character is replaced by one from the same alphabet so that words stay pronounceable.
_ALPHABETS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêíîñóôöùúüç",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχ",
)
_ALPHABET_CHARS = frozenset("".join(_ALPHABETS))
# Syllables for synthetic names, by script. A name consists of a stem, any number of middle syllables and a suffix.
_NAME_SYLLABLES = {
    "latin": {
        GIVEN_NAME: "al bel cor dar el fel gal hel is jor kar lor mar nor or per ros sel tal val",
        SURNAME: "ash black brad cald dal east fair gar hal kings lang mill north oak pen red stan thorn wake whit",
        "middle": "an er il in or am id en",
        "female": "a ia ina ella ette",
        "male": "o us ian ard on",
        "family": "worth field ton ley wood ford by croft well stone",
    },
    "cyrillic": {
        GIVEN_NAME: "ал вел гал дар зор кир люб мил рад свет",
        SURNAME: "бел волк гром дуб жар зим крыл лист мороз орл",
        "middle": "ан ен ил ур ич ят",
        "female": "ина ана ия ена",
        "male": "ий ан ослав имир",
        "family": "енко ук ович ых",
    },
    "greek": {
        GIVEN_NAME: "αλεξ δημ θεοδ καλλ λεων μελ",
        SURNAME: "παπαδ μαυρ καλογ σταθ βλαχ λαμπρ",
        "middle": "αν ερ ιλ οκ ατ ιδ",
        "female": "ία ίνα ώρα ούλα",
        "male": "ίνος ήτρης άνδρος ίδας",
        "family": "άκη ίδη έλη ίδου",
    },
    "arabic": {
        GIVEN_NAME: "مهر گل شهر فر نیک به آذر پری",
        SURNAME: "روشن فرهاد کیان سپهر بهمن دانش شاد رستم",
        "middle": "ان ین ار ور ام ید",
        "female": "ناز دخت نوش رخ",
        "male": "داد یار زاد رام",
        "family": "ی زاده پور نژاد فر",
    },
}
# Gendered Russian and Greek surname suffixes, and suffixes that suggest a female given name.
_GENDERED_SUFFIX_RE = regex.compile(r"(?<=..)(?:[ое]ва?|ина?|ский|ская|ος|ου|ης|ας)$")
_FEMALE_SUFFIXES = ("a", "e", "а", "я", "α", "η", "ή", "ه", "ا")
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


class _KeyedRandom:
    """A deterministic random generator seeded by a key and a message. Its output is unpredictable without the key."""

    def __init__(self, key: bytes, message: str):
        blocks = (
            hmac.digest(key, f"{message}/{block}".encode(), "sha256")
            for block in count()
        )
        self._bytes: Iterator[int] = (byte for block in blocks for byte in block)

    def pick(self, options: Sequence):
        return options[(next(self._bytes) << 8 | next(self._bytes)) % len(options)]

    def scramble(self, text: str) -> str:
        return "".join(self.pick(_get_alphabet(character)) for character in text)


def _get_alphabet(character: str) -> str:
    """Return the alphabet to draw a character's replacement from.

    Letters outside ``_ALPHABETS`` use the remaining lowercase letters of their Unicode block. Anything else maps to itself.
    """
    for alphabet in _ALPHABETS:
        if character in alphabet:
            return alphabet
    if not character.isalpha():
        return character
    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    lowercase = (
        letter for letter in block if letter.isalpha() and letter == letter.lower()
    )
    return (
        "".join(letter for letter in lowercase if letter not in _ALPHABET_CHARS)
        or character
    )


def _get_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0].lower()


def _next_in_ring(key: bytes, value: str, candidates: Sequence[str]) -> str:
    """Map a value through a keyed cyclic permutation of the candidates, so that no two values collide."""
    ring = sorted(
        map(str.lower, candidates),
        key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256"),
    )
    return ring[ring.index(value) - 1] if value in ring else value


def _generate_name(
    rng: _KeyedRandom, kind: str, value: str, gender: str | None, num_middle: int
) -> str:
    """Generate a name in the script of ``value`` that is not a known given name.

    If ``gender`` is None, it is inferred from the suffix of ``value``.
    """
    if (syllables := _NAME_SYLLABLES.get(_get_script(value[0]))) is None:
        return rng.scramble(value + value[0] * num_middle)
    if kind == GIVEN_NAME:
        suffixes = syllables[
            gender or ("female" if value.endswith(_FEMALE_SUFFIXES) else "male")
        ].split()
    else:
        suffixes = _GENDERED_SUFFIX_RE.findall(value) or syllables["family"].split()
    while True:
        name = "".join(
            map(
                rng.pick,
                [
                    syllables[kind].split(),
                    *[syllables["middle"].split()] * num_middle,
                    suffixes,
                ],
            )
        )
        if name not in GIVEN_NAME_LOOKUP:
            return name


def _generate_email(
    rng: _KeyedRandom,
    host_rng: _KeyedRandom,
    value: str,
    names: Sequence[Sequence[str]],
) -> str:
    """Generate an email address, replacing names (including those after an initial) with their surrogates.

    If the first word is both a given name and a surname, the given name takes precedence.
    """
    local, _, domain = value.rpartition("@")
    host, _, top_level = domain.rpartition(".")

    def replace_token(match: regex.Match) -> str:
        name_map = {
            name: surrogate
            for _, name, surrogate in sorted(names, reverse=not match.start())
        }
        if match[0] in name_map or match[0][1:] in name_map and len(match[0]) > 3:
            name = (
                name_map.get(match[0])
                or name_map.get(match[0][0], rng.scramble(match[0][0]))
                + name_map[match[0][1:]]
            )
            return (
                regex.sub(r"\pM", "", unicodedata.normalize("NFD", name))
                if match[0].isascii()
                else name
            )
        return rng.scramble(match[0])

    return f"{regex.sub(r'\pL+|[0-9]+', replace_token, local)}@{host_rng.scramble(host)}.{top_level}"


def propose_surrogate(
    key: bytes,
    attempt: int,
    kind: str,
    value: str,
    gender: str | None = None,
    names: Sequence | None = None,
) -> str:
    """Generate a candidate surrogate. Later attempts are longer, since a short format may run out of unused values.

    ``names`` lists the kind, value and surrogate of each name contained in an email address.
    """
    rng = _KeyedRandom(key, f"{kind}/{attempt}/{value}")
    padding = max(attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    match kind:
        case "given_name" if value in GIVEN_NAME_LOOKUP:
            return _next_in_ring(key, value, GIVEN_NAMES[GIVEN_NAME_LOOKUP[value]])
        case "given_name" | "surname":
            return _generate_name(rng, kind, value, gender, attempt + rng.pick((0, 1)))
        case "initial":
            return _next_in_ring(key, value, _get_alphabet(value[0]))
        case "email":
            host_rng = _KeyedRandom(key, f"host/{attempt}/{value.rpartition('@')[2]}")
            return rng.scramble("x" * padding) + _generate_email(
                rng, host_rng, value, names or []
            )
        case "ipv6":
            digits = regex.sub(
                r"\B[0-9a-f]", lambda _: rng.pick("0123456789abcdef"), value
            )
            return regex.sub(
                r"\b[1-9a-f]", lambda _: rng.pick("123456789abcdef"), digits
            ) + rng.scramble("0" * padding)
        case "ip":
            ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
            octets = [str(rng.pick(ranges[len(octet)])) for octet in value.split(".")]
            return ".".join(octets) + rng.scramble("0" * padding)
        case "card":
            body = value[0] + rng.scramble(value[1:-1] + "0" * padding)
            return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
        case "iban":
            account = rng.scramble(value[4:].lower() + "0" * padding).upper()
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
    return rng.pick("2345678") + rng.scramble(value[1:] + "0" * padding)


def match_mention_format(spelling: str, kind: str, value: str, surrogate: str) -> str:
    """Format the surrogate to match the mention's case, or its separators, country code and digit script."""
    if kind in (*NAME_KINDS, "email", "ip", "ipv6"):
        if spelling.isupper():
            return surrogate.upper()
        return surrogate.title() if kind in NAME_KINDS else surrogate
    characters = list(spelling)
    positions = [i for i, character in enumerate(spelling) if character.isalnum()][
        -len(value) :
    ]
    for i, new in zip(positions, surrogate):
        old = spelling[i]
        characters[i] = chr(ord(old) - int(old) + int(new)) if old.isdecimal() else new
    return "".join(characters) + surrogate[len(value) :]
