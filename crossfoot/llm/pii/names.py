"""Detect person names in a single text.

A title or known given name is a *cue*: the capitalised words, initials and particles after it always count as a name.
Two consecutive capitalised words without a cue are a candidate *pair*, which must be confirmed by corpus statistics.
"""

from itertools import pairwise
from typing import NamedTuple

import regex

from crossfoot.llm.pii.entities import Mention

GIVEN_NAME, SURNAME, INITIAL = NAME_KINDS = ("given_name", "surname", "initial")

# Common given names by script and gender, excluding those that are also common words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Maria Laura Julia Sophie Emma
        Ursula Monika Petra Sabine Nathalie Isabelle Sylvie Françoise Carmen Lucía Dolores Fatima Zahra Maryam
        """.split(),
    (
        "latin",
        "male",
    ): """
        James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Peter Paul George Kevin
        Wolfgang Klaus Jürgen Stefan Philippe Jacques Pierre François José Javier Carlos Mohammad Reza Hossein
        """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Сергей Дмитрий Андрей Алексей Иван Михаил Николай Владимир Павел".split(),
    ("greek", "female"): "Μαρία Ελένη Κατερίνα Βασιλική Σοφία Αγγελική".split(),
    ("greek", "male"): "Γιώργος Δημήτρης Κώστας Γιάννης Νίκος Παναγιώτης".split(),
    ("arabic", "female"): "فاطمه زهرا مریم زینب سارا معصومه سمیرا لیلا".split(),
    ("arabic", "male"): "محمد علی حسین رضا مهدی احمد عباس محسن".split(),
}
GIVEN_NAME_LOOKUP = {
    name.lower(): group for group, names in GIVEN_NAMES.items() for name in names
}
# Titles and phrases that precede a name, by the gender they imply.
TITLES = {
    "female": "Mrs, Ms, Miss, Dame, Frau, Mme, Mlle, Madame, Sra, Señora, госпожа, خانم".split(
        ", "
    ),
    "male": "Mr, Sir, Herr, Herrn, Monsieur, Señor, господин, آقای".split(", "),
    None: "Dr, Doctor, Prof, Professor, My name is, my name is, دکتر, مهندس".split(
        ", "
    ),
}
# Titles whose trailing full stop does not end the sentence.
_ABBREVIATED_TITLES = ("Mr", "Mrs", "Ms", "Mme", "Mlle", "Sra", "Dr", "Prof")
# Surname particles, longest first. Only the unambiguous ones are rare enough in prose to match without a cue.
_UNAMBIGUOUS_PARTICLES = "van der|van den|van de|van|ibn"
_PARTICLES = (
    f"{_UNAMBIGUOUS_PARTICLES}|von der|de la|della|von|del|dos|bin|ter|de|di|da|du"
)
# Words that are often capitalised next to a name but are not part of it.
_FUNCTION_WORDS = """
    A An The And But Or If As At By For From In Of On To With I He She It We You They This That His Her Our My
    Is Was Are Has Had When Then Dear Hello Hi Thanks Please Ask Call Contact Today Yesterday Tomorrow
    Der Die Das Und Le La Les Et El Y Jr Sr
    """.split()
# Words that mark a run of capitalised words as a place, organisation or document name.
_NON_PERSON_WORDS = frozenset("""
    New San Santa Saint Los Las North South East West United Street Road Avenue Square River Lake Island City County
    Inc Ltd Corp Corporation Company Group Bank Foundation University College School Institute Ministry Department
    License Licence Commons Software Version Policy Terms Rights
    """.split())
# Persian has no capital letters, but most Persian surnames end in one of these suffixes.
_PERSIAN_SUFFIXES = "ی|ي|زاده|پور|نژاد|یان|فر"


def _build_alternation(words) -> str:
    return "|".join(
        sorted({form for word in words for form in (word, word.upper())}, reverse=True)
    )


_GENDER_BY_TITLE = {
    title.lower(): gender for gender, titles in TITLES.items() for title in titles
}
_TITLE = _build_alternation(title for titles in TITLES.values() for title in titles)
_GIVEN = _build_alternation(name for names in GIVEN_NAMES.values() for name in names)
_SPACE = r"[ \xa0]"
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"
_ANY_CASE = rf"(?:{_CAPITALISED}|\p{{Lu}}{{2,}}+|[\p{{Arabic}}&&\pL]++)\b"
_NOT_FUNCTION_WORD_OR_TITLE = (
    rf"(?!(?:{_build_alternation(_FUNCTION_WORDS)}|{_TITLE})\b)"
)
_NAME_PREFIX = rf"(?:(?P<initial>\p{{Lu}})\. ?|(?:{_PARTICLES}) |[ae]l-){{0,3}}"
_PART = rf"{_NAME_PREFIX}{_NOT_FUNCTION_WORD_OR_TITLE}(?P<word>{_ANY_CASE})"
_NEXT_NAME_PART = (
    rf"{_SPACE}{_PART}(?<=[^\p{{Arabic}}]|\b(?:{_GIVEN})|\pL\pL(?:{_PERSIAN_SUFFIXES}))"
)

_TITLE_END = rf"(?:(?<={_build_alternation(_ABBREVIATED_TITLES)})\.\s{{0,2}}|{_SPACE})"
_TITLED_NAME = (
    rf"(?:(?P<title>{_TITLE}){_TITLE_END}){{1,3}}{_PART}(?:{_NEXT_NAME_PART}){{0,3}}"
)
_CUED_NAME_RE = regex.compile(
    rf"\b(?:{_TITLED_NAME}|(?P<word>{_GIVEN})(?:{_NEXT_NAME_PART}){{1,3}})", regex.V1
)
_NEXT_CAPITALISED_WORD = rf"{_SPACE}(?:(?P<initial>\p{{Lu}})\. ?|(?:{_UNAMBIGUOUS_PARTICLES}) ){{0,2}}(?P<word>{_CAPITALISED})\b"
_CAPITALISED_RUN_RE = regex.compile(
    rf"\b(?P<word>{_CAPITALISED})(?:{_NEXT_CAPITALISED_WORD}){{1,7}}"
)
_NAME_LIKE_RE = regex.compile(rf"\b{_ANY_CASE}", regex.V1)
_NON_NAME_WORDS = frozenset(map(str.lower, _FUNCTION_WORDS)) | _GENDER_BY_TITLE.keys()

# RE2 prefilter: a text that does not match contains no detectable name.
HINT = rf"(?:{_TITLE}|{_GIVEN})(?:\.|{_SPACE})|\p{{Lu}}\p{{Ll}}+{_SPACE}(?:\p{{Lu}}|(?:{_UNAMBIGUOUS_PARTICLES}) )"


class NameCandidates(NamedTuple):
    """A text's candidate name ``mentions``, and the word ``pairs`` that the unconfirmed ones depend on."""

    mentions: list[Mention]
    pairs: list[tuple[str, str]]


def _extract_initials(
    match: "regex.Match", start: int, end: int, depends_on: str | None
) -> list[Mention]:
    initials = zip(match.spans("initial"), match.captures("initial"))
    in_range = ((span, letter) for span, letter in initials if start <= span[0] < end)
    return [
        Mention(*span, INITIAL, letter.lower(), letter, None, depends_on)
        for span, letter in in_range
    ]


def find_names(text: str) -> NameCandidates:
    """Find the words of each name, along with their other non-lowercase occurrences in the text.

    The last word of a name is treated as the surname. The other words take their gender from the title, if any.
    """
    roles, pairs, initials = {}, {}, []
    for name_match in _CUED_NAME_RE.finditer(text):
        *given_names, surname = map(str.lower, name_match.captures("word"))
        gender = next(
            filter(
                None,
                (
                    _GENDER_BY_TITLE.get(title.lower())
                    for title in name_match.captures("title")
                ),
            ),
            None,
        )
        roles |= {
            word: (GIVEN_NAME, gender, None)
            for word in given_names
            if gender or word not in roles
        }
        roles.setdefault(surname, (SURNAME, None, None))
        initials += _extract_initials(name_match, *name_match.span(), None)
    confirmed_starts = {mention.start for mention in initials}
    for run in _CAPITALISED_RUN_RE.finditer(text):
        if _NON_PERSON_WORDS.isdisjoint(words := run.captures("word")):
            bigrams = list(pairwise(zip(map(str.lower, words), run.starts("word"))))
            for (first, start), (second, end) in reversed(bigrams):
                if first != second and _NON_NAME_WORDS.isdisjoint((first, second)):
                    roles.setdefault(first, (GIVEN_NAME, None, first))
                    roles.setdefault(second, (SURNAME, None, second))
                    if roles[first][-1] or roles[second][-1]:
                        pairs[first, second] = None
                        initials += [
                            m
                            for m in _extract_initials(run, start, end, second)
                            if m.start not in confirmed_starts
                        ]

    def to_mention(match: regex.Match) -> Mention:
        kind, gender, depends_on = roles[match[0].lower()]
        return Mention(
            *match.span(), kind, match[0].lower(), match[0], gender, depends_on
        )

    mentions = (
        [
            to_mention(match)
            for match in _NAME_LIKE_RE.finditer(text)
            if match[0].lower() in roles
        ]
        if roles
        else []
    )
    return NameCandidates(mentions + initials, list(pairs))
