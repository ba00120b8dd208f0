"""Document quality rules: declarative thresholds compiled into a single projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from crossfoot.functions.evaluation import let
from crossfoot.llm.frames import with_struct_fields
from crossfoot.llm.texts import WORD_PATTERN, text_or_empty, split_words

REPEAT_WINDOW = 5

# The most common function words of English, German, French and Spanish.
STOP_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or an
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als auch
    de la le et les en un du une que pour est par qui dans avec sur pas au
    el y los se del las por con no su una para es al lo
    """.split())
# Scripts written without spaces between words: Thai to Myanmar, Khmer, and Chinese and Japanese.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u109F\u1780-\u17FF\u3000-\u9FFF]"


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on ``count``, or on the ratio ``count / per``. Both name fields of :func:`text_counts`.

    Ratios are noisy in short texts, so they are smoothed by adding ``prior`` pseudo-counts of ``per`` at the ``usual``
    ratio. A ratio with a zero denominator passes. A rule with ``languages`` skips documents whose ``lang`` is
    non-null and not in that list.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")
    usual: float = 0
    prior: float = 0
    languages: tuple[str, ...] = ()

    def is_broken(self, counts: Column, lang: Column) -> Column:
        denominator = counts[self.per] + self.prior if self.per else lit(1)
        value = try_divide(counts[self.count] + self.prior * self.usual, denominator)
        out_of_bounds = coalesce(
            ~value.between(self.at_least, self.at_most), lit(False)
        )
        return (
            out_of_bounds & (lang.isNull() | lang.isin(*self.languages))
            if self.languages
            else out_of_bounds
        )


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.2),
)
# Based on Rae et al., "Scaling Language Models", 2021.
RULES = (
    *BASE_RULES,
    Rule("short_words", "word_chars", "n_words", at_least=3, usual=5, prior=10),
    Rule("long_words", "spaced_chars", "n_words", at_most=12, usual=5, prior=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("letterless_words", "n_letterless_words", "n_words", at_most=0.2, prior=10),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.4),
    Rule(
        "stop_words",
        "n_stop_words",
        "n_latin_words",
        at_least=0.03,
        usual=0.3,
        prior=6,
        languages=STOP_LANGUAGES,
    ),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, prior=1),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, prior=3),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Duplicates are found by sorting the n-grams' 64-bit hashes."""

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = sequence(lit(0), size(word_hashes) - REPEAT_WINDOW)
        return transform(
            starts,
            lambda start: xxhash64(
                *(word_hashes[start + i] for i in range(REPEAT_WINDOW))
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngram_hashes: Column) -> Column:
        indexed_ngrams = transform(
            ngram_hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
        return when(
            size(array_distinct(ngram_hashes)) == size(ngram_hashes), 0
        ).otherwise(n_repeated)

    word_hashes = transform(words, lambda word: xxhash64(word))
    return when(
        size(words) > REPEAT_WINDOW, let(let(word_hashes, hash_ngrams), count_repeats)
    ).otherwise(0)


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all counts that rules can reference.

    Lines are split on ``\\n`` and counted only if they contain a word. ``spaced_chars`` excludes scripts written
    without spaces, and ``n_latin_words`` counts words that start with an ASCII letter.
    """

    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def build_counts(words: Column, lines: Column) -> Column:
        word_chars = length(array_join(words, ""))
        fields = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "spaced_chars": word_chars
            - regexp_count(text, lit(_UNSPACED_SCRIPT_PATTERN)),
            "n_latin_words": count_if(
                words, lambda word: substring(word, 1, 1).isin(*ascii_letters)
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": count_if(words, lambda word: word.isin(stop_word_forms)),
            "n_letterless_words": count_if(
                words, lambda word: ~(word.between("a", "z") | word.rlike(r"\p{L}"))
            ),
            "n_bullet_lines": count_if(
                lines, lambda line: substring(ltrim(line), 1, 1).isin("-", "*", "•")
            ),
            "n_ellipsis_lines": count_if(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :func:`text_counts` fields, the failed rule names as ``broken_rules``, and ``kept`` (true if none fail).

    Rules apply regardless of text length. A null or empty text has all-zero counts and fails ``too_short``. The stop
    word ratio is measured against Latin words only, and is skipped if a ``lang`` column names a language the rule
    does not cover.
    """
    lang = col("lang") if "lang" in docs.columns else lit(None).cast("string")

    def evaluate_rules(counts: Column) -> Column:
        failures = array(
            *(when(rule.is_broken(counts, lang), rule.name) for rule in rules)
        ).cast("array<string>")
        return let(
            array_compact(failures),
            lambda names: counts.withField("broken_rules", names).withField(
                "kept", size(names) == 0
            ),
        )

    return with_struct_fields(
        docs, let(text_counts(text_or_empty(), stop_words), evaluate_rules)
    )
