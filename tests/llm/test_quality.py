import random

from crossfoot.llm import quality, queries
from tests.llm import plain
from tests.llm.corpus import (
    document,
    create_documents_df,
    make_documents,
    generate_text,
    write_documents,
)
from tests.support import assert_rows_equal, stored_rows


def test_counts_match_reference_implementation(spark, documents, tmp_path):
    rng = random.Random(4)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "b\n", "# "], k=size))
        for size in [*range(14), *[40] * 40]
    ]
    rows = documents + make_documents(repetitive_texts)
    verdicts = queries.quality_verdicts(
        spark, write_documents(tmp_path, rows)
    ).collect()
    assert_rows_equal(
        [row[:7] for row in verdicts],
        [(row["doc_id"], *plain.base_counts(row["text"])) for row in rows],
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_each_rule_flags_only_its_target_defect(spark):
    # Clean prose and deliberately corrupted variants.
    clean_text = generate_text(1, 120)
    lines = clean_text.split("\n")
    cases = {
        clean_text: [],
        generate_text(2, 10): [],
        generate_text(2, 9): ["too_short"],
        f"{generate_text(3, 40)} a b c d e a b c d e": [],
        f"{generate_text(3, 39)} a b c d e a b c d e": ["repeated_words"],
        clean_text.replace("a", "a" * 30): ["long_words"],
        " ".join(
            f"{first}{second} of" for first in "bcdfghjklm" for second in "aeiouy"
        ): ["short_words"],
        clean_text.replace(" the ", "### the "): ["symbols"],
        f"{clean_text} {' '.join(map(str, range(100, 140)))}": ["letterless_words"],
        f"{clean_text.upper()} the of and to in": ["capitals"],
        " ".join(word for word in clean_text.split() if len(word) > 3): ["stop_words"],
        "\nmenu\n".join(lines) + "\nmenu": ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["ellipsis_lines"],
    }
    verdicts = quality.apply_rules(
        create_documents_df(spark, make_documents(cases))
    ).collect()
    assert [(row.broken_rules, row.kept) for row in verdicts] == [
        (violations, not violations) for violations in cases.values()
    ]


def test_rules_apply_regardless_of_length_and_tolerate_minor_noise(spark):
    numeric_texts = [
        " ".join(map(str, range(100, 100 + count))) for count in (10, 49, 50)
    ]
    texts = [
        *numeric_texts,
        f"{generate_text(1, 8)} 17 30 2024",
        f"- {generate_text(2, 11)}...",
    ]
    verdicts = quality.apply_rules(
        create_documents_df(spark, make_documents(texts))
    ).collect()
    assert [row.broken_rules for row in verdicts] == [["letterless_words"]] * 3 + [
        [],
        [],
    ]


def test_clean_prose_passes_in_other_scripts_and_languages(spark):
    # Synthetic words in three scripts, with none from the stop word lists.
    latin = " ".join(word for word in generate_text(1, 120).split() if len(word) > 3)
    cyrillic, chinese = (
        latin.translate({ord("a") + i: base_codepoint + i for i in range(26)})
        for base_codepoint in (0x430, 0x4E00)
    )
    unspaced = "\n".join(
        chinese[i : i + 40].replace(" ", "") for i in range(0, len(chinese), 40)
    )
    cases = [
        (cyrillic, None),
        (cyrillic, "en"),
        (unspaced, "zh"),
        (latin, "fi"),
        (latin, "en"),
        (latin, None),
    ]
    verdicts = quality.apply_rules(
        create_documents_df(spark, [document(1, *case) for case in cases])
    ).collect()
    assert [row.broken_rules for row in verdicts] == [[]] * 4 + [["stop_words"]] * 2


def test_applies_custom_rule_thresholds(spark):
    docs_df = create_documents_df(
        spark, make_documents(["one two", "one two three", None])
    )
    verdicts_df = quality.apply_rules(
        docs_df, [quality.Rule("too_long", "n_words", at_most=2)]
    )
    assert [row.kept for row in verdicts_df.collect()] == [True, False, True]


def test_verdicts_agree_with_quality_labels(spark, medium_dir):
    is_high_quality = {
        row["doc_id"]: row["quality"] == 1 for row in stored_rows(medium_dir, "labels")
    }
    verdicts = [
        row
        for row in queries.quality_verdicts(spark, medium_dir).collect()
        if row.doc_id in is_high_quality
    ]
    assert all(
        row.kept
        for row in verdicts
        if is_high_quality[row.doc_id] and not row.base_failed
    )
    low_quality_kept_flags = [
        row.kept for row in verdicts if not is_high_quality[row.doc_id]
    ]
    assert sum(low_quality_kept_flags) <= 0.05 * len(low_quality_kept_flags)
