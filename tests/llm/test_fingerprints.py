import math

import pytest
from pyspark.sql.functions import array_repeat, lit, repeat

from crossfoot.llm import fingerprints
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    create_documents_df,
    make_documents,
    generate_text,
)


def of(text: str | None):
    return fingerprints.fingerprint(lit(text).cast("string"))


def test_fingerprints_match_iff_paragraph_multisets_match(spark, documents):
    rows = documents + make_documents(
        ["a\nb\nb", "b\na\n\nb\n", "a\nb", "a\na\nb", "ab"]
    )
    fingerprinted_rows = fingerprints.with_fingerprint(
        create_documents_df(spark, rows)
    ).collect()
    pairs = {
        (tuple(sorted(filter(None, (row.text or "").split("\n")))), row.fingerprint)
        for row in fingerprinted_rows
    }
    assert len(fingerprinted_rows) == len(rows)
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert set(dict(pairs)[()]) == {"0"}


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    repeated_paragraphs = array_repeat(lit("x"), 40_000)
    identities = [
        fingerprints.insert(of("a\nb"), lit(["c", "a", None])) == of("a\na\nb\nc"),
        fingerprints.delete(of("a\nb\nc"), lit(["b"])) == of("c\na"),
        fingerprints.insert(
            fingerprints.delete(of("a"), repeated_paragraphs), repeated_paragraphs
        )
        == of("a"),
        fingerprints.insert(of("a"), lit(None)) == of("a"),
        fingerprints.insert(lit(None).cast("string"), lit(["a"])).isNull(),
    ]
    assert all(
        spark.range(1)
        .select(*(check.alias(str(i)) for i, check in enumerate(identities)))
        .first()
    )


def test_similarity_estimates_paragraph_overlap(spark):
    lines = generate_text(1, 12 * 2_400).split("\n")
    pairs = [
        (
            shift,
            "\n".join(lines[start : start + 20]),
            "\n".join(lines[start + shift : start + shift + 20]),
        )
        for shift in (0, 4, 10, 20)
        for start in range(0, 2_000, 40)
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (-1, None, "a"), (-2, None, "")], "shift int, one string, other string"
    )
    similarity = fingerprints.fingerprint_similarity(
        fingerprints.fingerprint(pairs_df.one), fingerprints.fingerprint(pairs_df.other)
    )
    means = dict(
        pairs_df.withColumn("near", similarity).groupBy("shift").avg("near").collect()
    )
    assert means == pytest.approx(
        {-2: 1, -1: 0, 0: 1, 4: 0.8, 10: 0.5, 20: 0}, abs=0.08
    )


def test_group_fingerprint_matches_fingerprint_of_combined_paragraphs(spark):
    rows = [
        document(1, "a\nb"),
        document(2, "b"),
        document(3, None),
        document(4, "b\nb\na", source=None),
    ]
    by_source = dict(
        fingerprints.aggregate_fingerprints(
            fingerprints.with_fingerprint(create_documents_df(spark, rows)), "source"
        ).collect()
    )
    assert (
        by_source["web"]
        == by_source[None]
        == spark.range(1).select(of("a\nb\nb").alias("whole")).first()[0]
    )


def test_fingerprint_and_similarity_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(1, length) for length in (12, 120, 240))]
    fingerprinted_df = fingerprints.with_fingerprint(
        create_documents_df(spark, make_documents(texts))
    )
    actual_df = fingerprinted_df.select(
        "fingerprint",
        fingerprints.fingerprint_similarity(
            fingerprinted_df.fingerprint, of(generate_text(1, 180))
        ).alias("near"),
    )
    lane_counts = fingerprints.UNIFORM_LANES, fingerprints.SIGN_LANES
    query_signs = plain.compute_fingerprint_vector(generate_text(1, 180), *lane_counts)[
        lane_counts[0] :
    ]
    for text, row in zip(texts, actual_df.collect()):
        lanes = plain.compute_fingerprint_vector(text, *lane_counts)
        signs = lanes[lane_counts[0] :]
        cosine = math.sumprod(signs, query_signs) / (
            math.hypot(*signs) * math.hypot(*query_signs) or 1
        )
        assert row.fingerprint == "".join(f"{lane % 2**32:08X}" for lane in lanes)
        assert row.near == pytest.approx(max(cosine, 0))


def test_many_duplicate_lines_do_not_overflow(spark):
    left, right = (
        fingerprints.fingerprint(repeat(lit("x\n"), count))
        for count in (65_536, 33_000)
    )
    checks = (left != of("")).alias("differs"), fingerprints.fingerprint_similarity(
        left, right
    ).alias("near")
    assert tuple(spark.range(1).select(*checks).first()) == (
        True,
        pytest.approx(1, abs=0.001),
    )
