import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from crossfoot.llm import queries
from crossfoot.llm.alignment import links
from crossfoot.llm.alignment.aligner import Aligner
from crossfoot.llm.alignment.perfect_hash import PerfectHash
from crossfoot.llm.vocabularies import vocabulary_path
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_documents,
    generate_text,
    write_documents,
)
from tests.support import assert_rows_equal

KEYS = st.lists(st.integers(-(2**63), 2**63 - 1), max_size=300)


@pytest.fixture(scope="module")
def aligner() -> Aligner:
    return Aligner(*map(vocabulary_path, queries.ALIGNED_VOCABULARIES))


def test_alignment_matches_full_text_reference(spark, documents, tmp_path):
    rng = random.Random(13)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "a",
        "The",
        "'s",
        "1",
        ".",
        "é",
        "中",
        "😀",
        "\u00a0",
        "\u2003",
        "\x1f",
        "<s>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(600)
    ]
    rows = documents + make_documents([*random_texts, "中文" * 20_000, "a ▁ b"])
    expected = plain.summarize_alignments(
        plain.compute_token_groups([row["text"] for row in rows])
    )
    actual_df = queries.tokenizer_alignment(spark, write_documents(tmp_path, rows))
    assert_rows_equal(
        actual_df, [(row["doc_id"], *metrics) for row, metrics in zip(rows, expected)]
    )
    assert expected[-1] == (0, 0, 0, 0, 0, 0, "")
    assert [dtype for _, dtype in actual_df.dtypes] == ["bigint"] * 7 + ["string"]


def test_tree_aggregation_sums_counts_across_partitions(spark, aligner, monkeypatch):
    monkeypatch.setattr(links, "_FAN_IN", 2)
    texts = [generate_text(i % 9, 30) for i in range(30)]
    counts = links.count_links(
        create_documents_df(spark, make_documents(texts)).repartition(5), aligner
    )
    expected = Counter(
        (a[-1], b[-1])
        for groups in plain.compute_token_groups(texts)
        for a, b in groups
    )
    assert_rows_equal(
        counts.table(spark).drop("is_best"),
        [(*pair, count) for pair, count in expected.items()],
    )
    assert len(expected) < aligner.most_pairs


def test_tied_pairs_are_both_best_and_unseen_pairs_have_zero_count(spark, aligner):
    texts = ["1", "21", "zebra", None]
    alignments = plain.compute_token_groups(texts)
    assert (
        alignments[0][-1][0] != alignments[1][-1][0]
        and alignments[0][-1][1][-1] == alignments[1][-1][1][-1]
    )
    counts = links.count_links(
        create_documents_df(spark, make_documents(texts[:2])), aligner
    )
    aligned_df = links.align(
        create_documents_df(spark, make_documents(texts)), aligner, counts
    )
    rows = aligned_df.select(
        "n_best", "count_sum", links.parse_groups(aligned_df.groups)
    ).collect()
    assert [tuple(row) for row in rows] == [
        (count, count, groups) for count, groups in zip([1, 1, 0, 0], alignments)
    ]


def test_windows_preserve_all_texts_in_order(aligner, monkeypatch):
    monkeypatch.setattr("crossfoot.llm.alignment.aligner._WINDOW_BYTES", 60)
    texts = [text or "" for text in EDGE_CASE_TEXTS if "▁" not in (text or "")]
    windows = list(aligner.windows(pa.array([text]) for text in texts))
    lengths = [
        window.pieces["n_a"].to_numpy()[rows].sum()
        for window in windows
        for rows, _ in window.batches
    ]
    assert len(windows) > 3
    assert lengths == [
        sum(len(a) for a, _ in groups) for groups in plain.compute_token_groups(texts)
    ]


def test_fast_encoder_matches_reference_and_is_disabled_by_normalizer(
    aligner, tmp_path
):
    a_path, b_path = map(vocabulary_path, queries.ALIGNED_VOCABULARIES)
    tokenizer = Tokenizer.from_file(a_path)
    texts = [
        f" a{char}'s 1{char}'t .{char}'d {char}{char}  x\n\n{char}"
        for char in map(chr, range(0x530))
    ]
    assert list(map(aligner._quick_a.encode_ordinary, texts)) == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]

    tokenizer.normalizer = normalizers.NFC()
    tokenizer.save(f"{tmp_path}/normalising.json")
    assert Aligner(f"{tmp_path}/normalising.json", b_path)._quick_a is None


@settings(deadline=None)
@given(KEYS, KEYS)
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(keys, probe_keys):
    perfect_hash = PerfectHash(np.array(keys, np.int64))
    distinct_keys = np.array(list(set(keys)), np.int64)
    assert sorted(perfect_hash.places(distinct_keys)) == list(range(len(distinct_keys)))
    assert (
        perfect_hash.keys[perfect_hash.places(distinct_keys)] == distinct_keys
    ).all()
    assert (
        perfect_hash.places(np.array(list(set(probe_keys) - set(keys)), np.int64)) == -1
    ).all()
