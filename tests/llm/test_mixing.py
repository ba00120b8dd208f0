from collections import Counter
from itertools import cycle

import pytest

from crossfoot.llm import mixing, queries
from tests.llm import plain
from tests.llm.corpus import document, create_documents_df, generate_text
from tests.support import assert_rows_equal, stored_rows


def test_sources_meet_word_targets_regardless_of_row_order(spark, documents):
    source_sizes = Counter()
    for row in documents:
        source_sizes[row["source"]] += len(plain.words(row["text"]))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = plain.compute_word_targets(
        source_sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    assert any(target == 3 * source_sizes[source] for source, target in targets.items())

    input_dfs = create_documents_df(spark, documents), create_documents_df(
        spark, documents[::-1]
    ).repartition(3)
    mixes = [
        mixing.mix_sources(docs_df, mixing.cyclic_weights(5, 2, 1))
        for docs_df in input_dfs
    ]
    usage, reordered_usage = (mix.usage().collect() for mix in mixes)
    assert_rows_equal(usage, reordered_usage)
    assert_rows_equal([row[:5] for row in usage], [row.values() for row in documents])
    sampled_words = Counter()
    for row in usage:
        assert (row.size, row.source_size) == (
            len(plain.words(row.text)),
            source_sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert mixes[0].block_words == 2 and dict(sampled_words) == pytest.approx(
        targets, abs=4 * 2
    )


def test_sampled_slots_determine_words_per_document(spark, small_dir):
    docs = stored_rows(small_dir, "documents")
    source_sizes = Counter()
    for row in docs:
        source_sizes[row["source"]] += len(plain.words(row["text"]))
    targets = plain.compute_word_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle(queries.SOURCE_WEIGHTS)))
    )
    sampled_words = Counter(
        {
            row.doc_id: row.taken
            for row in queries.source_mix(spark, small_dir).collect()
        }
    )
    assert sampled_words == plain.count_sampled_words(docs, targets, block=1)
    assert all(
        sampled_words != plain.count_sampled_words(docs, targets, 1, ratio)
        for ratio in (0, 2**0.5 - 1)
    )


def test_block_size_scales_with_smallest_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_LEAST_BLOCKS", 50)
    docs = [document(i, generate_text(i, 100), source="ab"[i % 2]) for i in range(80)]
    mix = mixing.mix_sources(
        create_documents_df(spark, docs), mixing.weights_by_name({"a": 3, "b": 1})
    )
    sampled_words = Counter({row.doc_id: row.taken for row in mix.usage().collect()})
    assert mix.block_words == 40 and sampled_words == plain.count_sampled_words(
        docs, {"a": 6_000, "b": 2_000}, block=40
    )


def test_every_schedule_prefix_matches_target_shares(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_LEAST_BLOCKS", 50)
    rows = [
        document(i, generate_text(i, 20 + i % 50), source="abc"[i % 3])
        for i in range(300)
    ]
    shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    pieces_df = mixing.mix_sources(
        create_documents_df(spark, rows), mixing.weights_by_name(shares), block_words=16
    ).pieces
    slots = pieces_df.groupBy("slot", "source").sum("words").orderBy("slot").collect()
    assert len({row.slot for row in slots}) == len(slots)
    assert sum(words != 16 for _, _, words in slots) <= len(shares)
    slots_per_source = Counter()
    for count, (_, source, _) in enumerate(slots, start=1):
        slots_per_source[source] += 1
        assert all(
            abs(slots_per_source[name] - share * count) <= 4
            for name, share in shares.items()
        )


def test_whole_documents_caps_epochs_and_excludes_unweighted_sources(
    spark, without_broadcasts
):
    rows = [
        document(1, "a b", source="rare"),
        document(2, None, source="rare"),
        document(3, generate_text(1, 50), source=None),
    ]
    mixed_df = mixing.mix_sources(
        create_documents_df(spark, rows), mixing.weights_by_name({"rare": 1})
    ).whole_documents()
    assert_rows_equal(
        mixed_df.select("doc_id", "epoch", "slot", "position"),
        [(1, 0, 0, 0), (1, 1, 2, 0), (1, 2, 4, 0)],
    )
