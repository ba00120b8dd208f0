import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.llm import queries
from crossfoot.llm.minhash import sketches, spanning
from crossfoot.llm.minhash.dedup import JaccardSimilarity, deduplicate
from tests.llm import plain
from tests.llm.corpus import (
    generate_near_duplicates,
    create_documents_df,
    make_documents,
    generate_text,
    write_documents,
)
from tests.support import assert_rows_equal

SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=10)


def payload(members) -> bytes:
    return JaccardSimilarity.payload(len(members), np.array(sorted(members), np.uint64))


def expected_rows(docs: list[tuple], threshold_pct: int = 85) -> list[tuple]:
    return [
        (doc_id, size, component_id, doc_id == component_id)
        for doc_id, size, component_id, _ in plain.find_connected_components(
            docs, threshold_pct
        )
    ]


def test_components_match_all_pairs_reference(spark, documents, tmp_path):
    words = [f"w{i}" for i in range(104)]
    boundary_texts = [" ".join(words[:size]) for size in (104, 89, 76)]
    short_texts = ["One two", "one\tTWO ", "one two three", "Ä b", "ä b"]
    rows = (
        documents + make_documents([*[None] * 200, *boundary_texts, *short_texts])[200:]
    )
    actual = queries.minhash_components(
        spark, write_documents(tmp_path, rows)
    ).collect()
    assert_rows_equal(
        actual, expected_rows([(row["doc_id"], row["text"]) for row in rows])
    )
    component_by_doc_id = {row.doc_id: row.component_id for row in actual}
    assert [component_by_doc_id[doc_id] for doc_id in range(200, 208)] == [
        200,
        200,
        202,
        203,
        203,
        205,
        206,
        207,
    ]


def test_multi_block_buckets_and_clusters_preserve_connectivity(
    spark, without_broadcasts
):
    texts = [
        text
        for seed, count in enumerate([200, 60, 5])
        for text in generate_near_duplicates(seed, count)
    ]
    texts += [
        f"{generate_text(9, 200)} {generate_text(100 + i, i)}" for i in range(60)
    ] + [generate_text(8, 30)] * 150
    actual_df = deduplicate(
        create_documents_df(spark, make_documents(texts)).repartition(5),
        block_members=6,
    )
    assert_rows_equal(
        actual_df.select("doc_id", "n_shingles", "component_id", "kept"),
        expected_rows(list(enumerate(texts))),
    )


def test_large_near_duplicate_group_skips_tiling(spark):
    rows = [(0, i, payload([*range(99), 100 + i])) for i in range(2_000)]
    members_df = spark.createDataFrame(rows, "group long, row long, payload binary")
    edges = spanning.spanning_edges(members_df, JaccardSimilarity(85)).collect()
    assert (
        len({edge.anchor for edge in edges}) == 1
        and len({edge.row for edge in edges}) == 1_999
    )
    assert len(edges) < 1.3 * len(rows)


@pytest.mark.parametrize("shared", [1_000, 950, 850, 600, 0])
def test_odd_sketches_estimate_high_similarities_accurately(shared):
    num_exclusive = (1_000 - shared) // 2
    similarity = shared / 1_000
    unions = np.random.default_rng(shared).integers(0, 2**64, (300, 1_000), np.uint64)
    left = sketches.compute_signatures(unions[:, num_exclusive:])
    right = sketches.compute_signatures(unions[:, : 1_000 - num_exclusive])
    estimates = sketches.estimated_similarity(
        sketches.odd_sketches(left), sketches.odd_sketches(right)
    )
    assert estimates.mean() == pytest.approx(
        similarity, abs=0.03 * (1 - similarity) + 0.002
    )
    assert estimates.std() <= 0.003 + 0.07 * (1 - similarity) ** 0.5
    assert (
        estimates >= sketches.min_similarity_estimate(0.85)
    ).mean() == pytest.approx(float(similarity >= 0.85), abs=0.01)

    width = sketches.band_width(0.85)
    band_matches = sketches.band_keys(left, width) == sketches.band_keys(right, width)
    assert band_matches.mean() == pytest.approx(similarity**width, abs=0.02)


@settings(deadline=None)
@given(SETS, SETS, st.sampled_from([50, 85, 100]))
def test_verification_is_exact_with_and_without_common_pivot_shingles(
    sets, pivots, threshold_pct
):
    jaccard = JaccardSimilarity(threshold_pct)
    payloads = list(map(payload, sets))
    expected = [
        [100 * len(a & b) >= threshold_pct * len(a | b) for b in sets[:i]]
        for i, a in enumerate(sets)
    ][1:]
    for variant in (payloads, jaccard.shortened(payloads, list(map(payload, pivots)))):
        assert [mask.tolist() for mask in jaccard.links(variant)] == expected


def test_rejects_threshold_below_minimum(spark):
    with pytest.raises(ValueError, match="percent"):
        deduplicate(create_documents_df(spark, []), percent=49)
