import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crossfoot.llm import queries
from crossfoot.llm.jaccard.join import find_near_duplicates
from crossfoot.llm.jaccard.regions import metric_join, pivot_distances, voronoi_cells
from crossfoot.llm.jaccard.sets import SetIndex
from tests.llm import plain
from tests.llm.corpus import (
    generate_near_duplicates,
    create_documents_df,
    make_documents,
    generate_text,
    write_documents,
)
from tests.support import assert_rows_equal

SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


def as_arrays(sets: list[set[int]]) -> list[np.ndarray]:
    return [np.array(sorted(members), np.uint64) for members in sets]


def test_components_match_all_pairs_reference(spark, documents, tmp_path):
    words = [f"w{i}" for i in range(104)]
    boundary_texts = [" ".join(words[:size]) for size in (104, 79, 60)]
    short_texts = ["One two", "one\tTWO ", "one two three", "Ä b", "ä b"]
    rows = (
        documents + make_documents([*[None] * 200, *boundary_texts, *short_texts])[200:]
    )
    actual = queries.near_duplicate_components(
        spark, write_documents(tmp_path, rows)
    ).collect()
    assert_rows_equal(
        actual,
        plain.find_connected_components([(row["doc_id"], row["text"]) for row in rows]),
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


@pytest.mark.parametrize("percent", [75, 40])
def test_splitting_and_tiling_regions_does_not_drop_or_duplicate_edges(
    spark, without_broadcasts, percent
):
    common_prefix = generate_text(9, 200)
    texts = [
        text
        for seed, count in enumerate([150, 60, 20, 5])
        for text in generate_near_duplicates(seed, count)
    ]
    texts += [f"{common_prefix} {generate_text(100 + i, i)}" for i in range(60)] + [
        generate_text(8, 30)
    ] * 150
    docs_df = create_documents_df(spark, make_documents(texts)).repartition(5)
    joined_rows = find_near_duplicates(
        docs_df, percent=percent, task_shingles=8_000
    ).collect()
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.n_links)
        for row in joined_rows
    ]
    assert_rows_equal(
        actual, plain.find_connected_components(list(enumerate(texts)), percent)
    )
    assert all(row.is_first == (row.doc_id == row.component_id) for row in joined_rows)


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(spark):
    rows = [
        (0, i, 2, 100, np.array([*range(99), 100 + i], np.uint64).tobytes())
        for i in range(2_000)
    ]
    sets_df = spark.createDataFrame(
        rows,
        "neighbourhood long, row long, copies long, n_shingles long, shingles binary",
    )
    assert_rows_equal(
        metric_join(sets_df, 75, task_shingles=10_000),
        [(i, 0, 2 * 1_999) for i in range(2_000)],
    )


def test_region_with_many_small_sets_is_split_across_tiles(spark):
    rng = np.random.default_rng(2)
    sets = [
        {*rng.choice(24, rng.integers(18, 25), replace=False).tolist(), 100 + i}
        for i in range(1_200)
    ]
    rows = [
        (0, i, 1, len(shingles), shingles.tobytes())
        for i, shingles in enumerate(as_arrays(sets))
    ]
    sets_df = spark.createDataFrame(
        rows,
        "neighbourhood long, row long, copies long, n_shingles long, shingles binary",
    )
    joined_rows = (
        metric_join(sets_df, 75)
        .groupBy("row")
        .agg(F.sum("links"), F.count("*"))
        .orderBy("row")
        .collect()
    )
    expected = [
        sum(4 * len(left & right) >= 3 * len(left | right) for right in sets) - 1
        for left in sets
    ]
    assert [degree for _, degree, _ in joined_rows] == expected
    assert min(num_tiles for *_, num_tiles in joined_rows) > 2


@settings(deadline=None)
@given(SETS, SETS)
def test_index_returns_exact_intersection_and_union_sizes(sets, probes):
    index = SetIndex(as_arrays(sets))
    for probe, array in zip(probes, as_arrays(probes)):
        assert list(zip(*index.overlaps(array))) == [
            (len(probe & other), len(probe | other)) for other in sets
        ]


@settings(deadline=None)
@given(SETS, SETS, st.sampled_from([0.1, 0.25, 0.6]))
def test_window_covers_cell_of_every_neighbour_within_radius(sets, pivots, radius):
    assigned_cells, windows = voronoi_cells(
        pivot_distances(as_arrays(sets), as_arrays(pivots)), radius
    )
    for left, window in zip(sets, windows):
        for right, cell in zip(sets, assigned_cells):
            assert (
                window[cell].all() or 1 - len(left & right) / len(left | right) > radius
            )


def test_threshold_must_be_positive(spark):
    with pytest.raises(ValueError, match="percent"):
        find_near_duplicates(create_documents_df(spark, []), percent=0)
