"""Tests for graph algorithms and fuzzy name matching against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import pytest

from crossfoot.operators.graphs import connected_components, aggregate_subtrees
from crossfoot.plans import currencies, quality
from crossfoot.sources.feeds import FEEDS, TABLE_NAMES
from tests.support import alias, assert_rows_equal, line, stored_rows


def find_connected_components(edges) -> dict:
    components = {}
    for left, right in edges:
        if left != right:
            merged = components.get(left, {left}) | components.get(right, {right})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def normalise_text(text: str) -> str:
    text = text.lower().replace("\N{ARABIC LETTER FARSI YEH}", "\N{ARABIC LETTER YEH}")
    text = text.replace("\N{ARABIC LETTER KEHEH}", "\N{ARABIC LETTER KAF}").replace(
        "\N{ZERO WIDTH NON-JOINER}", ""
    )
    return "".join(text.split())


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(1_000, 2_000), 150)
    edges = [
        *itertools.pairwise(path),
        *((2_500, leaf) for leaf in range(2_400, 2_600)),
        (-1, -1),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_rows_equal(result_df, find_connected_components(edges).items())


def make_chain_edges(*nodes) -> dict:
    return dict(itertools.pairwise(nodes))


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param({1: None, 2: 2, 3: 2}, id="own parent"),
        pytest.param(make_chain_edges(*range(70), None), id="long chain"),
        pytest.param(make_chain_edges(*range(40), 0), id="long cycle"),
        pytest.param(
            make_chain_edges(*range(20), 12) | make_chain_edges(*range(50, 20, -1), 24),
            id="tails into cycles of 8 and 4",
        ),
        pytest.param(
            dict(
                enumerate(random.Random(8).choices([*range(150), *[None] * 4], k=150))
            ),
            id="random",
        ),
    ],
)
def test_aggregate_subtrees_counts_each_node_once(spark, parents):
    sizes, totals = Counter(), Counter()
    for start in parents:
        node, visited = start, set()
        while node is not None and node not in visited:
            visited.add(node)
            sizes[node] += 1
            totals[node] += start * start
            node = parents[node]
    rows = [(node, parent, node * node) for node, parent in parents.items()]
    result_df = aggregate_subtrees(
        spark.createDataFrame(rows, "node bigint, parent bigint, value bigint")
    )
    assert_rows_equal(
        result_df, [(node, node * node, sizes[node], totals[node]) for node in parents]
    )


@pytest.fixture
def near_names_dir(warehouse):
    """Build a warehouse whose names and labels use a small alphabet, so that many are one edit apart."""
    rng = random.Random(6)
    alphabet = [
        "a",
        "a",
        "A",
        "b",
        " ",
        "\N{ARABIC LETTER FARSI YEH}",
        "\N{ARABIC LETTER YEH}",
        "\N{GRINNING FACE}",
    ]

    def make_strings(count: int, min_length: int, max_length: int) -> list[str]:
        return [
            "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
            for _ in range(count)
        ]

    names = [
        *make_strings(250, 4, 8),
        None,
        "",
        *["same name"] * 40,
        "x" * 900 + "y" + "x" * 900,
        "x" * 1_800,
    ]
    return warehouse(
        companies=[
            {"company_code": code, "company_name": name}
            for code, name in enumerate(names, -5)
        ],
        direct_invoices=[
            line(currency_label=label)
            for label in [*make_strings(300, 0, 6), None, "a" * 5_000]
        ],
        currency_aliases=[
            alias(label, str(code))
            for code, label in enumerate(sorted(set(make_strings(12, 1, 4))))
        ],
    )


@pytest.fixture(params=["medium_dir", "near_names_dir"])
def names_dir(request):
    return request.getfixturevalue(request.param)


def test_company_clusters_match_pairwise_comparison(spark, names_dir):
    names = {
        row["company_code"]: normalise_text(row["company_name"] or "")
        for row in stored_rows(names_dir, "companies")
    }
    pairs = itertools.combinations(
        [code for code, name in names.items() if len(name) >= 5], 2
    )
    clusters = find_connected_components(
        (a, b) for a, b in pairs if within_one_edit(names[a], names[b])
    )
    sizes = Counter(clusters.values())
    assert max(sizes.values()) > 2
    expected = [(code, cluster, sizes[cluster]) for code, cluster in clusters.items()]
    assert_rows_equal(quality.duplicate_company_clusters(spark, names_dir), expected)


def test_alias_suggestions_match_pairwise_comparison(spark, names_dir):
    codes = {
        row["currency_label"]: row["currency_code"]
        for row in stored_rows(names_dir, "currency_aliases")
    }
    label_counts = Counter(
        row["currency_label"]
        for feed in FEEDS
        for row in stored_rows(names_dir, TABLE_NAMES[feed])
    )
    expected = []
    for label in label_counts.keys() - codes.keys() - {None}:
        normalised = normalise_text(label)
        candidates = [
            (int(normalised != normalise_text(known)), known)
            for known in codes
            if within_one_edit(normalised, normalise_text(known))
        ]
        distance, known = min(candidates, default=(None, None))
        expected.append((label, label_counts[label], known, codes.get(known), distance))
    assert_rows_equal(currencies.alias_suggestions(spark, names_dir), expected)
