"""All conversation turns in these tests are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from crossfoot.llm import queries
from crossfoot.llm.texts import word_count
from crossfoot.llm.trie import contraction
from crossfoot.llm.trie.prefixes import build_trie
from tests.llm import plain
from tests.support import assert_rows_equal, stored_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_by_conversation(rows) -> dict[int, list[tuple[str, str]]]:
    conversations = {}
    normalized_turns = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    sorted_turns = sorted(
        normalized_turns,
        key=lambda row: (row[1] is not None, row[1], row[2], plain.sha256(row[3])),
    )
    for conv_id, _, role, text in sorted_turns:
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def test_sample_conversations_match_reference_trie(spark, small_dir):
    rows = [row.values() for row in stored_rows(small_dir, "conversations")]
    actual_df = queries.conversation_prefixes(spark, small_dir)
    assert_rows_equal(actual_df, plain.trie(group_by_conversation(rows)))
    assert [data_type for _, data_type in actual_df.dtypes] == ["bigint"] * 7 + [
        "string"
    ]


def test_edge_case_turns_match_reference_trie(spark, without_broadcasts):
    rng = random.Random(12)
    turn_numbers = [None, None, -(2**63), -1, 0, 0, 1, 4_095, 4_096, 10**6, 2**63 - 1]
    texts = [None, "", "hi", "hi", "hi", "😀 é", "long " * 20_000]
    rows = [
        (
            conv_id * 997,
            rng.choice(turn_numbers),
            rng.choice([None, "", "user", "user"]),
            rng.choice(texts),
        )
        for conv_id in range(-40, 120)
        for _ in range(rng.randint(1, 6))
    ]
    rows += [*rows[:9], (None, 0, "user", "lost"), (1, 0, "ab", "c"), (2, 0, "a", "bc")]
    rows += [
        (conv_id, 0, "user", "same")
        for conv_id in (9, 10, 100, -5, -4_097, 2**63 - 1, -(2**63))
    ]
    conflicting_columns = dict.fromkeys(
        ["depth", "key", "node", "parent", "offset", "digest", "tokens", "stretch"],
        lit("mine"),
    )
    turns_df = (
        spark.createDataFrame(rows, TURN_SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(3)
    )
    conv_ids_df = spark.createDataFrame(
        [(3,), (3,), (20,), (None,), (1,)], "conv_id long"
    )
    assert_rows_equal(
        build_trie(turns_df, conv_ids_df).report(),
        plain.trie(group_by_conversation(rows) | {3: [], 20: []}),
    )


def test_worked_example_with_word_counts(spark):
    conversations = {
        1: ["be brief", "hello there", "hi"],
        2: ["be brief", "hello there", "yes"],
        3: ["be brief"],
        4: ["hi"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_trie(spark.createDataFrame(rows, TURN_SCHEMA), tokens=word_count)
    nodes_df = trie.nodes.select(
        "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    internal_nodes = [(1, 0, 4, 2, 3, 6), (1, 1, 3, 1, 2, 6), (1, 2, 2, 2, 2, 2)]
    assert_rows_equal(
        nodes_df,
        [*internal_nodes, (1, 3, 1, 0, 1, 0), (2, 3, 1, 0, 1, 0), (4, 1, 1, 0, 1, 0)],
    )
    lengths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert_rows_equal(
        lengths_df, [(conv_id, len(texts)) for conv_id, texts in conversations.items()]
    )


def test_empty_input_produces_no_root_node(spark):
    assert build_trie(spark.createDataFrame([], TURN_SCHEMA)).report().isEmpty()


def test_forest_of_any_shape_contracts_in_few_rounds(spark, monkeypatch):
    rng = random.Random(3)
    tables = []
    original_materialise = contraction.materialise
    monkeypatch.setattr(
        contraction,
        "materialise",
        lambda nodes: tables.append(nodes) or original_materialise(nodes),
    )
    chain = {i: i - 1 for i in range(1, 300)}
    caterpillar = {i: (i - 1) // 2 * 2 for i in range(301, 600)}
    star = dict.fromkeys(range(600, 900), 150)
    random_subtrees = {i: rng.randrange(i - 8, i) for i in range(900, 1_200)}
    parents = (
        {0: None, 300: None, -1: None} | chain | caterpillar | star | random_subtrees
    )
    sizes, sums = Counter(), Counter()
    for node in parents:
        ancestor = node
        while ancestor is not None:
            sizes[ancestor], sums[ancestor], ancestor = (
                sizes[ancestor] + 1,
                sums[ancestor] + node,
                parents[ancestor],
            )

    forest_df = spark.createDataFrame(
        list(parents.items()), "node long, parent long"
    ).selectExpr("*", "1L n", "node AS sum")
    totals_df = contraction.subtree_totals(
        contraction.with_children(forest_df), ["n", "sum"]
    )
    assert_rows_equal(totals_df, [(node, sizes[node], sums[node]) for node in parents])
    assert len(tables) * contraction._ROUNDS_PER_TABLE <= 24


def test_cycle_raises_value_error(spark):
    cyclic_df = spark.createDataFrame(
        [(1, 2, 1), (2, 1, 1), (3, 1, 1)], "node long, parent long, n long"
    )
    with pytest.raises(ValueError, match="cycle"):
        contraction.subtree_totals(contraction.with_children(cyclic_df), ["n"])
