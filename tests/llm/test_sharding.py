import math
import random
import zlib
from collections import defaultdict

from pyspark.sql.functions import col

from crossfoot.llm import queries, sharding
from tests.llm import plain
from tests.llm.corpus import create_documents_df, make_documents, generate_text
from tests.support import assert_rows_equal


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    target_size = sum(row.size for row in rows) / num_shards
    max_doc_size = max(row.size for row in rows)
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max_doc_size
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_every_document_is_assigned_a_slot(spark, corpus_dir, documents):
    rows = queries.balanced_shards(spark, corpus_dir).collect()
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in documents]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert_shards_balanced_and_contiguous(rows, 16)


def test_duplicates_are_colocated_and_skewed_group_spans_few_shards(spark):
    hot_text = generate_text(0, 20)
    texts = [hot_text] * 300 + [
        generate_text(i, 10 + i % 20)
        for i in range(1, 400)
        for _ in range(1 + 2 * (i % 4 == 0))
    ]
    rows = sharding.assign_shards(
        create_documents_df(spark, make_documents(texts)),
        8,
        sharding.duplicate_text_groups(),
    ).collect()
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert_shards_balanced_and_contiguous(rows, 8)
    assert len(shards_by_text.pop(hot_text)) <= 5
    assert sum(len(shards) > 1 for shards in shards_by_text.values()) <= 2


def test_sweeps_reduce_edge_cut_for_linked_communities(spark):
    rng = random.Random(3)
    edges = [
        rng.sample(range(start, start + 25), 2)
        for start in range(0, 200, 25)
        for _ in range(100)
    ]
    rows = [
        (
            doc_id,
            "text",
            [edge_id for edge_id, endpoints in enumerate(edges) if doc_id in endpoints],
        )
        for doc_id in range(200)
    ]
    rows += [(200, None, None), (201, "", [None])]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, links array<int>")

    def count_cut_edges(max_sweeps: int) -> int:
        assignments = sharding.assign_shards(
            docs_df, 4, col("links"), max_sweeps=max_sweeps
        ).collect()
        assert_shards_balanced_and_contiguous(assignments, 4)
        shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
        return sum(shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in edges)

    assert count_cut_edges(8) < count_cut_edges(0) / 2


def test_unlinked_documents_fill_shards_in_hash_order(spark):
    rows = make_documents(generate_text(i, 5 + i % 30) for i in range(200))
    rows.sort(
        key=lambda row: plain.spark_hash(
            row["doc_id"].to_bytes(8, "little"), row["text"].encode()
        )
    )
    target_size = sum(row["n_chars"] + 1 for row in rows) / 4
    cumulative_size = 0
    doc_ids_by_shard = defaultdict(list)
    for row in rows:
        doc_ids_by_shard[
            math.ceil((cumulative_size + (row["n_chars"] + 1) / 2) / target_size) - 1
        ].append(row["doc_id"])
        cumulative_size += row["n_chars"] + 1
    actual_df = sharding.assign_shards(
        create_documents_df(spark, rows), 4, sharding.duplicate_text_groups()
    ).select("doc_id", "shard", "slot")
    assert_rows_equal(
        actual_df,
        [
            (doc_id, shard, slot)
            for shard, ids in doc_ids_by_shard.items()
            for slot, doc_id in enumerate(ids)
        ],
    )


def test_shards_and_slots_are_independent_of_row_order(spark):
    rows = make_documents(generate_text(i % 40, 10) for i in range(120))
    input_dfs = create_documents_df(spark, rows), create_documents_df(
        spark, rows[::-1]
    ).repartition(3)
    assert_rows_equal(
        *(
            sharding.assign_shards(
                docs_df, 4, sharding.duplicate_text_groups(), max_sweeps=1
            )
            for docs_df in input_dfs
        )
    )
