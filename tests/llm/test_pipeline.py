from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

from pyspark.sql.functions import lit

import corpus_pipeline
from crossfoot.llm import queries
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    document,
    create_documents_df,
    generate_text,
    write_documents,
)
from tests.support import assert_rows_equal


def test_each_stage_processes_previous_stage_output(spark, documents, tmp_path):
    # The password is synthetic test data.
    doc_with_secret = document(
        7_000, f"{generate_text(70, 60)} password=correct-horse-battery"
    )
    docs_df = create_documents_df(spark, [*documents, doc_with_secret])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        conflicting_columns_df = docs_df.withColumns(
            dict.fromkeys(
                ["kept", "is_first", "secrets", "taken", "token_ids"], lit("mine")
            )
        )
        stage(spark, conflicting_columns_df, "unused").write.parquet(
            f"{tmp_path}/{name}"
        )
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs[name] = docs_df.collect()
    filtered, deduplicated, masked, mixed, encoded = stage_outputs.values()

    assert all(
        list(rows[0].asDict()) == DOCUMENT_SCHEMA.names
        for rows in (filtered, deduplicated, masked)
    )
    assert (
        list(mixed[0].asDict()) == DOCUMENT_SCHEMA.names + corpus_pipeline.ORDER_COLUMNS
    )
    assert 0.7 * len(documents) < len(filtered) and not any(
        plain.base_counts(row.text)[-1] for row in filtered
    )
    filtered.sort(key=lambda row: (row.doc_id is None, row.doc_id))
    components = plain.find_connected_components(
        [(i, row.text) for i, row in enumerate(filtered)]
    )
    assert_rows_equal(
        deduplicated,
        [
            filtered[representative]
            for representative in {component for _, _, component, _ in components}
        ],
    )
    assert_rows_equal([row[:1] for row in masked], [row[:1] for row in deduplicated])
    assert any(plain.find_secrets_by_pattern(row.text) for row in deduplicated)
    assert all(
        not plain.find_secrets_by_pattern(row.text) and row.n_chars == len(row.text)
        for row in masked
    )
    repeat_counts = Counter(row[:5] for row in mixed)
    assert set(repeat_counts) < set(masked) and max(repeat_counts.values()) == 3
    assert len({(row.slot, row.position) for row in mixed}) == len(mixed)
    ordered_sources = [
        row.source for row in sorted(mixed, key=lambda row: (row.slot, row.position))
    ]
    assert (
        sum(previous != current for previous, current in pairwise(ordered_sources))
        > len(ordered_sources) / 2
    )

    encode = plain.byte_encoding(queries.BYTE_VOCABULARY).encode_ordinary
    expected = [
        (row.doc_id, row.slot, row.epoch, tuple(encode(row.text)), True)
        for row in mixed
    ]
    assert_rows_equal(
        [
            (row.doc_id, row.slot, row.epoch, tuple(row.token_ids), row.round_trips)
            for row in encoded
        ],
        expected,
    )


def test_replaces_email_before_tokenization_when_surrogate_key_is_set(spark, tmp_path):
    # The email address is synthetic test data.
    data_dir = write_documents(
        tmp_path, [document(1, f"{generate_text(1, 60)} jo.doe@example.org")]
    )
    (row,) = corpus_pipeline.run(spark, data_dir, surrogate_key="a key").collect()
    text = plain.byte_encoding(queries.BYTE_VOCABULARY).decode(row.token_ids)
    assert (
        text.startswith(generate_text(1, 60))
        and "@" in text
        and "jo.doe" not in text
        and "example" not in text
    )


def test_downstream_stages_handle_unfiltered_rows(spark):
    docs_df = create_documents_df(
        spark,
        [
            *[document(None, None, None, None)] * 2,
            document(1, ""),
            *[document(None, "a b", None)] * 2,
        ],
    )
    with ThreadPoolExecutor() as pool:
        row_counts = pool.map(
            lambda named_stage: len(named_stage[1](spark, docs_df, "unused").collect()),
            corpus_pipeline.STAGES,
        )
    assert list(row_counts) == [0, 4, 5, 2, 5]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
