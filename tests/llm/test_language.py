import zlib

import pytest

from crossfoot.llm import language, queries
from tests.llm import plain
from tests.llm.corpus import (
    document,
    create_documents_df,
    make_documents,
    write_documents,
)
from tests.support import assert_rows_equal, stored_rows


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in stored_rows(medium_dir, "documents")
    }
    held_out = (
        queries.language_predictions(spark, medium_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == set(filter(is_held_out, labels))
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )


def test_predictions_match_reference_regardless_of_broadcast_limit(
    spark, corpus_dir, documents
):
    labelled_docs = [
        row for row in documents if row["lang"] and row["doc_id"] is not None
    ]
    training_docs = [row for row in labelled_docs if not is_held_out(row["doc_id"])]
    expected = plain.languages(training_docs, [row["text"] for row in documents])
    predictions = queries.language_predictions(spark, corpus_dir).collect()
    assert_rows_equal(
        [row[:3] for row in predictions],
        [
            (row["doc_id"], is_held_out(row["doc_id"]), lang)
            for row, (lang, _) in zip(documents, expected)
        ],
    )
    assert sorted(row.score for row in predictions) == pytest.approx(
        sorted(score for _, score in expected), abs=1e-4
    )

    model = language.train(create_documents_df(spark, training_docs))
    for broadcast_limit in (0, 3_000):
        actual_df = language.identify_language(
            create_documents_df(spark, documents),
            model,
            ["doc_id"],
            broadcast_entries=broadcast_limit,
        )
        assert_rows_equal(
            actual_df, [(row.doc_id, row.lang_pred, row.score) for row in predictions]
        )


def test_rare_word_is_scored_without_ngram_backoff(spark):
    training_docs = [
        document(1, "zuzuzu zuzuzuzu " * 50, "zu"),
        document(2, "ka " * 2_000_000 + "zuzu", "ka"),
    ]
    model = language.train(create_documents_df(spark, training_docs))
    assert (
        language.identify_language(
            create_documents_df(spark, make_documents(["zuzu"])),
            model,
            broadcast_entries=20,
        )
        .first()
        .lang_pred
        == "ka"
    )


def test_held_out_documents_do_not_leak_into_training(spark, tmp_path):
    rows = [
        document(
            i, "leak" if is_held_out(i) else "word", "xx" if is_held_out(i) else "en"
        )
        for i in range(20)
    ]
    predictions_df = queries.language_predictions(
        spark, write_documents(tmp_path, rows)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"en"}


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(spark):
    training_docs = [
        document(1, "zuzuzu zuzuzuzu " * 50, "zu"),
        document(2, "kaka kakaka " * 60 + "zuzu", "ka"),
    ]
    model = language.train(create_documents_df(spark, training_docs))
    predictions = language.identify_language(
        create_documents_df(
            spark, make_documents(["Zuzu!", "zuzuzuzuzu", "xaxa", "qq"])
        ),
        model,
    )
    predictions = predictions.orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == ["ka", "zu", "ka", "ka"]
    assert predictions[1].score > 0.9 > predictions[3].score


def test_empty_model_predicts_undetermined_language(spark):
    docs_df = create_documents_df(
        spark, [document(1, "word", None), document(2, "123", "en")]
    )
    predictions_df = language.identify_language(docs_df, language.train(docs_df))
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("und", 0.0)] * 2)
