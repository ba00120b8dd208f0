"""Tests for behaviour shared by all operators: empty inputs, column name collisions and query plans."""

import re

import pytest

from crossfoot.llm import bpe, queries, token_counts
from crossfoot.llm.alignment import links
from crossfoot.llm.alignment.aligner import Aligner
from crossfoot.llm.frames import broadcast_if_small
from crossfoot.llm.vocabularies import vocabulary_path
from tests.llm.corpus import document, generate_text


def round_trip(docs_df):
    vocabulary = bpe.read_vocabulary(vocabulary_path(queries.BYTE_VOCABULARY))
    return bpe.decode(bpe.encode(docs_df, vocabulary, lexicon_words=100), vocabulary)


def count_document_tokens(docs_df):
    return token_counts.count_tokens(
        docs_df, token_counts.read_encoder(vocabulary_path("piece_bpe_32k.model"))
    )


def align_documents(docs_df):
    aligner = Aligner(*map(vocabulary_path, queries.ALIGNED_VOCABULARIES))
    return links.align(docs_df, aligner, links.count_links(docs_df, aligner))


INTERNAL_COLUMN_NAMES = [
    "row",
    "document",
    "FIELDS",
    "digest",
    "spans",
    "count",
    "key",
    "draw",
    "offset",
    "task",
    "a.b c",
]
ROWS = [
    *[document(1, generate_text(1, 30))] * 2,
    document(None, None, None, None),
    document(2, ""),
]


def test_broadcasts_only_tables_below_size_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr("crossfoot.llm.frames.BROADCAST_BYTES", 1_000)
    for num_rows, expect_broadcast in ((10, True), (1_000, False)):
        broadcast_if_small(spark.range(num_rows)).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == expect_broadcast
