import random
from functools import partial
from string import ascii_letters

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from crossfoot.llm import bpe, literal_maps, queries, token_counts
from crossfoot.llm.batches import slice_by_bytes
from crossfoot.llm.vocabularies import vocabulary_path
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, make_documents
from tests.support import assert_rows_equal

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir, documents):
    encoding = plain.byte_encoding(queries.BYTE_VOCABULARY)
    expected = []
    for row in documents:
        ids = encoding.encode_ordinary(text := row["text"] or "")
        expected.append(
            (
                row["doc_id"],
                len(ids),
                plain.sha256(",".join(map(str, ids))),
                plain.sha256(text),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, corpus_dir), expected)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*"  ''stmdé中1.\n\u00a0", "re", "ve", "ll"])).map("".join)
)
def test_split_pattern_is_equivalent_to_published_pattern(text):
    assert regex.findall(bpe.SPLIT_PATTERN, text) == regex.findall(
        plain.SPLIT_PATTERN, text
    )


@pytest.mark.parametrize("packed", [False, True])
def test_out_of_lexicon_and_very_long_words_match_tiktoken(spark, packed):
    rng = random.Random(1)
    encoding = plain.byte_encoding("byte_bpe_50k.tiktoken")
    tokens = [
        token.decode(errors="ignore")
        for token in rng.sample(encoding.token_byte_values(), 3_000)
    ]
    random_texts = ["".join(rng.choices("abe 'sé中1.\n", k=300)) for _ in range(30)]
    long_words = [
        "".join(rng.choices("etaoin", k=2_000)),
        "".join(rng.choices(ascii_letters + "é中", k=100_000)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_words,
        "".join(tokens),
        "a" * 30_001,
        " " * 999,
    ]
    vocabulary = bpe.read_vocabulary(vocabulary_path("byte_bpe_50k.tiktoken"))
    encoded_df = bpe.encode(
        create_documents_df(spark, make_documents(texts)),
        vocabulary,
        lexicon_words=2,
        packed=packed,
    )
    assert [row.token_ids for row in encoded_df.collect()] == [
        encoding.encode_ordinary(text or "") for text in texts
    ]


def test_packed_encoding_does_not_embed_lexicon_in_query_plan(spark, monkeypatch):
    original_literal = literal_maps.literal
    constants = []

    def record_literal(value):
        constants.append(value.toDF("constant"))
        return original_literal(value)

    monkeypatch.setattr(literal_maps, "literal", record_literal)
    texts = [None, "a quizzical look", "", "quizzical quizzical"]
    vocabulary = bpe.read_vocabulary(vocabulary_path(queries.BYTE_VOCABULARY))
    encoded_df = bpe.encode(
        create_documents_df(spark, make_documents(texts)), vocabulary, packed=True
    )
    encoding = plain.byte_encoding(queries.BYTE_VOCABULARY)
    assert [row.token_ids for row in encoded_df.collect()] == [
        encoding.encode_ordinary(text or "") for text in texts
    ]
    assert constants and all(
        value.filter("contains(string(constant), 'quizzical')").isEmpty()
        for value in constants
    )


def test_decode_preserves_partial_utf8_and_replaces_unknown_ids(spark):
    partial_char_id = plain.byte_encoding(queries.BYTE_VOCABULARY).encode_single_token(
        b"\xe4"
    )
    token_ids_df = spark.createDataFrame(
        [([partial_char_id],), ([],), (None,), ([10**6],), ([-1],), ([None],)],
        "token_ids array<int>",
    )
    decoded_df = bpe.decode(
        token_ids_df, bpe.read_vocabulary(vocabulary_path(queries.BYTE_VOCABULARY))
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xe4",
        b"",
        None,
        *["\ufffd".encode()] * 3,
    ]


def test_token_counts_match_full_text_tokenization(spark, corpus_dir, documents):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    expected = []
    for row in documents:
        count = len(
            tokenizer.encode(text := row["text"] or "", add_special_tokens=False)
        )
        expected.append((row["doc_id"], len(text.encode()), count, count > 2048))
    assert_rows_equal(queries.document_token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_no_token_spans_a_safe_boundary(name):
    encoder = token_counts.read_encoder(vocabulary_path(name))
    count_tokens = partial(token_counts.encoded_lengths, encoder)
    fragments = st.sampled_from(
        [*"   ab1.。'\n\r\t\u00a0\u2003\u0085\u0301▁中Σ", "'s", "the", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(fragments | st.characters(codec="utf-8")).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_split_preserves_counts(texts):
        chunks, offsets = token_counts.split_safely(
            pa.array(["ahead", *texts])[1:], encoder, at_line_ends=True
        )
        counts = count_tokens(chunks.to_pylist())
        assert [
            sum(counts[start:end]) for start, end in zip(offsets, offsets[1:])
        ] == count_tokens(texts)

    assert token_counts.can_split(encoder) and token_counts.can_split(
        encoder, at_line_ends=True
    )
    assert_split_preserves_counts()


def test_texts_without_spaces_split_at_newlines_unless_tokens_span_lines():
    encoder = token_counts.read_encoder(vocabulary_path(queries.WORD_VOCABULARY))
    chunks, _ = token_counts.split_safely(
        pa.array(["word\n" * 5_000, "中文。\r\n" * 5_000]), encoder, at_line_ends=True
    )
    assert max(map(len, chunks.to_pylist())) <= 6

    space_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    space_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
    assert token_counts.can_split(space_tokenizer) and not token_counts.can_split(
        space_tokenizer, at_line_ends=True
    )


def test_texts_are_not_split_when_tokens_span_spaces(spark):
    encoder = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    counts_df = token_counts.count_tokens(
        create_documents_df(spark, make_documents(["one single token", None])), encoder
    )
    assert [row.n_tokens for row in counts_df.collect()] == [1, 0]


def test_batches_are_sliced_by_byte_size_not_row_count():
    texts = pa.array(["x" * 9] * 4 + ["x" * 99] + [None] * 3)
    assert [(batch.start, batch.stop) for batch in slice_by_bytes(texts, 20)] == [
        (0, 2),
        (2, 4),
        (4, 5),
        (5, 8),
    ]
