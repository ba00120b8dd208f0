"""Token counting with Arrow UDFs that return only the encoded lengths.

Texts are split at safe boundaries that no token crosses, so the token counts of the segments sum to that of the full
text. Duplicate segments are encoded once per task, in batches of similar byte size.
"""

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crossfoot.llm.batches import rebatch_by_bytes
from crossfoot.llm.texts import text_or_empty

_ENCODER_BATCH_BYTES = 32 << 10
_MAX_CACHE_BYTES = 16 << 20
_SPACE, _DELETE = 0x20, 0x7F
_LINE_ENDS = tuple(b"\n\r")
# Covers each kind of segment that a tokenizer might treat differently next to a space or a line ending.
_PROBE_TEXT = "New York isn't 1 2 , of the ( x ) \u0301a a\n b  c\t d 中 文 -- end .\nA\n\nb;\r\n1\n2。\n中}\n\n\tx\n"

# A ``type`` statement would be pickled by name, and executors have no copy of this module.
Encoder = Tokenizer | SentencePieceProcessor


def read_encoder(path: str) -> Encoder:
    """Load a ``.model`` file with SentencePiece, or a ``.json`` file with the tokenizers library."""
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoded_lengths(encoder: Encoder, texts: list[str]) -> list[int]:
    if isinstance(encoder, Tokenizer):
        return [
            len(ids)
            for ids in encoder.encode_batch_fast(texts, add_special_tokens=False)
        ]
    return [len(ids) for ids in encoder.encode(texts, num_threads=1)]


def can_split(encoder: Encoder, at_line_ends: bool = False) -> bool:
    """Return whether splitting preserves the probe text's token count and no added token consumes whitespace."""
    added_tokens = (
        encoder.get_added_tokens_decoder().values()
        if isinstance(encoder, Tokenizer)
        else []
    )
    consumes_space = (
        any(map(str.isspace, token.content)) or token.lstrip or token.rstrip
        for token in added_tokens
    )
    segments, _ = split_safely(pa.array([_PROBE_TEXT]), encoder, at_line_ends)
    full_length, *segment_lengths = encoded_lengths(
        encoder, [_PROBE_TEXT, *segments.to_pylist()]
    )
    return full_length == sum(segment_lengths) and not any(consumes_space)


def _is_whitespace_like(character: str) -> bool:
    """Return whether a tokenizer might treat the character as whitespace, normalise it to whitespace, or drop it."""
    is_invisible = unicodedata.category(character) in ("Cc", "Cf", "Zs", "Zl", "Zp")
    return (
        is_invisible
        or character == "▁"
        or " " in unicodedata.normalize("NFKC", character)
    )


# The UTF-8 bytes of each non-ASCII whitespace-like character, packed into an integer.
_WHITESPACE_LIKE_CODES = np.array(
    [
        int.from_bytes(ch.encode())
        for ch in map(chr, range(0x80, 0x10000))
        if _is_whitespace_like(ch)
    ]
)


def _non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are not part of a whitespace-like character."""
    mask = (data > _SPACE) & (data != _DELETE)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    codes = data[lead_offsets].astype(np.int64)
    for length in (2, 3):
        codes = codes << 8 | data.take(lead_offsets + length - 1, mode="clip")
        mask[
            lead_offsets[np.isin(codes, _WHITESPACE_LIKE_CODES), None]
            + np.arange(length)
        ] = False
    return mask


def split_safely(
    texts: pa.Array, encoder: Encoder, at_line_ends: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts, and the index of each text's first segment followed by the segment count.

    Texts are split before each space that has no whitespace on either side. For SentencePiece that space is dropped,
    since it prepends its own to every input. With ``at_line_ends``, texts for other tokenizers are also split at
    line endings that follow a word.
    """
    texts = texts.cast(pa.large_string())
    text_offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data_buffer = texts.buffers()[2][text_offsets[0] : text_offsets[-1]]
    data = np.frombuffer(data_buffer, np.uint8)
    text_offsets = text_offsets - text_offsets[0]

    non_whitespace = _non_whitespace_mask(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data) - 1] = (
        non_whitespace[:-2] & (data[1:-1] == _SPACE) & non_whitespace[2:]
    )
    if at_line_ends and isinstance(encoder, Tokenizer):
        is_boundary[1 : len(data)] |= non_whitespace[:-1] & np.isin(
            data[1:], _LINE_ENDS, kind="sort"
        )
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    start_indices = np.searchsorted(boundaries, text_offsets)
    if isinstance(encoder, SentencePieceProcessor):
        is_first_segment = np.isin(np.arange(len(segments)), start_indices)
        segments = pc.if_else(
            is_first_segment, segments, pc.utf8_slice_codeunits(segments, 1)
        )
    return segments, start_indices


class _CachingTokenCounter:
    """A per-task token counter with a size-bounded cache of segment token counts."""

    def __init__(self, encoder: Encoder, at_line_ends: bool):
        self._encoder = encoder
        self._at_line_ends = at_line_ends
        self._known = pa.array([], pa.large_string())
        self._known_lengths = np.zeros(0, np.int64)

    def whole(self, texts: pa.Array) -> np.ndarray:
        batches = (
            batch.to_pylist()
            for batch in rebatch_by_bytes([texts], _ENCODER_BATCH_BYTES)
        )
        return np.array(
            [
                length
                for batch in batches
                for length in encoded_lengths(self._encoder, batch)
            ],
            np.int64,
        )

    def by_pieces(self, texts: pa.Array) -> np.ndarray:
        segments, start_indices = split_safely(texts, self._encoder, self._at_line_ends)
        dict_encoded = segments.dictionary_encode()
        lengths = self._of_distinct(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        return np.diff(np.concatenate([[0], np.cumsum(lengths)])[start_indices])

    def _of_distinct(self, segments: pa.Array) -> np.ndarray:
        indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        lengths = np.full(len(segments), -1)
        lengths[indices[indices >= 0]] = self._known_lengths[indices >= 0]
        is_cache_miss = lengths < 0
        uncached = segments.filter(is_cache_miss)
        lengths[is_cache_miss] = self.whole(uncached)
        if self._known.nbytes + uncached.nbytes <= _MAX_CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, uncached])
            self._known_lengths = np.concatenate(
                [self._known_lengths, lengths[is_cache_miss]]
            )
        return lengths


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``n_tokens``: the token count of the full text without added special tokens, or 0 if it is null or empty.

    Special-token strings in a text follow the tokenizer library's default behaviour. A span with no safe boundary
    is encoded as one segment. Texts are not split at all if the tokenizer's tokens may span spaces.
    """
    is_splittable = can_split(encoder)
    at_line_ends = can_split(encoder, at_line_ends=True)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has one core, and every extra tokenizer thread would hold its own memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _CachingTokenCounter(broadcast_encoder.value, at_line_ends)
        for texts in rebatch_by_bytes(batches):
            yield pa.array(
                counter.by_pieces(texts) if is_splittable else counter.whole(texts)
            )

    return docs.withColumn("n_tokens", token_count(text_or_empty()))
