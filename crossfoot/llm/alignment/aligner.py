"""Aligning texts inside one task.

Both tokenizers end a token before a lone space, so a text's alignment is that of its pieces one after the
other. Each distinct piece of a few dozen megabytes of text is therefore encoded and aligned only once.
"""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crossfoot.llm.batches import rebatch_by_bytes
from crossfoot.llm.bpe import SPLIT_PATTERN
from crossfoot.llm.token_counts import can_split, read_encoder, split_safely

ID_BITS = 32

_WINDOW_BYTES = 32 << 20
_BATCH_BYTES = 1 << 20
_ENCODER_BATCH_BYTES = 64 << 10
# Byte-level vocabularies write these bytes as the code points of their values, and the others as those from 256 on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SPACE_MARKER = "▁"
_STANDARD_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
# Short Latin, Greek or Cyrillic text, whose letters and spaces are the same in the Unicode tables of every library.
_TIKTOKEN_SAFE_PATTERN = r"^[\x00-\x{52F}]{0,64}$"


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """The bytes of each id."""
    stand_ins = dict(
        zip(count(256), (byte for byte in range(256) if byte not in _PRINTABLE_BYTES))
    )
    entries = {
        token_id: entry
        for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    spellings = {
        token_id: entry.translate(stand_ins).encode("latin-1")
        for token_id, entry in entries.items()
    }
    spellings |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(
        [spellings.get(token_id, b"") for token_id in range(max(spellings) + 1)],
        pa.binary(),
    )


def _sentencepiece_token_bytes(processor: SentencePieceProcessor) -> pa.Array:
    """The bytes of each id."""

    def spelling(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    return pa.array(map(spelling, range(processor.get_piece_size())), pa.binary())


def _try_convert_to_tiktoken(
    tokenizer: Tokenizer, spellings: pa.Array
) -> tiktoken.Encoding | None:
    """The tokenizer in tiktoken, which is several times as fast, or None unless that is sure to give the same ids.

    It is, if ids follow the order of the merges and every merged token is encoded as itself.
    """
    settings = json.loads(tokenizer.to_str())
    model = tokenizer.model
    ids = settings["model"]["vocab"]
    merged = ["".join(pair) for pair in settings["model"].get("merges", [])]
    single = [entry for entry in ids if len(entry) == 1]
    is_alike = (
        settings["normalizer"] is None
        and _STANDARD_PRE_TOKENIZER.items() <= (settings["pre_tokenizer"] or {}).items()
        and all(token["special"] for token in settings["added_tokens"])
        and (len(single), settings["model"].get("ignore_merges")) == (256, False)
        and all(ids[earlier] < ids[later] for earlier, later in pairwise(merged))
        and all(len(model.tokenize(entry)) == 1 for entry in merged)
    )
    if not is_alike:
        return None
    ranks = [ids[entry] for entry in single + merged]
    by_bytes = dict(zip(spellings.take(ranks).to_pylist(), ranks))
    return tiktoken.Encoding(
        "twin", pat_str=SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={}
    )


def concat_by_offsets(
    values: pa.Array, edges: np.ndarray | pa.Array, separator: str
) -> pa.Array:
    """The ``values`` from each edge to the next, joined into one."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(edges, values), pa.scalar(separator, values.type)
    )


@dataclass(frozen=True)
class _Tokens:
    """One tokenizer's ``ids`` for each of some pieces."""

    ids: pa.ListArray
    spellings: pa.Array

    def spell(self, pieces: pa.Array) -> pa.Array:
        return pc.equal(
            concat_by_offsets(
                self.spellings.take(self.ids.flatten()), self.ids.offsets, ""
            ),
            pieces,
        )

    def only(self, is_kept: pa.Array) -> "_Tokens":
        return _Tokens(
            pc.if_else(is_kept, self.ids, pa.scalar([], self.ids.type)), self.spellings
        )

    def edges(self) -> np.ndarray:
        """0 and the byte offset at which each token ends, with all pieces in a row."""
        lengths = pc.binary_length(self.spellings).to_numpy()[
            self.ids.flatten().to_numpy()
        ]
        return np.concatenate([[0], np.cumsum(lengths)])


@dataclass(frozen=True)
class BatchWindow:
    """Some batches of texts. For each, ``batches`` has its pieces, as rows of ``pieces``, and its texts' edges."""

    pieces: pa.RecordBatch
    batches: list[tuple[np.ndarray, np.ndarray]]

    def occurrences(self) -> np.ndarray:
        return sum(
            np.bincount(rows, minlength=len(self.pieces)) for rows, _ in self.batches
        )


class Aligner:
    """A byte-level BPE tokenizer, A, and a SentencePiece model, B, which puts a space before each text itself."""

    def __init__(self, byte_level_path: str, sentence_piece_path: str):
        self._a = read_encoder(byte_level_path)
        self._b = read_encoder(sentence_piece_path)
        self._a_spellings, self._b_spellings = _byte_level_token_bytes(
            self._a
        ), _sentencepiece_token_bytes(self._b)
        self._quick_a = _try_convert_to_tiktoken(self._a, self._a_spellings)
        if not (can_split(self._a) and can_split(self._b)):
            raise ValueError(
                "both tokenizers must end a token before a space between two words"
            )

    @property
    def most_pairs(self) -> int:
        """A bound on the distinct id pairs that end together in any corpus.

        One token of such a pair is an ending of the other, and at most two ids of a vocabulary have the same bytes.
        """
        return 2 * sum(
            pc.sum(pc.binary_length(side)).as_py()
            for side in (self._a_spellings, self._b_spellings)
        )

    def _a_ids(self, texts: pa.Array) -> list[list[int]]:
        is_quick = pc.and_(
            pc.match_substring_regex(texts, _TIKTOKEN_SAFE_PATTERN),
            self._quick_a is not None,
        )
        unsettled = texts.filter(pc.invert(is_quick)).to_pylist()
        others = iter(self._a.encode_batch_fast(unsettled, add_special_tokens=False))
        choices = zip(
            texts.to_numpy(zero_copy_only=False),
            is_quick.to_numpy(zero_copy_only=False),
        )
        return [
            self._quick_a.encode_ordinary(text) if quick else next(others).ids
            for text, quick in choices
        ]

    def _align(self, pieces: pa.Array) -> pa.RecordBatch:
        spaced = pc.binary_replace_slice(pieces, 0, 0, " ")
        id_lists = pa.list_(pa.int64())
        a = _Tokens(pa.array(self._a_ids(spaced), id_lists), self._a_spellings)
        b = _Tokens(
            pa.array(self._b.encode(pieces.to_pylist(), num_threads=1), id_lists),
            self._b_spellings,
        )
        original = spaced.cast(pa.binary())
        is_faithful = pc.and_(a.spell(original), b.spell(original))
        a, b = a.only(is_faithful), b.only(is_faithful)

        _, a_cuts, b_cuts = np.intersect1d(
            a.edges(), b.edges(), assume_unique=True, return_indices=True
        )
        a_ids, b_ids = a.ids.flatten(), b.ids.flatten()
        sides = concat_by_offsets(
            a_ids.cast(pa.string()), a_cuts, ","
        ), concat_by_offsets(b_ids.cast(pa.string()), b_cuts, ",")
        pairs = (
            a_ids.to_numpy()[a_cuts[1:] - 1] << ID_BITS
            | b_ids.to_numpy()[b_cuts[1:] - 1]
        )
        first_groups = np.searchsorted(a_cuts, a.ids.offsets.to_numpy())
        return pa.record_batch(
            {
                "is_lossy": pc.invert(is_faithful).cast(pa.int8()),
                "n_a": pc.list_value_length(a.ids),
                "n_b": pc.list_value_length(b.ids),
                "groups": concat_by_offsets(
                    pc.binary_join_element_wise(*sides, "|"), first_groups, ";"
                ),
                "pairs": pa.ListArray.from_arrays(first_groups, pairs),
            }
        )

    def _window(self, batches: list[tuple[pa.Array, np.ndarray]]) -> BatchWindow:
        coded = pa.concat_arrays([pieces for pieces, _ in batches]).dictionary_encode()
        rows = np.split(
            coded.indices.to_numpy(), np.cumsum([edges[-1] for _, edges in batches])
        )
        parts = list(rebatch_by_bytes([coded.dictionary], _ENCODER_BATCH_BYTES)) or [
            coded.dictionary
        ]
        pieces = pa.concat_batches([self._align(part) for part in parts])
        return BatchWindow(
            pieces, [(own, edges) for own, (_, edges) in zip(rows, batches)]
        )

    def windows(self, batches: Iterable[pa.Array]) -> Iterator[BatchWindow]:
        """The texts in their order, with the alignment of their pieces.

        A piece has ``n_a`` and ``n_b`` tokens, their ``groups`` in writing and the ``pairs`` of ids that close these.
        It has none if it ``is_lossy``, that is, if either tokenizer's bytes differ from its own.
        """
        # A task has one core. The second setting is lost when a tokenizer is pickled.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a.encode_special_tokens = True
        gathered, size = [], 0
        for texts in rebatch_by_bytes(batches, _BATCH_BYTES):
            gathered.append(split_safely(texts, self._b))
            if (size := size + texts.nbytes) >= _WINDOW_BYTES:
                yield self._window(gathered)
                gathered, size = [], 0
        if gathered:
            yield self._window(gathered)
