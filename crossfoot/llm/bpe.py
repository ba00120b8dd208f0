"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

During encoding, a word is a byte array with four bytes per token: the UTF-8 encoding of a code point that
represents the token id. A token pair is therefore a slice of the array, and a merge is a ``replace``.
"""

import base64
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    split,
    substr,
    substring,
    transform,
    translate,
    when,
)

from crossfoot.folders import materialise
from crossfoot.functions.evaluation import let
from crossfoot.llm.frames import sample_distinct_texts
from crossfoot.llm.literal_maps import (
    Lookup,
    collect_dense_array,
    literal,
    literal_map,
    packed_map,
)
from crossfoot.llm.texts import text_or_empty
from crossfoot.session import spread

# Pre-tokenization regex of the public 50,000-token byte-level vocabularies, with the most common alternative first.
SPLIT_PATTERN = (
    r""" ?+\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4
# Prefix for a word with no remaining merges. Sorts before every symbol.
_DONE_MARKER = b"."
_ALL_BYTES = bytes(range(256)).decode("latin-1")
# For shorter words, searching for merge boundaries costs more than encoding the word unsplit.
_LONG_WORD_BYTES = 100
# The lowest-rank merges match so many words that applying them in order is faster than looking them up.
_INITIAL_MERGES = 48


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary from a rank file. A token's rank is its id and must exceed the ranks of its constituent tokens."""

    pieces: pa.Table
    merges: pa.Table
    opening_merges: list[tuple[str, str]]
    byte_symbols: str
    seam: str
    id_count: int


def _build_merge_boundary_pattern(tokens: Iterable[bytes]) -> str:
    """Build a regex that matches between two bytes that are not adjacent in any token and so can never be merged."""
    successors = [set() for _ in range(256)]
    for first, second in {pair for token in tokens for pair in pairwise(token)}:
        successors[first].add(rf"\x{second:02x}")
    unmergeable = (
        f"[^{''.join(sorted(next_bytes))}]" if next_bytes else "(?s:.)"
        for next_bytes in successors
    )
    return "|".join(
        rf"(?<=\x{first:02x})(?={second})" for first, second in enumerate(unmergeable)
    )


@cache
def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line.

    The merge table maps each symbol pair to the merged symbol followed by that pair, so the minimum
    value over a word's pairs is the next merge to apply.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    symbols = {token: chr(_FIRST_SYMBOL + rank) for token, rank in ranks.items()}
    pair_to_symbol = {
        symbols[token[:split_at]] + symbols[token[split_at:]]: symbol
        for token, symbol in symbols.items()
        for split_at in range(1, len(token))
        if token[:split_at] in symbols and token[split_at:] in symbols
    }
    merges = {
        "key": pa.array(pair_to_symbol, pa.binary()),
        "value": pa.array(
            [symbol + pair for pair, symbol in pair_to_symbol.items()], pa.string()
        ),
    }
    byte_symbols = "".join(symbols[bytes([byte])] for byte in range(256))
    symbol_to_byte = str.maketrans(byte_symbols, _ALL_BYTES)
    initial_pairs = sorted(pair_to_symbol, key=pair_to_symbol.get)[:_INITIAL_MERGES]
    return Vocabulary(
        pieces=pa.table({"position": list(ranks.values()), "item": list(ranks)}),
        merges=pa.table(merges),
        opening_merges=[
            (pair.translate(symbol_to_byte), pair_to_symbol[pair])
            for pair in initial_pairs
        ],
        byte_symbols=byte_symbols,
        seam=_build_merge_boundary_pattern(ranks),
        id_count=max(ranks.values()) + 1,
    )


@cache
def _patch_unicode_classes(pattern: str) -> str:
    """Extend a split pattern's letter and number classes so the JVM matches the same characters as tiktoken.

    The JVM uses an older Unicode version. tiktoken's regex engine is queried once to classify the code
    points that the JVM treats as unassigned.
    """
    characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode // 4)])
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for category in (r"\p{L}", r"\p{N}"):
        matcher = tiktoken.Encoding(
            "category", pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        code_points = set(map(ord, bytes(matcher.encode_ordinary(characters)).decode()))
        range_starts = sorted(
            point for point in code_points if point - 1 not in code_points
        )
        range_ends = sorted(
            point for point in code_points if point + 1 not in code_points
        )
        ranges = "".join(
            rf"\x{{{first:x}}}-\x{{{last:x}}}"
            for first, last in zip(range_starts, range_ends)
        )
        pattern = pattern.replace(category, rf"[{category}[\p{{Cn}}&&[{ranges}]]]")
    return pattern


def _words(text: Column, pattern: str) -> Column:
    """Extract all matches of a split pattern. Only texts with code points unknown to the JVM take the slow path."""
    jvm_regex = pattern.replace(r"\s", r"\p{IsWhite_Space}").replace(
        r"\S", r"\P{IsWhite_Space}"
    )
    fast, slow = (
        regexp_extract_all(text, lit(p), 0)
        for p in (jvm_regex, _patch_unicode_classes(jvm_regex))
    )
    return when(text.rlike(r"\A\P{Cn}*\z"), fast).otherwise(slow)


def _apply_merges(word: Column, vocabulary: Vocabulary, merge_of: Lookup) -> Column:
    """Encode one word as token ids. Each step applies the lowest-rank merge to every match, left to right."""

    def merge_step(symbols: Column, _: Column) -> Column:
        def min_merge(merge: Column, position: Column) -> Column:
            return least(
                merge, merge_of(substring(symbols, position, 2 * _SYMBOL_BYTES))
            )

        def apply_merge(merge: Column) -> Column:
            merged = replace(
                symbols.cast("string"), substring(merge, 2, 2), substring(merge, 1, 1)
            )
            return coalesce(merged.cast("binary"), concat(lit(_DONE_MARKER), symbols))

        starts = sequence(
            lit(1),
            greatest(length(symbols) - _SYMBOL_BYTES, lit(1)),
            lit(_SYMBOL_BYTES),
        )
        next_symbols = aggregate(
            starts, lit(None).cast("string"), min_merge, apply_merge
        )
        return when(symbols < lit(chr(_FIRST_SYMBOL).encode()), symbols).otherwise(
            next_symbols
        )

    def to_token_ids(final_symbols: Column) -> Column:
        symbols = substr(final_symbols, lit(len(_DONE_MARKER) + 1)).cast("string")
        return transform(
            split(symbols, ""), lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL
        )

    def encode_segment(segment: Column) -> Column:
        premerged = reduce(
            lambda text, merge: replace(text, *map(lit, merge)),
            vocabulary.opening_merges,
            segment,
        )
        symbols = translate(premerged, _ALL_BYTES, vocabulary.byte_symbols).cast(
            "binary"
        )
        return aggregate(
            array_repeat(lit(0), length(segment)), symbols, merge_step, to_token_ids
        )

    word_bytes = F.decode(word.cast("binary"), "ISO-8859-1")
    is_long = octet_length(word) > _LONG_WORD_BYTES
    segments = when(is_long, split(word_bytes, vocabulary.seam)).otherwise(
        array(word_bytes)
    )
    return flatten(transform(segments, encode_segment))


@contextmanager
def _encoder(lexicon: DataFrame, size: int, fold: Lookup) -> Iterator[Lookup]:
    """Yield a function that encodes an array of words by lexicon lookup, falling back to ``fold`` on a miss."""
    with literal_map(lexicon, size * 2 // 3 + 1) as lookup_ids:
        yield lambda words: flatten(
            transform(words, lambda word: coalesce(lookup_ids(word), fold(word)))
        )


def _encode_with_broadcast(words: Column, lexicon: DataFrame, fold: Lookup) -> Column:
    """Encode like :func:`_encoder`, but broadcast the lexicon as an Arrow table to keep it out of the query plan."""
    lexicon_bc = lexicon.sparkSession.sparkContext.broadcast(
        lexicon.select("key", "value").toArrow()
    )

    @arrow_udf("array<struct<ids: array<int>, unknown: string>>")
    def lookup_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys, ids = (column.combine_chunks() for column in lexicon_bc.value.columns)
        for batch in batches:
            flat_words = batch.flatten()
            indices = pc.index_in(flat_words, value_set=keys)
            unknown = pc.if_else(indices.is_null(), flat_words, None)
            entries = pa.StructArray.from_arrays(
                [ids.take(indices), unknown], ["ids", "unknown"]
            )
            yield pa.ListArray.from_arrays(
                pc.subtract(batch.offsets, batch.offsets[0]), entries
            )

    return flatten(
        transform(
            lookup_words(words), lambda word: coalesce(word.ids, fold(word.unknown))
        )
    )


@contextmanager
def _packed_merge_lookup(merges: DataFrame, buckets: int) -> Iterator[Lookup]:
    """Yield a lookup from a pair to its merge, or null if none, using half the memory of a :func:`literal_map`."""
    with packed_map(
        merges.withColumn("key", col("key").cast("string")), buckets
    ) as lookup_merge:
        yield lambda pair: let(
            lookup_merge(pair.cast("string")), lambda merge: when(merge != "", merge)
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    lexicon_words: int = 400_000,
    lexicon_documents: int = 20_000,
    packed: bool = False,
) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's output without special tokens. Null or empty text yields no tokens.

    A lexicon of token ids is precomputed for the ``lexicon_words`` most frequent words in a sample of
    ``lexicon_documents`` documents. Those words are looked up and the rest are encoded inline, so encoding
    needs no shuffle and the two limits affect only performance. Words are never truncated; a long word is
    split into segments at boundaries that no token can span.

    The lexicon is embedded in the query plan at about 90 bytes per word, and Spark copies a plan several times to
    send it to executors. Use ``packed`` when memory is limited: the plan then holds only the merges, in a more
    compact form, and the executors' Python workers look up words in a broadcast variable.
    """
    spark = docs.sparkSession
    words = _words(text_or_empty(), pattern)
    counts = (
        sample_distinct_texts(docs, lexicon_documents)
        .select(explode(words).alias("key"))
        .groupBy("key")
        .count()
    )
    top_words = materialise(
        counts.orderBy(desc("count"), length("key"), "key").limit(lexicon_words)
    )

    # Most pairs have no merge, and a lookup miss is fastest when its bucket is empty.
    merges = spark.createDataFrame(vocabulary.merges)
    buckets = 2 * len(vocabulary.merges) + 1
    with (_packed_merge_lookup if packed else literal_map)(merges, buckets) as merge_of:
        fold = partial(_apply_merges, vocabulary=vocabulary, merge_of=merge_of)
        lexicon = spread(top_words, "key").withColumn("value", fold(col("key")))
        if packed:
            return docs.withColumn(
                "token_ids", _encode_with_broadcast(words, lexicon, fold)
            )
        with _encoder(lexicon, top_words.count(), fold) as encode_words:
            return docs.withColumn("token_ids", encode_words(words))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may not be valid UTF-8.

    An empty array decodes to empty bytes and a null array to null. Null and out-of-vocabulary ids become U+FFFD.
    """
    # Spark can only join arrays of strings. Casting to string and back preserves arbitrary bytes.
    tokens = encoded.sparkSession.createDataFrame(vocabulary.pieces).withColumn(
        "item", col("item").cast("string")
    )
    with literal(collect_dense_array(tokens, vocabulary.id_count)) as table:
        unknown = lit("\N{REPLACEMENT CHARACTER}")
        joined = concat_ws(
            "",
            transform("token_ids", lambda token: coalesce(get(table, token), unknown)),
        )
        return encoded.withColumn(
            "decoded", when(isnotnull("token_ids"), joined.cast("binary"))
        )
