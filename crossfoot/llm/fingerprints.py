"""Homomorphic multiset hashes of the paragraphs of a text, in built-in functions.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo 2^32 in
every lane (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). So the order of
paragraphs does not matter, and a paragraph can be added or taken away without the rest of the text.

The first lanes take all 2^32 values and decide equality. In the others a paragraph is +1 or -1, so that the
angle between two sums estimates how many paragraphs are shared. No text has the 2^31 paragraphs at which a
lane would wrap. The width guards against chance collisions, not against an attacker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    least,
    lit,
    lpad,
    md5,
    sequence,
    shiftright,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from crossfoot.functions.evaluation import let
from crossfoot.llm.texts import text_or_empty

UNIFORM_LANES = 16
SIGN_LANES = 64
_LANES = UNIFORM_LANES + SIGN_LANES
_HEX_DIGITS = 8
_MASK = 16**_HEX_DIGITS - 1
_MAX_ESTIMATED_SIMILARITY = 0.9999


def split_paragraphs(text: Column) -> Column:
    """The stretches between line feeds, without the empty ones."""
    return array_remove(split(text, "\n"), "")


def _encode_lanes(lanes: Column) -> Column:
    return array_join(
        transform(
            lanes, lambda lane: lpad(F.hex(lane.bitwiseAND(_MASK)), _HEX_DIGITS, "0")
        ),
        "",
    )


def _decode_lanes(fingerprint: Column, first: int = 0) -> Column:
    """The lanes of a fingerprint from ``first`` on, as numbers around zero."""
    half = (_MASK + 1) // 2

    def read(digits: Column, lane: Column) -> Column:
        value = conv(
            substring(digits, lane * _HEX_DIGITS + 1, _HEX_DIGITS).cast("string"),
            16,
            10,
        ).cast("long")
        return value.bitwiseXOR(half) - half

    numbers = sequence(lit(first), lit(_LANES - 1))
    return let(
        fingerprint.cast("binary"),
        lambda digits: transform(numbers, lambda lane: read(digits, lane)),
    )


def _sum_paragraph_hashes(start: Column, paragraphs: Column, sign: int) -> Column:
    def add(sums: Column, digest: Column) -> Column:
        def entry(lane: Column) -> Column:
            bits = xxhash64(lane, digest)
            return when(lane < UNIFORM_LANES, bits.bitwiseAND(_MASK)).otherwise(
                shiftright(bits, 63).bitwiseOR(1)
            )

        return transform(
            sums,
            lambda total, lane: (
                total + entry(lane) if sign > 0 else total - entry(lane)
            ),
        )

    listed = array_compact(coalesce(paragraphs, array().cast("array<string>")))
    return _encode_lanes(
        aggregate(
            transform(listed, lambda paragraph: unhex(md5(paragraph))), start, add
        )
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text in hexadecimal; all zeros if it is null or has no paragraph."""
    return _sum_paragraph_hashes(
        array_repeat(lit(0).cast("long"), _LANES), split_paragraphs(text), +1
    )


def insert(known: Column, paragraphs: Column) -> Column:
    """The fingerprint after an array of paragraphs is added. Null paragraphs add nothing; null stays null."""
    return when(
        known.isNotNull(), _sum_paragraph_hashes(_decode_lanes(known), paragraphs, +1)
    )


def delete(known: Column, paragraphs: Column) -> Column:
    """The fingerprint after an array of paragraphs is taken away; the inverse of :func:`insert`."""
    return when(
        known.isNotNull(), _sum_paragraph_hashes(_decode_lanes(known), paragraphs, -1)
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """1 for equal fingerprints, else the estimated cosine of their paragraph counts, from 0 to just under 1.

    It is 0 between an empty text and any other, and where a fingerprint is null.
    """

    def dot(left: Column, right: Column) -> Column:
        return aggregate(
            zip_with(left, right, lambda x, y: x * y),
            lit(0.0),
            lambda total, term: total + term,
        )

    def cosine(pair: Column) -> Column:
        return try_divide(
            dot(pair[0], pair[1]), sqrt(dot(pair[0], pair[0]) * dot(pair[1], pair[1]))
        )

    estimate = let(
        array(_decode_lanes(one, UNIFORM_LANES), _decode_lanes(other, UNIFORM_LANES)),
        cosine,
    )
    return when(one == other, 1.0).otherwise(
        least(greatest(estimate, lit(0.0)), lit(_MAX_ESTIMATED_SIMILARITY))
    )


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each text. Texts with the same paragraphs, as often, have the same one."""
    return docs.withColumn("fingerprint", fingerprint(text_or_empty()))


def aggregate_fingerprints(fingerprints: DataFrame, *keys: str) -> DataFrame:
    """The ``fingerprint`` of all paragraphs of each group, such as a source or a shard. Sums start in the scan."""
    lanes = fingerprints.select(
        struct(*keys).alias("keys"), _decode_lanes(col("fingerprint")).alias("lanes")
    )
    totals = (F.sum(col("lanes")[lane].cast("decimal(10)")) for lane in range(_LANES))
    sums = array(*(zeroifnull((total % (_MASK + 1)).cast("long")) for total in totals))
    return (
        lanes.groupBy("keys")
        .agg(sums.alias("sums"))
        .select("keys.*", _encode_lanes(col("sums")).alias("fingerprint"))
    )
