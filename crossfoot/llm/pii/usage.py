"""Distinguish names from common words using corpus-wide capitalisation statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from crossfoot.folders import materialise
from crossfoot.llm.batches import BATCH_BYTES, rebatch_by_bytes
from crossfoot.llm.frames import broadcast_if_small
from crossfoot.llm.texts import text_or_empty
from crossfoot.operators.joins import lookup

# A word counts as common if more than this fraction of its occurrences are lowercase.
_LOWER_CASE_THRESHOLD = 0.1
_PUNCTUATION = string.punctuation + "«»„“”‘’¿¡…"


def _count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in rebatch_by_bytes(
        (batch["text"] for batch in batches), 4 * BATCH_BYTES
    ):
        tokens = pc.ascii_split_whitespace(texts).flatten().dictionary_encode()
        spellings = pc.utf8_trim(tokens.dictionary, _PUNCTUATION)
        words = pc.utf8_lower(spellings)
        counts = pa.array(np.bincount(tokens.indices))
        lowercase_counts = pc.if_else(pc.equal(words, spellings), counts, 0)
        yield pa.record_batch(
            {"word": words, "count": counts, "lower": lowercase_counts}
        )


def find_common_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Return each ``word`` in ``words`` that is often lowercase in the corpus, ignoring occurrences in addresses."""
    counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_spellings, "word string, count long, lower long"
    )
    candidate_counts = counts.join(
        broadcast_if_small(words.distinct()), "word", "left_semi"
    )
    lowercase_ratios = candidate_counts.groupBy("word").agg(
        (F.sum("lower") / F.sum("count")).alias("share")
    )
    return materialise(
        lowercase_ratios.filter(col("share") > _LOWER_CASE_THRESHOLD).select("word")
    )


def filter_name_pairs(
    pairs: DataFrame, given_names: DataFrame, docs: DataFrame
) -> DataFrame:
    """Keep the ``pairs`` of capitalised words (``first``, ``second``) that are classified as names.

    The first must not be a common word. The second may be one, such as Brown, if the first is in ``given_names``.
    """
    common_words = find_common_words(
        docs, pairs.select(explode(array("first", "second")).alias("word"))
    )
    pairs = lookup(pairs, common_words.toDF("first"), ["first"], "left_anti")
    pairs = lookup(
        pairs,
        common_words.selectExpr("word AS second", "TRUE AS is_ordinary"),
        ["second"],
    )
    pairs = lookup(
        pairs,
        given_names.toDF("first").distinct().selectExpr("*", "TRUE AS is_given"),
        ["first"],
    )
    return pairs.filter("is_ordinary IS NULL OR is_given").drop(
        "is_ordinary", "is_given"
    )
