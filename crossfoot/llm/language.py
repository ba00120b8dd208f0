"""Language identification that scores words first and backs off to character n-grams.

A word seen in any language is scored by its log frequency in each. An out-of-vocabulary word gets the average
score of its longest known n-grams (Jauhiainen, Lindén and Jauhiainen, "HeLI", 2016).

The model is a table of all features, however rare. Frequent features are broadcast and score nearly all words
during the scan; only the remaining words are joined to the table. Scores are fixed-point integers, so the result
does not depend on the broadcast threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    collect_list,
    desc,
    exp,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    map_from_entries,
    nullif,
    rank,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from crossfoot.folders import materialise
from crossfoot.functions.evaluation import let
from crossfoot.llm.batches import BATCH_BYTES, rebatch_by_bytes, list_sums
from crossfoot.llm.frames import literal_array, unpack_document
from crossfoot.llm.staging import join_by_row, stage_bucketed
from crossfoot.llm.texts import text_or_empty
from crossfoot.operators.joins import lookup

UNDETERMINED = "und"
BROADCAST_ENTRIES = 2_000_000

_WORDS = 0
_GRAM_LENGTHS = (4, 3, 2, 1)
# A feature missing from a language is treated as this many times rarer than one seen once in the largest language.
_PENALTY = 10
# Score units per nat, that is, per factor of e in likelihood.
_FIXED_POINT_SCALE = 1 << 16
_LANGUAGES_PER_FULL_BATCH = 8
# Features with a lower count are cheaper to join than to broadcast, however small the model.
_BROADCAST_THRESHOLD = 4
# This seed makes word hashes match Spark's ``xxhash64``.
_SPARK_SEED = 42


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages``, by descending word count, and a table of every ``feature`` with its ``count`` and ``gains``.

    ``gains`` maps the index of each language that has the feature to its log-likelihood ratio over a missing feature.
    """

    languages: list[str]
    features: DataFrame


class _WordBatch:
    """A batch of texts tokenised into lowercase runs of letters. Each distinct whitespace token is split only once."""

    def __init__(self, texts: pa.Array):
        self._chunks = pc.ascii_split_whitespace(texts)
        chunks = self._chunks.flatten().dictionary_encode()
        self._parts = pc.split_pattern_regex(
            pc.utf8_lower(chunks.dictionary), r"[^\pL\pM]+"
        )
        words = self._parts.flatten().dictionary_encode()
        self._chunk_codes = chunks.indices.to_numpy()
        self._word_codes = words.indices.to_numpy()
        self.distinct = words.dictionary

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        chunk_counts = np.bincount(self._chunk_codes)[
            pc.list_parent_indices(self._parts).to_numpy()
        ]
        return np.bincount(self._word_codes, chunk_counts).astype(np.int64)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one row per distinct word, over the words of each text."""
        return list_sums(
            list_sums(values[self._word_codes], self._parts)[self._chunk_codes],
            self._chunks,
        )

    def listed(self, word_mask: np.ndarray) -> pa.ListArray:
        """For each text, list every ``word`` selected by a mask over the distinct words, with its count (``times``)."""
        is_selected = word_mask[self._word_codes]
        sizes = list_sums(is_selected.astype(np.int64), self._parts)
        codes_by_chunk = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)), self._word_codes[is_selected]
        )
        chunk_ids = np.flatnonzero(sizes[self._chunk_codes])
        text_ids = np.repeat(
            pc.list_parent_indices(self._chunks).to_numpy()[chunk_ids],
            sizes[self._chunk_codes[chunk_ids]],
        )
        codes = codes_by_chunk.take(self._chunk_codes[chunk_ids]).flatten().to_numpy()
        pairs, counts = np.unique(text_ids << 32 | codes, return_counts=True)
        word_counts = pa.StructArray.from_arrays(
            [self.distinct.take(pairs % (1 << 32)), counts], ["word", "times"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(pairs >> 32, np.arange(len(self._chunks) + 1)), word_counts
        )


def _features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words, or of their n-grams after space padding, and the word index of each hash."""
    strings = words.to_numpy(zero_copy_only=False)
    if order == _WORDS:
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(word.encode(), _SPARK_SEED) for word in strings),
            np.uint64,
        )
        return hashes.view(np.int64), np.arange(len(words))
    code_points = np.frombuffer(
        "".join(f" {word} " for word in strings).encode("utf-32-le"), np.uint32
    )
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    starts = np.flatnonzero(
        word_ids[order - 1 :] == word_ids[: max(len(word_ids) - order + 1, 0)]
    )
    hashes = np.full(len(starts), order, np.int64)
    for offset in range(order):
        hashes = hashes * 0x5851F42D4C957F2D + code_points[starts + offset]
    return hashes, word_ids[starts]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in rebatch_by_bytes(
                [batch["text"].filter(pc.equal(batch["lang"], lang))], 2 * BATCH_BYTES
            ):
                words = _WordBatch(texts)
                langs = pa.repeat(lang, len(words.distinct))
                yield pa.record_batch(
                    {"lang": langs, "word": words.distinct, "count": words.counts()}
                )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for order in (_WORDS, *_GRAM_LENGTHS):
            hashes, word_ids = _features(batch["word"], order)
            features = pa.table(
                {
                    "lang": batch["lang"].take(word_ids),
                    "feature": hashes,
                    "n": batch["count"].take(word_ids),
                }
            )
            counts = features.group_by(
                ["lang", "feature"], use_threads=False
            ).aggregate([("n", "sum")])
            yield from counts.append_column(
                "order", pa.repeat(order, len(counts))
            ).to_batches()


def train(docs: DataFrame) -> LanguageModel:
    """Train a model on the word and n-gram counts of all documents with a ``lang``. Rare features are not pruned."""
    labelled = docs.filter(isnotnull("lang") & isnotnull("text")).select("lang", "text")
    words = labelled.mapInArrow(
        _count_words, "lang string, word string, count long"
    ).filter("word != ''")
    words = words.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    counts = words.mapInArrow(
        _count_features, "lang string, feature long, n_sum long, order long"
    )
    counts = materialise(
        counts.groupBy("lang", "order", "feature").agg(F.sum("n_sum").alias("count"))
    )

    totals = counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    totals = materialise(
        totals.withColumn("largest", F.max("total").over(Window.partitionBy("order")))
    )
    languages = [
        row.lang
        for row in totals.filter(col("order") == _WORDS)
        .orderBy(desc("total"), "lang")
        .collect()
    ]
    lang_id = (
        array_position(literal_array(languages or [UNDETERMINED]), col("lang")) - 1
    )
    gain = F.round(
        _FIXED_POINT_SCALE
        * log(col("count") / col("total") * col("largest") * _PENALTY)
    ).cast("long")
    gains = map_from_entries(collect_list(struct(lang_id, gain))).alias("gains")
    features = (
        lookup(counts, totals, ["lang", "order"])
        .groupBy("feature")
        .agg(F.sum("count").alias("count"), gains)
    )
    return LanguageModel(languages, materialise(features))


class _FrequentFeatures:
    """A lookup table of a model's most frequent features, broadcast to every task."""

    def __init__(self, features: pa.Table, width: int):
        features = features.sort_by("feature")
        gains = features["gains"].combine_chunks()
        self._width = width
        self._features = features["feature"].to_numpy()
        self._edges = gains.offsets.to_numpy()
        self._langs, self._gains = (
            column.to_numpy().astype(np.int32) for column in (gains.keys, gains.items)
        )

    def _sums(
        self, hashes: np.ndarray, word_ids: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's gain per language from its frequent features, and a mask of the hashes that were found."""
        starts, ends = (
            self._edges[np.searchsorted(self._features, hashes, side)]
            for side in ("left", "right")
        )
        lengths = ends - starts
        entries = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        flat_indices = np.repeat(word_ids, lengths) * self._width + self._langs[entries]
        sums = np.bincount(flat_indices, self._gains[entries], num_words * self._width)
        return sums.astype(np.int64).reshape(num_words, self._width), lengths > 0

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words``, the gain ``sums`` of its frequent words, and its unscored words as ``rest``.

        ``n_words`` is 0 for a text without letters.
        """
        words = _WordBatch(texts)
        sums, is_frequent = self._sums(
            *_features(words.distinct, _WORDS), len(words.distinct)
        )
        is_word = pc.binary_length(words.distinct).to_numpy() > 0
        totals = words.per_text(np.column_stack([is_word, sums]))
        fields = {
            "n_words": pc.if_else(
                pc.match_substring_regex(texts, r"\pL"), pa.array(totals[:, 0]), 0
            ),
            "sums": pa.ListArray.from_arrays(
                self._width * np.arange(len(texts) + 1), totals[:, 1:].ravel()
            ),
            "rest": words.listed(is_word & ~is_frequent),
        }
        return pa.record_batch(fields).to_struct_array()

    def back_off(self, unseen: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit a row per word and n-gram ``length``, backing off until the word has a frequent n-gram.

        Each row has the count of frequent n-grams (``known``), their summed ``gains``, and the remaining n-grams
        (``others``), which may be rare or out of vocabulary.
        """
        for length in _GRAM_LENGTHS:
            hashes, word_ids = _features(unseen["word"], length)
            sums, is_frequent = self._sums(hashes, word_ids, len(unseen))
            known_counts, (words, langs) = np.bincount(
                word_ids[is_frequent], minlength=len(unseen)
            ), np.nonzero(sums)
            indices = np.arange(len(unseen) + 1)
            fields = {
                "length": np.full(len(unseen), length),
                "known": known_counts,
                "gains": pa.MapArray.from_arrays(
                    np.searchsorted(words, indices), langs, sums[words, langs]
                ),
                "others": pa.ListArray.from_arrays(
                    np.searchsorted(word_ids[~is_frequent], indices),
                    hashes[~is_frequent],
                ),
            }
            yield pa.record_batch(
                dict(zip(unseen.column_names, unseen.columns)) | fields
            )
            unseen = unseen.filter(known_counts == 0)


def _min_broadcast_count(features: DataFrame, max_entries: int) -> int:
    """Return the minimum count for broadcasting a feature: a power of two that admits at most ``max_entries`` gains."""
    histogram = features.groupBy(F.length(F.bin("count")).alias("bits")).agg(
        F.sum(size("gains")).alias("entries")
    )
    rows = histogram.orderBy(desc("bits")).collect()
    running_totals = accumulate(row.entries for row in rows)
    return max(
        [
            _BROADCAST_THRESHOLD,
            *(
                1 << row.bits
                for row, total in zip(rows, running_totals)
                if total > max_entries
            ),
        ]
    )


def _compute_backoff_gains(
    unseen: DataFrame, rare_features: DataFrame, broadcast_features: Broadcast
) -> DataFrame:
    """Compute the n-gram backoff ``gain`` of each unseen ``word`` per ``row`` and ``lang``, weighted by ``times``."""

    def back_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            result
            for batch in batches
            for result in broadcast_features.value.back_off(batch)
        )

    schema = "row long, word string, times long, length long, known long, gains map<long, long>, others array<long>"
    word_keys = ["row", "word", "times"]
    probed = materialise(unseen.mapInArrow(back_off, schema))
    unmatched = probed.select(
        *word_keys, "length", lit(1).alias("known"), explode("others").alias("feature")
    )
    ngrams = (
        lookup(unmatched, rare_features, ["feature"], "inner")
        .drop("feature")
        .unionByName(probed.drop("others"))
    )

    is_longest = rank().over(Window.partitionBy(word_keys).orderBy(desc("length"))) == 1
    ngrams = (
        ngrams.filter("known > 0")
        .withColumn("is_longest", is_longest)
        .filter("is_longest")
    )
    ngrams = ngrams.withColumn(
        "known", F.sum("known").over(Window.partitionBy(word_keys))
    )
    by_lang = ngrams.select(
        *word_keys, "known", explode("gains").alias("lang", "gain")
    ).groupBy(*word_keys, "known", "lang")
    return by_lang.agg(expr("times * (sum(gain) DIV known)").alias("gain")).select(
        "row", "lang", "gain"
    )


def _compute_remaining_gains(
    documents: DataFrame, rare_features: DataFrame, broadcast_features: Broadcast
) -> DataFrame:
    """Compute the ``gains`` of each ``row`` from the words that the scan did not score."""
    remaining = documents.select("row", inline("scan.rest")).withColumn(
        "feature", xxhash64("word")
    )
    remaining = materialise(
        lookup(remaining, rare_features, ["feature"]).drop("feature")
    )
    word_gains = remaining.select("row", "times", explode("gains")).selectExpr(
        "row", "key AS lang", "times * value AS gain"
    )
    backoff_gains = _compute_backoff_gains(
        remaining.filter(isnull("gains")).drop("gains"),
        rare_features,
        broadcast_features,
    )
    sums = (
        word_gains.unionByName(backoff_gains)
        .groupBy("row", "lang")
        .agg(F.sum("gain").alias("gain"))
    )
    return sums.groupBy("row").agg(
        map_from_entries(collect_list(struct("lang", "gain"))).alias("gains")
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    columns: Sequence[str] = ("*",),
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Add ``lang_pred``, predicted from the full text alone, and ``score``, its probability for an average word.

    Null texts, texts without letters, and all texts under a model without languages get ``und`` and 0. Ties go to
    the language with the most training words. Only ``columns`` are carried into the result.
    """
    if not (num_languages := len(model.languages)):
        return docs.select(*columns).withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    is_frequent = col("count") >= _min_broadcast_count(
        model.features, broadcast_entries
    )
    frequent_features, rare_features = (
        model.features.filter(condition).drop("count")
        for condition in (is_frequent, ~is_frequent)
    )
    broadcast_features = docs.sparkSession.sparkContext.broadcast(
        _FrequentFeatures(frequent_features.toArrow(), num_languages)
    )
    batch_bytes = (
        BATCH_BYTES
        * _LANGUAGES_PER_FULL_BATCH
        // max(num_languages, _LANGUAGES_PER_FULL_BATCH)
    )

    @arrow_udf(
        "n_words long, sums array<long>, rest array<struct<word: string, times: long>>"
    )
    def score_frequent_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            broadcast_features.value.scan, rebatch_by_bytes(batches, batch_bytes)
        )

    def predict(scores: Column) -> Column:
        max_score = array_max(scores)
        n_words = nullif(col("scan.n_words"), lit(0))
        exp_sum = aggregate(
            scores,
            lit(0.0),
            lambda acc, score: acc
            + exp((score - max_score) / (_FIXED_POINT_SCALE * n_words)),
        )
        lang = when(
            n_words > 0,
            literal_array(model.languages)[array_position(scores, max_score) - 1],
        )
        return struct(
            lang.otherwise(UNDETERMINED).alias("lang_pred"),
            zeroifnull(1 / exp_sum).alias("score"),
        )

    documents = stage_bucketed(
        docs, columns, scan=score_frequent_words(text_or_empty())
    )
    scored = join_by_row(
        documents,
        _compute_remaining_gains(documents, rare_features, broadcast_features),
        "left",
    )
    scores = transform(
        "scan.sums",
        lambda scan_gain, lang_id: scan_gain
        + zeroifnull(try_element_at("gains", lang_id)),
    )
    return unpack_document(
        scored.select("document", inline(array(let(scores, predict)))),
        "lang_pred",
        "score",
    )
