"""Assign a unique surrogate to each PII entity in a corpus and substitute it into the texts."""

from functools import reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    mode,
    nvl,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from crossfoot.folders import materialise
from crossfoot.llm.batches import iter_matching_texts
from crossfoot.llm.frames import unpack_document
from crossfoot.llm.pii import entities, names, surrogates
from crossfoot.llm.pii.usage import filter_name_pairs
from crossfoot.llm.spans import replace_spans
from crossfoot.llm.staging import join_by_row, stage_bucketed
from crossfoot.llm.texts import text_or_empty
from crossfoot.operators.joins import lookup

_ENTITY_KEY = ["kind", "value"]
_MENTION_TYPE = pa.struct(
    zip(entities.Mention._fields, [pa.int64()] * 2 + [pa.string()] * 5)
)
_PAIR_TYPE = pa.struct({"first": pa.string(), "second": pa.string()})
_FINDINGS_TYPE = pa.struct(
    {"mentions": pa.list_(_MENTION_TYPE), "pairs": pa.list_(_PAIR_TYPE)}
)


def _drop_overlaps(mentions: list[entities.Mention]) -> list[entities.Mention]:
    non_overlapping = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping


def _may_contain_pii(text: Column) -> Column:
    """Return a cheap prefilter that is true for every text with detectable PII."""

    @arrow_udf("boolean")
    def matches_prefilter(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(
            texts, f"{entities.PREFILTER_PATTERN}|{names.HINT}"
        )

    return matches_prefilter(text)


def findings(text: Column) -> Column:
    """Return a struct of the text's PII ``mentions`` and the word ``pairs`` that may be names."""

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def detect(texts: pa.Array) -> pa.Array:
        results = [names.NameCandidates([], []) for _ in range(len(texts))]
        for i, doc_text in iter_matching_texts(texts, names.HINT):
            results[i] = names.find_names(doc_text)
        for i, doc_text in iter_matching_texts(texts, entities.PREFILTER_PATTERN):
            results[i].mentions.extend(entities.find_pattern_mentions(doc_text))
        return pa.array(
            [(_drop_overlaps(mentions), pairs) for mentions, pairs in results],
            _FINDINGS_TYPE,
        )

    return detect(text)


def _confirm_mentions(candidate_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the mentions in each ``row``, dropping those from pairs that corpus statistics do not confirm as names.

    Given names are inferred from the words after a title and from email addresses of the form ``given.surname@``.
    """
    mentions, pairs = (
        candidate_docs.select("row", inline(f"findings.{field}"))
        for field in ("mentions", "pairs")
    )
    confirmed = mentions.where(isnull("hangs_on"))
    if pairs.isEmpty():
        return confirmed
    email_name = when(
        col("kind") == "email", regexp_extract("value", r"^(\p{L}+)[._]\p{L}", 1)
    )
    given_names = confirmed.select(
        when(col("kind") == names.GIVEN_NAME, col("value")).otherwise(email_name)
    )
    name_words = filter_name_pairs(pairs, given_names, docs).select(
        "row", explode(array("first", "second")).alias("hangs_on")
    )
    return materialise(
        confirmed.unionByName(
            mentions.join(name_words, ["row", "hangs_on"], "left_semi")
        )
    )


def _surrogate_candidate(key: bytes, attempt: int) -> Column:
    @arrow_udf("string")
    def propose(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                surrogates.propose_surrogate(key, attempt, **entity)
                for entity in batch.to_pylist()
            ],
            pa.string(),
        )

    return propose(struct("*"))


def _formatted_surrogate() -> Column:
    @arrow_udf("string")
    def format_surrogates(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                surrogates.match_mention_format(**mention)
                for mention in batch.to_pylist()
            ],
            pa.string(),
        )

    return format_surrogates(struct("spelling", *_ENTITY_KEY, "surrogate"))


def _assign_unique_surrogates(pending: DataFrame, key: bytes) -> DataFrame:
    """Assign each entity a ``surrogate`` that is unique within its kind.

    A candidate is rejected if it collides with a real value in the corpus, is already assigned, or is also proposed
    for a smaller value. The entity then retries with a new candidate. Initials and known given names are only
    permuted among themselves, which keeps them distinct.
    """
    pending = materialise(pending)
    is_known_name = (col("kind") == names.GIVEN_NAME) & col("value").isin(
        *names.GIVEN_NAME_LOOKUP
    )
    reserved = [
        pending.where(~is_known_name & (col("kind") != names.INITIAL)).selectExpr(
            "kind", "value AS surrogate"
        )
    ]
    assigned, join_keys = [], ["kind", "surrogate"]
    for attempt in count():
        candidates = pending.withColumn("surrogate", _surrogate_candidate(key, attempt))
        available = candidates.join(
            reduce(DataFrame.unionByName, reserved), join_keys, "left_anti"
        )
        assigned.append(
            materialise(available.groupBy(join_keys).agg(F.min("value").alias("value")))
        )
        if assigned[-1].count() == pending.count():
            return reduce(DataFrame.unionByName, assigned)
        reserved.append(assigned[-1].select(join_keys))
        pending = materialise(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign one ``surrogate`` per distinct ``kind`` and ``value``, using the entity's most frequent ``gender``.

    Email addresses are processed last so that any names they contain can reuse those names' surrogates.
    """
    distinct = mentions.groupBy(_ENTITY_KEY).agg(
        mode("gender", deterministic=True).alias("gender")
    )
    non_emails = _assign_unique_surrogates(distinct.where("kind != 'email'"), key)
    emails = distinct.where("kind = 'email'")

    words = regexp_extract_all(substring_index("value", "@", 1), lit(r"\p{L}+"), 0)
    variants = flatten(transform(words, lambda word: array(word, substr(word, lit(2)))))
    email_tokens = emails.select(
        col("value").alias("address"), explode(array_distinct(variants)).alias("value")
    )
    name_surrogates = non_emails.where(col("kind").isin(*names.NAME_KINDS))
    matched_names = sort_array(collect_list(array("kind", "value", "surrogate"))).alias(
        "names"
    )
    email_names = (
        lookup(email_tokens, name_surrogates, ["value"], "inner")
        .groupBy(col("address"))
        .agg(matched_names)
    )
    return non_emails.unionByName(
        _assign_unique_surrogates(
            emails.join(
                email_names.withColumnRenamed("address", "value"), "value", "left"
            ),
            key,
        )
    )


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add a ``replaced`` column listing the affected spans.

    Detects names, email and IP addresses, and phone, card, bank account and social security numbers.
    Entities map one-to-one to surrogates across the corpus, and the result is deterministic for a given
    ``key`` and corpus. Each span has a ``kind``, a ``replacement``, and ``start`` and ``end`` code point offsets
    into the original text. Null texts and texts without PII are unchanged and have no spans.
    The cost per text is linear in its length and number of spans.

    Texts that do not match the prefilter pass straight through. The rest, and the values detected in them, are stored
    under ``spark.checkpoint.dir`` until the application ends.
    """
    text = text_or_empty()
    candidate_docs = stage_bucketed(
        docs.where(_may_contain_pii(text)), findings=findings(text)
    )
    mentions = _confirm_mentions(candidate_docs, docs)
    replacements = lookup(
        mentions, assign_surrogates(mentions, key), _ENTITY_KEY
    ).withColumn("replacement", _formatted_surrogate())

    spans = sort_array(
        collect_list(struct("start", "end", "kind", "replacement"))
    ).alias("replaced")
    joined = join_by_row(
        candidate_docs, replacements.groupBy("row").agg(spans), "left"
    ).select("document", "replaced")
    passthrough_docs = docs.where(~_may_contain_pii(text)).select(
        struct("*").alias("document")
    )
    result = unpack_document(
        joined.unionByName(passthrough_docs, allowMissingColumns=True), "replaced"
    )
    replaced = col("replaced")
    return result.withColumns(
        {
            "text": replace_spans(col("text"), replaced),
            "replaced": nvl(replaced, array()),
        }
    )
