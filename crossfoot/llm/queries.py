"""Queries that apply each operator to the full ``documents`` or ``conversations`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    btrim,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    when,
)

from crossfoot.llm import bpe, language, mixing, quality, sharding, token_counts
from crossfoot.llm.alignment import links
from crossfoot.llm.alignment.aligner import Aligner
from crossfoot.llm.jaccard.join import find_near_duplicates
from crossfoot.llm.minhash.dedup import deduplicate
from crossfoot.llm.pii.replace import replace_personal_data
from crossfoot.llm.texts import text_or_empty
from crossfoot.llm.trie.prefixes import build_trie
from crossfoot.llm.vocabularies import vocabulary_path
from crossfoot.session import configure_existing_session

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SOURCE_WEIGHTS = (5, 2, 1)
# Anyone who knows the key can test guesses against the surrogates. Pass a secret key for real data.
PUBLIC_KEY = "public key for trials"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    configure_existing_session(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversation turns, with columns ``conv_id``, ``turn``, ``role`` and ``text``."""
    configure_existing_session(spark)
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text. Return the token count and digests of the token ids and the decoded text."""
    vocabulary = bpe.read_vocabulary(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each text's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    encoder = token_counts.read_encoder(vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    return token_counts.count_tokens(read_documents(spark, data_dir), encoder).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language. A quarter of the documents are excluded from training and flagged ``held_out``.

    Documents with a null id belong to neither split: they are not used for training and are not flagged.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = language.identify_language(
        docs, language.train(docs.filter(~is_held_out)), columns=["doc_id"]
    )
    return predictions.select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix, cycling ``SOURCE_WEIGHTS``."""
    weights = mixing.cyclic_weights(*SOURCE_WEIGHTS)
    return mixing.mix_sources(
        read_documents(spark, data_dir), weights, columns=["doc_id"]
    ).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's basic counts, whether it fails a base rule, and whether it passes all rules."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.apply_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *metrics,
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("reasons"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes across shards and co-locating duplicate texts.

    The strategy (``law``) is byte balancing, so ``grown_shard``, the assignment after adding a shard, is always null.
    """
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return sharding.assign_shards(
        docs, shards, sharding.duplicate_text_groups(), columns=["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def surrogate_texts(
    spark: SparkSession, data_dir: str, key: str = PUBLIC_KEY
) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with the number and kinds of replacements."""
    return replace_personal_data(read_documents(spark, data_dir), key.encode()).select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("replaced.kind")), ",").alias("kinds"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate connected component, and edge count."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return find_near_duplicates(docs).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def minhash_components(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count, near-duplicate component, and whether MinHash deduplication keeps it."""
    dedup_results = deduplicate(
        read_documents(spark, data_dir).select("doc_id", "text"), percent=percent
    )
    return dedup_results.select("doc_id", "n_shingles", "component_id", "kept")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct conversation prefix, and how much text is saved by processing shared turns once."""
    return build_trie(read_conversations(spark, data_dir)).report()


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's tokens across two tokenizers, and report how frequent its alignment links are in the corpus."""
    docs = read_documents(spark, data_dir)
    aligner = Aligner(
        *(vocabulary_path(name, tokenizer_dir) for name in ALIGNED_VOCABULARIES)
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = links.align(docs, aligner, links.count_links(docs, aligner))
    return aligned.select("doc_id", *links.MEASURES, digest.alias("groups_sha256"))
