"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the input data directory. Every row is
treated as a document regardless of its values, null text is treated as empty, and text is never truncated.
Columns outside ``DOCUMENT_COLUMNS`` are dropped, and empty input produces empty output. From the mix stage
onwards, the output also includes ``ORDER_COLUMNS``, which define the interleaved source order for training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from crossfoot.cli import main
from crossfoot.folders import materialise
from crossfoot.llm import bpe, mixing, quality, secret_scan
from crossfoot.llm.jaccard.join import find_near_duplicates
from crossfoot.llm.pii.replace import replace_personal_data
from crossfoot.llm.queries import BYTE_VOCABULARY, SOURCE_WEIGHTS, read_documents
from crossfoot.llm.staging import bucketed_join_scope
from crossfoot.llm.texts import text_or_empty
from crossfoot.llm.vocabularies import vocabulary_path
from crossfoot.session import configure_existing_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ORDER_COLUMNS = ["slot", "position", "epoch"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including null and empty ones. Duplicates are kept."""
    return (
        quality.apply_rules(docs.select(DOCUMENT_COLUMNS))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, with the lowest ``doc_id``. Documents with no words are all kept."""
    configure_existing_session(spark)
    return (
        find_near_duplicates(docs.select(DOCUMENT_COLUMNS))
        .filter("is_first")
        .select(DOCUMENT_COLUMNS)
    )


def _apply_span_replacements(docs: DataFrame, spans_col: str) -> DataFrame:
    n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified documents. No rows are dropped."""
    configure_existing_session(spark)
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    return _apply_span_replacements(
        secret_scan.redact(secret_scan.scan(docs.select(DOCUMENT_COLUMNS), model)),
        "secrets",
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights. Documents with no words are dropped."""
    configure_existing_session(spark)
    mix_plan = mixing.mix_sources(
        docs, mixing.cyclic_weights(*SOURCE_WEIGHTS), columns=DOCUMENT_COLUMNS
    )
    return mix_plan.whole_documents().select(*DOCUMENT_COLUMNS, *ORDER_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` (empty for null text) and flag whether decoding round-trips."""
    vocabulary = bpe.read_vocabulary(vocabulary_path(BYTE_VOCABULARY))
    order_cols = [name for name in ORDER_COLUMNS if name in docs.columns]
    # At this point the application also holds the query plans and generated code of all earlier stages.
    encoded_df = bpe.encode(
        docs.select(*DOCUMENT_COLUMNS, *order_cols), vocabulary, packed=True
    )
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        *order_cols,
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
    ("byte_bpe", tokenise),
]


def _materialise_bucketed(docs: DataFrame) -> DataFrame:
    with bucketed_join_scope(docs.sparkSession):
        return materialise(docs)


def run(
    spark: SparkSession, sf_dir: str, surrogate_key: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet.

    If a secret ``surrogate_key`` is given, PII is also replaced before the mix stage.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        if stage is mix and surrogate_key:
            docs = _materialise_bucketed(
                _apply_span_replacements(
                    replace_personal_data(docs, surrogate_key.encode()), "replaced"
                )
            )
        docs = _materialise_bucketed(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
