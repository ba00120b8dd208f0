"""Coverage reports and alias suggestions for free-text currency labels.

Rows are aggregated by label first, so that text is cleaned and compared once per distinct label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode_outer,
    isnotnull,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    when,
)

from crossfoot.functions.text import normalise, strip_label, remove_char_at
from crossfoot.operators.currency import with_currency_code


def compute_label_coverage(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """List each feed's labels with the currency codes matched by their raw and stripped forms."""
    label = col("currency_label")
    label_counts = rows.groupBy("feed", label).agg(
        count("*").alias("row_count"),
        count_distinct("company_code").alias("company_count"),
    )
    with_exact_code = with_currency_code(label_counts, aliases, label, "exact_code")
    return with_currency_code(
        with_exact_code, aliases, strip_label(label), "stripped_code"
    ).select("feed", label, "exact_code", "stripped_code", "row_count", "company_count")


def _with_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into one row per ``variant``: the original string and each single-character deletion.

    Strings within edit distance 1 of each other always share a variant.
    """
    position = explode_outer(sequence(lit(0), length(column)))
    variant = remove_char_at(col(column), col("position"))
    return (
        df.withColumn("position", position)
        .withColumn("variant", variant)
        .drop("position")
    )


def suggest_aliases(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """List every unmatched label with the closest alias, if any, within edit distance 1 of its normalised form."""
    normalised_aliases = aliases.select(
        col("currency_label").alias("suggested_label"),
        col("currency_code").alias("suggested_code"),
        normalise(col("currency_label")).alias("known_form"),
    )
    # A label at least two characters longer than every alias cannot match, so skip generating its variants.
    max_alias_length = normalised_aliases.agg(F.max(length("known_form"))).scalar()
    normalised_label = normalise(col("currency_label"))
    unmatched_labels = (
        rows.filter(isnotnull("currency_label"))
        .groupBy("currency_label")
        .agg(count("*").alias("row_count"))
        .join(aliases, "currency_label", "left_anti")
        .withColumn(
            "form",
            when(length(normalised_label) <= max_alias_length + 1, normalised_label),
        )
    )
    distance = levenshtein("form", "known_form").alias("edit_distance")
    best_match = F.min(
        when(distance <= 1, struct(distance, "suggested_label", "suggested_code"))
    )
    return (
        _with_deletion_variants(unmatched_labels, "form")
        .join(
            _with_deletion_variants(normalised_aliases, "known_form"), "variant", "left"
        )
        .groupBy("currency_label", "row_count")
        .agg(best_match.alias("best"))
        .select(
            "currency_label",
            "row_count",
            "best.suggested_label",
            "best.suggested_code",
            "best.edit_distance",
        )
    )
