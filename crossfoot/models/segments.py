"""Company segmentation by size and booking behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
)

from crossfoot.folders import materialise
from crossfoot.operators.lines import RETURN

FEATURES = ["log_lines", "return_share", "incomplete_share", "label_count"]
_SEED = 1404
# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_company_features(df: DataFrame, min_rows: int) -> DataFrame:
    """Build clustering features for each company with at least ``min_rows`` rows."""
    is_incomplete = expr(
        "currency_label IS NULL OR net_amount IS NULL OR real_amount IS NULL"
    )
    label_counts = (
        df.filter(isnotnull("company_code"))
        .groupBy("company_code", "currency_label")
        .agg(
            count("*").alias("lines"),
            count_if(col("invoice_type") == RETURN).alias("returns"),
            count_if(is_incomplete).alias("incomplete"),
        )
    )
    line_count = F.sum("lines")
    return (
        label_counts.groupBy("company_code")
        .agg(
            line_count.alias("lines"),
            log(line_count).alias("log_lines"),
            (F.sum("returns") / line_count).alias("return_share"),
            (F.sum("incomplete") / line_count).alias("incomplete_share"),
            count("currency_label").alias("label_count"),
        )
        .filter(col("lines") >= min_rows)
        .drop("lines")
    )


def segment(features_df: DataFrame, num_segments: int) -> DataFrame:
    """Assign each company a ``segment`` using k-means on the standardised features."""
    companies = materialise(features_df)
    feature_stats = companies.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not z_scores:
        return companies.withColumn("segment", lit(0))
    scaled_df = companies.withColumn("features", array_to_vector(array(*z_scores)))
    # The row solver handles fewer distinct companies than segments; the block solver does not.
    k_means = KMeans(
        k=num_segments,
        seed=_SEED,
        maxIter=100,
        tol=0.005,
        solver="row",
        predictionCol="segment",
    )
    return k_means.fit(scaled_df).transform(scaled_df).drop("features")
