"""Anomaly persistence prediction, using logistic regression on features available at observation time."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    row_number,
    tanh,
    when,
    zeroifnull,
)

from crossfoot.folders import materialise
from crossfoot.operators.history import number_runs, sightings
from crossfoot.operators.monthly import COMPANY_MONTH_KEY


def _build_labeled_examples(history: DataFrame, horizon: int) -> DataFrame:
    """Return each observation's ``features``, its outcome run ``horizon`` runs later and its ``still_open`` label."""
    # Derive a missing amount from the other amount and the report total.
    amounts = {
        "difference": expr("coalesce(difference, target_total - source_total)"),
        "source_total": expr("coalesce(source_total, target_total - difference)"),
    }
    observations = sightings(history.withColumns(amounts), tuple(amounts))
    runs = number_runs(
        history.dropna(subset=COMPANY_MONTH_KEY), ahead=horizon
    ).withColumnRenamed("next_run", "outcome_run")
    case_window = Window.partitionBy(COMPANY_MONTH_KEY).orderBy("run_no")
    log_gap, log_total = (
        log1p(F.abs(zeroifnull(name))) for name in ("difference", "source_total")
    )
    features = array(
        log_gap, tanh((log_gap - log_total) / 4), log(row_number().over(case_window))
    )
    still_open = count("*").over(case_window.rangeBetween(horizon, horizon)) > 0
    return observations.join(runs, "run_date").select(
        *COMPANY_MONTH_KEY,
        "run_date",
        "outcome_run",
        when(isnotnull("outcome_run"), still_open).alias("still_open"),
        features.alias("features"),
    )


def score_persistence(history: DataFrame, cutoff_date: int, horizon: int) -> DataFrame:
    """Predict the probability that each anomaly observed from ``cutoff_date`` on is open ``horizon`` runs later.

    The features are the gap's size, its size relative to the month's source total and the number of
    observations so far. Training uses only outcomes known before ``cutoff_date``.
    """
    examples = materialise(_build_labeled_examples(history, horizon)).withColumn(
        "features", array_to_vector("features")
    )
    train_df = examples.filter(col("outcome_run") < cutoff_date).selectExpr(
        "features", "CAST(still_open AS double) AS label"
    )
    inference_df = examples.filter(col("run_date") >= cutoff_date)

    train_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < positive_count < train_count:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        scored = model.transform(inference_df).withColumn(
            "score", F.round(vector_to_array("probability")[1], 8)
        )
    else:
        # The classifier needs both classes, so fall back to the Laplace-smoothed positive rate.
        scored = inference_df.withColumn(
            "score", lit((positive_count + 1) / (train_count + 2))
        )
    return scored.select(*COMPANY_MONTH_KEY, "run_date", "still_open", "score")
