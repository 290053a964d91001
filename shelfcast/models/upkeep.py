"""Model maintenance: refit triggers, drift detection and champion/challenger evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import mae
from shelfcast.functions.money import coalesce_zero
from shelfcast.series import SeriesSpec

# Lower bound on the standard error, so that errors below one cent never count as drift.
MIN_ERROR = 0.01


def detect_history_changes(
    before: DataFrame, after: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Compare two snapshots of totals and return ``action`` and ``changed_weeks`` per series."""
    previous = before.select(*spec.grain, F.col(spec.value).alias("old"))
    changed_count = F.count_if(coalesce_zero("old") != coalesce_zero(spec.value))
    action = (
        F.when(F.count("old") == 0, "new")
        .when(changed_count > 0, "refit")
        .otherwise("kept")
    )
    grouped = after.join(previous, spec.grain, "full").groupBy(*spec.keys)
    return grouped.agg(action.alias("action"), changed_count.alias("changed_weeks"))


def compute_drift_scores(aligned: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Compute ``drift_score``, the mean standardized forecast error, for each series.

    Random errors cancel out, so a score far from 0 indicates persistent forecast bias.
    """
    error = F.col("actual_sales") - F.col("forecast_value")
    standardized_error = error / F.greatest("standard_error", F.lit(MIN_ERROR))
    return aligned.groupBy(*spec.keys).agg(
        F.avg(standardized_error).alias("drift_score")
    )


def evaluate_challengers(
    champions: DataFrame, challengers: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Compare the MAE of two aligned forecasts per series and add the promotion ``decision``."""
    error = mae(F.col("actual_sales"), F.col("forecast_value"))
    keys = list(spec.keys)
    champion_errors = champions.groupBy(keys).agg(error.alias("champion_mae"))
    challenger_errors = challengers.groupBy(keys).agg(error.alias("challenger_mae"))
    decision = (
        F.when(F.isnull("challenger_mae"), "steady")
        .when(F.isnull("champion_mae"), "enrolled")
        .when(F.col("challenger_mae") < F.col("champion_mae"), "promoted")
        .otherwise("rejected")
    )
    return champion_errors.join(challenger_errors, keys, "full").withColumn(
        "decision", decision
    )
