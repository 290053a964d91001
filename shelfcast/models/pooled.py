"""Pooled regression across all weekly series, so short and sparse series benefit from shared data.

History is split into horizon-length blocks ending at the cutoff. Each panel row becomes one
training example, with features based on the data available at the start of its block.
Sales are scaled by each series' root mean square (RMS) so all series can share coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import periods_between
from shelfcast.series import WEEKLY, WEEKS_PER_YEAR, Span
from shelfcast.sources.folders import Folder, materialized, temporary
from shelfcast.sources.tables import Table

# Rolling window sizes, in weeks, for the level features.
LEVEL_WIDTHS = (4, 13, 52, 156)

# Prior weight, in series-weeks, that shrinks a category's seasonal index towards 1.
INDEX_PRIOR = 10.0

RIDGE_PENALTY = 1e-5


@dataclass(frozen=True)
class PooledModel:
    """A pooled ``regression`` and a ``season`` table of seasonal indices by category and week."""

    regression: LinearRegressionModel
    season: DataFrame

    @classmethod
    def train(
        cls, panel: DataFrame, flag_cols: Sequence[str], forecast_span: Span
    ) -> PooledModel:
        """Train on the weeks before ``forecast_span`` in a gap-free panel with ``flag_cols``."""
        scaled_df = _scale_by_rms(
            panel.filter(F.col(WEEKLY.time) < forecast_span.first), forecast_span
        )
        season_df = materialized(_seasonal_index(scaled_df))
        features_df = _build_features(
            scaled_df, season_df, flag_cols, forecast_span
        ).filter("origin IS NOT NULL")
        estimator = LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY, fitIntercept=False
        )
        labelled_df = features_df.select("features", F.col("y").alias("label"))
        with temporary(labelled_df, panel.sparkSession) as train_df:
            if train_df.isEmpty():
                raise ValueError(
                    "no series has more than a horizon of weeks to learn from"
                )
            return cls(estimator.fit(train_df), season_df)

    def forecast(
        self, panel: DataFrame, flag_cols: Sequence[str], forecast_span: Span
    ) -> DataFrame:
        """Forecast ``forecast_span``. The panel must cover it, but those sales are not features."""
        features_df = _build_features(
            _scale_by_rms(panel, forecast_span), self.season, flag_cols, forecast_span
        )
        return self.regression.transform(
            features_df.filter(forecast_span.covers(WEEKLY.time))
        ).select(
            F.col(WEEKLY.time).alias("forecast_date"),
            *WEEKLY.keys,
            F.col(WEEKLY.value).alias("actual_sales"),
            (F.col("prediction") * F.col("scale")).alias("forecast_value"),
        )

    def save(self, folder: Folder) -> None:
        self.regression.write().overwrite().save((folder / "regression").path)
        Table(folder / "season").replace(self.season)

    @classmethod
    def load(cls, folder: Folder) -> PooledModel:
        regression = LinearRegressionModel.load((folder / "regression").path)
        return cls(regression, Table(folder / "season").read())


def _scale_by_rms(panel: DataFrame, forecast_span: Span) -> DataFrame:
    """Add each series' historical RMS as ``scale`` and its scaled historical sales as ``y``."""
    past_sales = F.when(
        F.col(WEEKLY.time) < forecast_span.first, F.col(WEEKLY.value).cast("double")
    )
    return panel.withColumn(
        "scale", F.sqrt(F.avg(past_sales * past_sales).over(WEEKLY.whole))
    ).withColumns(
        {
            "y": F.coalesce(F.try_divide(past_sales, "scale"), F.lit(0.0)),
            "week_of_year": F.least(F.weekofyear(WEEKLY.time), F.lit(WEEKS_PER_YEAR)),
        }
    )


def _seasonal_index(scaled_df: DataFrame) -> DataFrame:
    """Compute each category's week-of-year index, relative to series means since the first sale."""
    clipped_sales = F.greatest("y", F.lit(0.0))
    active_df = scaled_df.withColumn(
        "so_far", F.max(clipped_sales).over(WEEKLY.so_far)
    ).filter("so_far > 0")
    seasonal_index = (F.sum(clipped_sales) + INDEX_PRIOR) / (
        F.sum("usual") + INDEX_PRIOR
    )
    return (
        active_df.withColumn("usual", F.avg(clipped_sales).over(WEEKLY.whole))
        .groupBy("category_name", "week_of_year")
        .agg(seasonal_index.alias("index"))
    )


def _build_features(
    scaled_df: DataFrame,
    season_df: DataFrame,
    flag_cols: Sequence[str],
    forecast_span: Span,
) -> DataFrame:
    """Add each week's ``features`` vector, using history up to the end of the previous block."""
    seasonal_index = F.coalesce("index", F.lit(1.0))
    running_totals = F.struct(
        F.sum("y").over(WEEKLY.so_far).alias("y"),
        F.sum(seasonal_index).over(WEEKLY.so_far).alias("index"),
        F.sum(F.col("y") * F.col("y")).over(WEEKLY.so_far).alias("squares"),
        F.count("*").over(WEEKLY.so_far).alias("weeks"),
    )
    lead = (
        F.pmod(
            periods_between(F.lit(forecast_span.first), WEEKLY.time), len(forecast_span)
        )
        + 1
    )
    cumulative_df = scaled_df.join(
        season_df, ["category_name", "week_of_year"], "left"
    ).withColumns({"running": running_totals, "lead": lead})

    def rolling_sum(field: str, weeks: int) -> Column:
        running_total = F.col("running")[field]
        return running_total - F.lag(running_total, weeks, 0).over(WEEKLY.ordered)

    # Close to 1 for constant weekly sales and close to 0 for highly intermittent sales.
    demand_stability = F.try_divide(
        rolling_sum("y", WEEKS_PER_YEAR) ** 2,
        rolling_sum("weeks", WEEKS_PER_YEAR) * rolling_sum("squares", WEEKS_PER_YEAR),
    )
    state = F.struct(
        F.array(
            *(rolling_sum("y", w) / rolling_sum("index", w) for w in LEVEL_WIDTHS)
        ).alias("levels"),
        F.coalesce(demand_stability, F.lit(0.0)).alias("steadiness"),
    )
    preceding_window = WEEKLY.ordered.rowsBetween(Window.unboundedPreceding, -1)
    origin_df = cumulative_df.withColumn(
        "state", F.when(F.col("lead") == len(forecast_span), state)
    ).withColumn("origin", F.last("state", ignorenulls=True).over(preceding_window))

    levels = [F.col("origin.levels")[i] for i in range(len(LEVEL_WIDTHS))]
    month_level, quarter_level, year_level, _ = levels
    features = [
        *(level * seasonal_index for level in levels),
        *(level * seasonal_index * F.col("origin.steadiness") for level in levels),
        (month_level - year_level) * F.col("lead") / len(forecast_span),
        quarter_level,
        *(quarter_level * F.col(flag) for flag in flag_cols),
    ]
    vector = array_to_vector(
        F.array(*(F.coalesce(value, F.lit(0.0)) for value in features))
    )
    return origin_df.withColumn("features", vector)
