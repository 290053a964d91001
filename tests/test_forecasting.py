"""Tests for generating forecasts from a model table and evaluating their accuracy."""

import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.functions.metrics import get_bound_column_names, z_score
from shelfcast.models.forecasting import MODEL_SCHEMA, forecast, load_model, save_model
from shelfcast.operators.evaluation import compute_forecast_accuracy
from shelfcast.operators.forecasts import build_published_forecast
from shelfcast.series import WEEKLY
from shelfcast.sources import schemas
from shelfcast.sources.tables import replace_table
from tests.support import KEYS, collect_sorted, day, frame, collect_tuples

WEEKS = [("2024-10-07", 0), ("2024-10-14", 1), ("2024-10-21", 0)]


@pytest.fixture
def models(spark):
    """Return an AR(1) model: mean 100, phi 0.5, sigma 10, last residual 20, holiday effect 30."""
    se_path = [10.0, 125**0.5, 131.25**0.5]
    row = (
        "1",
        "tea",
        day("2024-09-30"),
        {"has_holiday": 30.0},
        [110.0, 105.0, 102.5],
        se_path,
    )
    return spark.createDataFrame([row], schemas.to_ddl(schemas.SERIES | MODEL_SCHEMA))


def make_future_regressors(spark, weeks):
    rows = [("1", "tea", *week) for week in weeks]
    columns = "store_number category_name week_start has_holiday"
    return frame(spark, schemas.REGRESSOR_PLANS, columns, *rows).drop("has_payday")


def test_published_forecast_matches_manual_calculation(spark, models):
    extra_rows = [("2024-10-28", 1), ("2024-10-28", 1), ("2024-10-08", 1), (None, 1)]
    forecasts = forecast(
        models, make_future_regressors(spark, WEEKS + extra_rows), WEEKLY, horizon=3
    )
    assert collect_tuples(
        build_published_forecast(forecasts, WEEKLY, 0.9).drop(*KEYS, "generated_at")
    ) == [
        ("2024-10-07", 110.00, 93.55, 126.45),
        ("2024-10-14", 135.00, 116.61, 153.39),
        ("2024-10-21", 102.50, 83.66, 121.34),
    ]


def test_later_start_skips_steps_without_requiring_their_regressors(spark, models):
    calendar = make_future_regressors(spark, WEEKS[1:]).drop(*KEYS)
    forecasts = forecast(models, calendar, WEEKLY, horizon=2, start=day("2024-10-14"))
    assert collect_sorted(forecasts, "step forecast_value") == [(2, 135.0), (3, 102.5)]


@pytest.mark.parametrize(
    ("horizon", "start"),
    [(4, None), (3, "2024-10-14"), (1, "2024-09-30"), (1, "2024-10-08")],
)
def test_rejects_periods_outside_fitted_horizon(spark, models, horizon, start):
    with pytest.raises(PySparkException, match="outside the fitted horizon: 1, tea"):
        forecast(
            models,
            make_future_regressors(spark, WEEKS),
            WEEKLY,
            horizon,
            start and day(start),
        ).count()


@pytest.mark.parametrize("second", [[], 2 * [WEEKS[1]], [("2024-10-14", None)]])
def test_invalid_regressors_fail_job_and_preserve_existing_table(
    spark, models, tmp_path, second
):
    replace_table(spark.range(2), str(tmp_path))
    forecasts = forecast(
        models, make_future_regressors(spark, WEEKS[::2] + second), WEEKLY, horizon=3
    )
    with pytest.raises(
        PySparkException, match="missing or repeated: 1, tea, 2024-10-14"
    ):
        replace_table(build_published_forecast(forecasts, WEEKLY, 0.9), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_missing_model_regressor_raises(models):
    with pytest.raises(PySparkException, match="regressors are missing"):
        forecast(models, None, WEEKLY, horizon=3).count()


def test_save_model_round_trips_and_overwrites_existing_models(spark, models, tmp_path):
    save_model(models.withColumn("store_number", F.lit("earlier")), str(tmp_path))
    save_model(models, str(tmp_path))
    assert load_model(spark, str(tmp_path)).collect() == models.collect()
    with pytest.raises(schemas.SchemaError, match="se_path is missing"):
        save_model(models.drop("se_path"), str(tmp_path))


def test_mape_skips_zero_actuals_preserves_sign_and_rounds_half_away_from_zero(spark):
    schema = {
        "case": "string",
        "actual_sales": schemas.MONEY_TYPE,
        "forecast_value": "double",
    }
    rows = [
        ("mixed", 100, 110),
        ("mixed", 0, 50),
        ("mixed", 200, 150),
        ("negative", -100, 50),
    ]
    rows += [("zero", 0, 1), ("zero", 0, 2), ("half", -1, -1), ("half", "-1.01", -1.25)]
    report = compute_forecast_accuracy(
        frame(spark, schema, " ".join(schema), *rows), ["case"]
    )
    assert collect_sorted(report) == [
        ("half", -11.88, -1.01, -1.13, 2),
        ("mixed", 17.5, 100.0, 103.33, 3),
        ("negative", -150.0, -100.0, 50.0, 1),
        ("zero", None, 0.0, 1.5, 2),
    ]


def test_confidence_level_determines_bound_column_names_and_z_score():
    assert get_bound_column_names(0.995) == ("lower_99_5", "upper_99_5")
    assert_allclose(
        [*map(z_score, [0.8, 0.9, 0.95])], [1.281552, 1.644854, 1.959964], 1e-6
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        z_score(90)
