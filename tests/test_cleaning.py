"""Test that AutoArima's vectorized cleaning and differencing match the Spark column operators."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from shelfcast.functions import sequences
from shelfcast.kernels import arma, cleaning
from shelfcast.models.auto_arima import AutoArima
from shelfcast.models.regression import with_effects
from shelfcast.operators.decomposition import (
    adjust_level_shifts,
    clean_spikes,
    recurs_seasonally,
)
from shelfcast.series import DAY, WEEK, WEEKLY, SeriesSpec, Span
from tests.support import CALENDAR, day, to_pandas, make_weekly_panel
from tests.test_plans import get_query_plan

SERIES, PERIODS = 24, 450
T = np.arange(PERIODS)


def test_fit_and_decompose_plans_have_no_window_operator(spark):
    panel = make_weekly_panel(spark, np.ones((2, 30)), CALENDAR)
    for df in [AutoArima().fit(panel, horizon=1), AutoArima().decompose(panel)]:
        assert "Window" not in get_query_plan(df)


@pytest.mark.parametrize("step", [WEEK, DAY])
def test_kernel_spikes_and_level_shifts_match_window_operators(spark, step):
    rng = np.random.default_rng(step)
    shape = (SERIES, PERIODS)
    periods_per_year = 364 // step
    flag = 1.0 * (rng.random(shape) < 0.3)
    holiday = rng.random(shape) < 0.1
    price = rng.uniform(1, 3, shape)
    price[0], price[1] = 0.1, flag[1]
    y = 300 + 50 * flag - 20 * price + rng.normal(0, 5, shape)
    y += 400 * (rng.random(shape) < 0.02) + 300 * (T % periods_per_year == 30)
    y += 200 * (T > rng.integers(0, PERIODS, (SERIES, 1)))
    y[2:5] += 500 * (T % periods_per_year > 20)
    y[5:8] *= rng.random((3, PERIODS)) < 0.7
    observed = T >= np.resize([0, 0, 0, 130, PERIODS - 22], (SERIES, 1))

    spec = SeriesSpec(WEEKLY.keys, WEEKLY.time, WEEKLY.value, step)
    span = Span(day("2017-01-02"), day("2017-01-02"), step).following(PERIODS)
    panel = make_weekly_panel(
        spark, y, span, flag=flag, price=price, holiday=holiday, known=observed
    )
    weekday_spec = spec.split_by("weekday").of("rest")
    nonzero_rate = F.expr("avg(if(flag = 0, int(weekly_sales != 0), NULL))").over(
        weekday_spec.around(6)
    )
    is_yearly = recurs_seasonally(
        F.expr("rest - cleaned"), spec, periods_per_year, slack=1
    )
    expected_df = (
        with_effects(panel.where("known"), spec, ["flag", "price"])
        .withColumn(
            "rest", F.expr("weekly_sales - flag_effect * flag - price_effect * price")
        )
        .withColumn("weekday", F.weekday(spec.time))
        .transform(
            clean_spikes,
            weekday_spec,
            6,
            6,
            (F.zeroifnull(nonzero_rate) <= 0.75) | F.col("holiday"),
        )
        .withColumn(
            "cleaned", F.when(is_yearly, F.col("rest")).otherwise(F.col("cleaned"))
        )
        .transform(adjust_level_shifts, spec.of("cleaned"), 13, 5, periods_per_year)
        .selectExpr(
            "*", "rest - cleaned spike", "shift_size shift", "cleaned - adjusted step"
        )
    )
    expected = to_pandas(expected_df, *spec.grain)

    y, *x = (np.where(observed, values, np.nan).T for values in (y, flag, price))
    actual = cleaning.find_disturbances(y, x, holiday.T, step)
    for name in cleaning.DISTURBANCES:
        assert expected[name].any()
        assert_allclose(actual[name].T[observed], expected[name], atol=1e-9)


def test_kernel_differencing_order_matches_kpss_column_expressions(spark):
    noise = np.random.default_rng(0).normal(size=(20, 120))
    random_walks = noise.cumsum(axis=1)
    u = np.vstack([noise, random_walks, random_walks.cumsum(axis=1), 0.1 + 0 * noise])
    u[T[:120] < np.resize([0, 0, 60, 117, 119], (len(u), 1))] = np.nan

    df = spark.createDataFrame(
        [(s[~np.isnan(s)].tolist(),) for s in u], "u array<double>"
    )
    diffs = sequences.differences(F.col("u"))
    lag1_product = sequences.dot(diffs, sequences.drop_first(diffs, 1))
    diff_kpss = F.when(
        2 * lag1_product > sequences.dot(diffs, diffs), sequences.kpss(diffs)
    )
    order = sequences.differencing_order(
        sequences.kpss(F.col("u")), diff_kpss.otherwise(0.0)
    )
    expected = [d for (d,) in df.select(order).collect()]
    assert set(expected) == {0, 1, 2}
    assert_array_equal(arma.select_differencing_order(u.T), expected)
