"""Unit tests for operators, using inputs small enough to verify by hand."""

from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from shelfcast.models import regression
from shelfcast.operators import (
    calendars,
    decomposition,
    demand,
    filters,
    panels,
    profiles,
    rankings,
)
from shelfcast.plans.run import Run
from shelfcast.series import DAILY, DAY, WEEKLY, Span
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from tests.support import (
    CALENDAR,
    KEYS,
    collect_sorted,
    day,
    frame,
    sales,
    to_pandas,
    collect_tuples,
    make_weekly_panel,
)

TWO_WEEK_SPAN = Span(day("2024-01-03"), day("2024-01-16"), DAY)

# Generates (day offset, store, amount); the day may fall just outside TWO_WEEK_SPAN.
LINE_STRATEGY = st.tuples(
    st.integers(-2, 15), st.sampled_from("ab"), st.none() | st.integers(-9, 9)
)


def names(spark, *rows):
    return frame(spark, schemas.NAME_EXCLUSIONS, "store_number store_name", *rows)


def holidays(spark, *dates):
    return frame(spark, schemas.HOLIDAY_DATES, "holiday_date", *zip(dates))


def make_single_series(spark, values, **flags):
    return make_weekly_panel(spark, np.array([values], dtype=float), CALENDAR, **flags)


def test_date_ranges_are_derived_from_years_and_cutoff():
    span_names = (
        "days weeks complete_weeks training holdout published coming_quarter".split()
    )
    spans = [getattr(DEFAULTS, name) for name in span_names]
    assert [(str(span.first), len(span)) for span in spans] == [
        ("2017-01-01", 2922),
        ("2016-12-26", 419),
        ("2017-01-02", 417),
        ("2017-01-02", 405),
        ("2024-10-07", 12),
        ("2025-01-06", 12),
        ("2025-01-06", 13),
    ]


@pytest.mark.parametrize(
    "faulty",
    [
        {"cutoff": day("2024-09-24")},
        {"cutoff": day("2024-09-30"), "horizon": 13},
        {"horizon": 0},
        {"first_year": 2025},
    ],
)
def test_invalid_settings_raise_value_error(faulty):
    with pytest.raises(ValueError):
        Settings(**faulty)


def test_filter_allowed_values_accepts_collections_and_dataframes(spark):
    df = names(
        spark, ("1", "a"), ("1", "a"), ("01", "a"), (None, "a"), ("1", None), ("1", "A")
    )
    lookup_dfs = dict.fromkeys(df.columns, names(spark, ("1", "a"), ("1", "a")))
    for allowed in [{"store_number": ["1"], "store_name": {"a"}}, lookup_dfs]:
        assert collect_sorted(filters.filter_allowed_values(df, allowed)) == 2 * [
            ("1", "a")
        ]


def test_filter_years_bounds_are_inclusive(spark):
    dates_df = holidays(
        spark, "2019-12-31", "2020-01-01", "2021-12-31", "2022-01-01", None
    )
    assert filters.filter_years(dates_df, "holiday_date", 2020).count() == 3
    filtered_df = filters.filter_years(dates_df, "holiday_date", 2020, 2021)
    assert collect_sorted(filtered_df) == [("2020-01-01",), ("2021-12-31",)]


def test_exclude_rows_also_drops_null_names_for_matching_store(spark):
    df = names(spark, ("a", "x"), ("a", "y"), ("a", None), ("b", "x"), ("b", None))
    filtered_df = filters.exclude_rows(df, names(spark, ("a", "x")))
    assert collect_sorted(filtered_df) == [("a", "y"), ("b", None), ("b", "x")]


def test_canonical_names_replace_variants_and_are_null_for_unmatched_stores(spark):
    roster_df = frame(
        spark, schemas.STORE_ROSTER, "store_number canonical_name", ("a", "A")
    )
    df = names(spark, ("a", "old"), ("a", "new"), ("b", "raw"))
    assert collect_sorted(filters.apply_canonical_names(df, roster_df)) == [
        ("a", "A"),
        ("a", "A"),
        ("b", None),
    ]


def test_training_and_holdout_splits_do_not_overlap(spark):
    weeks_df = calendars.week_spine(spark, DEFAULTS.weeks)
    splits = filters.split_by_time(
        weeks_df, "week_start", DEFAULTS.training, DEFAULTS.holdout
    )
    assert [split_df.count() for split_df in splits] == [405, 12]
    with pytest.raises(ValueError, match="must start after"):
        filters.split_by_time(
            weeks_df, "week_start", DEFAULTS.complete_weeks, DEFAULTS.holdout
        )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(LINE_STRATEGY))
def test_fill_gaps_returns_one_row_per_day_and_preserves_totals(spark, lines):
    rows = [
        (TWO_WEEK_SPAN.first + timedelta(offset), store, "tea", amount)
        for offset, store, amount in lines
    ]
    filled_df = panels.fill_gaps(
        panels.period_totals(sales(spark, *rows), DAILY), DAILY, TWO_WEEK_SPAN
    )
    assert collect_sorted(filled_df, "store_number date daily_sales") == [
        (store, str(date), sum(row[3] or 0 for row in rows if row[:2] == (date, store)))
        for store in sorted({row[1] for row in rows if row[0] in TWO_WEEK_SPAN})
        for date in TWO_WEEK_SPAN
    ]


def test_partial_weeks_aggregate_only_days_in_range(spark):
    calendar_df = calendars.day_calendar(
        holidays(spark, "2024-01-01", "2024-01-14"), TWO_WEEK_SPAN
    )
    daily_df = calendar_df.withColumn("n", F.lit(1))
    weekly_df = panels.weekly_totals(daily_df, (), {"n": "n"}, calendars.WEEK_FLAGS)
    assert collect_sorted(weekly_df) == [
        ("2024-01-01", 5.0, 0, 0, 5),
        ("2024-01-08", 7.0, 1, 0, 7),
        ("2024-01-15", 2.0, 0, 1, 2),
    ]


def test_whole_week_and_week_start_rules_flag_different_weeks(spark):
    holidays_df = holidays(spark, "2025-01-20", "2025-02-12")
    quarter = DEFAULTS.coming_quarter

    def get_flagged_weeks(calendar_df, flag):
        return [
            week[5:]
            for week, is_set in collect_sorted(calendar_df, f"week_start {flag}")
            if is_set
        ]

    whole_week_df = calendars.week_calendar(holidays_df, quarter)
    assert get_flagged_weeks(whole_week_df, "has_holiday") == ["01-20", "02-10"]
    assert get_flagged_weeks(whole_week_df, "has_payday") == [
        "01-13",
        "01-27",
        "02-10",
        "02-24",
        "03-10",
        "03-31",
    ]
    week_start_df = calendars.week_calendar(holidays_df, quarter, (1, 3), rule="start")
    assert get_flagged_weeks(week_start_df, "has_holiday") == ["01-20"]
    assert get_flagged_weeks(week_start_df, "has_payday") == ["02-03", "03-03"]


def test_builtin_holidays_match_known_dates(spark):
    run = Run(spark, "no tables needed", Settings(builtin_holidays=True))
    dates = [date for (date,) in collect_sorted(run.public_holidays, "holiday_date")]
    expected_2024 = "01-01 01-15 02-19 05-27 06-19 07-04 09-02 10-14 11-11 11-28 12-25"
    assert [
        date[5:] for date in dates if date.startswith("2024")
    ] == expected_2024.split()
    assert "2021-05-31" in dates and "2025-01-20" in dates and "2020-06-19" not in dates


def test_regular_frequency_requires_exactly_one_row_per_monday(spark):
    dates = {"ok": [1, 8, 15], "gap": [1, 22, 29], "twice": [1, 1], "sunday": [7, 8]}
    rows = [
        (f"2024-01-{n:02d}", store, "tea", 1)
        for store, days in dates.items()
        for n in days
    ]
    assert collect_sorted(
        demand.check_frequency(sales(spark, *rows), ["store_number"], "date")
    ) == [
        ("gap", 3, 0, 0, 2, 21, 7, False),
        ("ok", 3, 0, 0, 0, 7, 7, True),
        ("sunday", 2, 0, 1, 0, 1, 1, False),
        ("twice", 1, 1, 0, 0, None, None, False),
    ]


def test_rankings_break_ties_by_key_and_put_nulls_last(spark):
    amounts = [("b", 5), (None, 5), ("B", 5), ("a", None), ("c", -1)]
    sales_df = sales(spark, *(("2020-01-01", "1", *amount) for amount in amounts))
    ranked = collect_tuples(
        rankings.top_categories(sales_df, since=2020, k=4), "category_name"
    )
    assert ranked == [("B",), ("b",), (None,), ("c",)]


@pytest.mark.parametrize(
    ("dollars", "billions"), [("5000000", 0.01), ("4999999.99", 0.0)]
)
def test_billions_are_rounded_from_the_exact_sum(spark, dollars, billions):
    profile_df = profiles.profile_dataset(sales(spark, (None, None, None, dollars)))
    assert collect_tuples(profile_df) == [(None, None, 1, 0, 0, billions)]


def test_ranks_and_shares_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sales_df = sales(
        session, *(("2020-01-01", f"{n:03d}", "abb"[n % 3], 1) for n in range(100))
    )
    ranked = to_pandas(rankings.rank_series(sales_df), *KEYS)
    assert ranked["overall_rank"].tolist() == list(range(1, 101))
    assert ranked["category_rank"].equals(
        ranked.groupby("category_name").cumcount() + 1
    )
    assert_allclose(ranked["cumulative_share"], ranked["overall_rank"] / 100)
    assert "".join(ranked["revenue_tier"]) == 80 * "A" + 15 * "B" + 5 * "C"


@pytest.mark.parametrize(("distance", "is_spike"), [(22239, False), (22240, True)])
def test_value_at_hampel_threshold_is_not_a_spike(spark, distance, is_spike):
    panel = make_single_series(spark, [-5000, -5000, distance, 0, 5000])
    middle_row = to_pandas(decomposition.clean_spikes(panel, WEEKLY), "week_start").loc[
        2
    ]
    assert (middle_row["is_spike"], middle_row["cleaned"]) == (
        is_spike,
        0 if is_spike else distance,
    )


def test_level_shift_ties_resolve_to_earliest_week(spark):
    panel = make_single_series(spark, 20 * [0] + [13] + 20 * [26])
    adjusted = to_pandas(decomposition.adjust_level_shifts(panel, WEEKLY), "week_start")
    assert adjusted.loc[adjusted["is_shift"], "shift_size"].to_dict() == {20: 25.0}
    assert adjusted["adjusted"].tolist() == 20 * [25] + [13] + 20 * [26]


@pytest.mark.parametrize("season", [[3, -1, -2], [5, -1, -6, 2]])
def test_decomposition_recovers_linear_trend_and_seasonality(spark, season):
    trend = 10 + 2.0 * np.arange(14)
    panel = make_single_series(spark, trend + np.resize(season, 14))
    components = to_pandas(
        decomposition.seasonal_components(panel, WEEKLY, len(season)), "week_start"
    )
    assert_allclose(components["seasonal"], np.resize(season, 14))
    assert_allclose(
        components["trend"].dropna(), trend[len(season) // 2 : -(len(season) // 2)]
    )


def test_collinear_and_constant_regressors_get_zero_coefficients(spark):
    a, b = np.arange(12) % 2, np.arange(12) % 3
    panel = make_single_series(
        spark, 7 + 3 * a - 2 * b, a=a, not_a=1 - a, one=a * 0 + 1, b=b
    )
    fit_df = regression.fit_regressor_effects(panel, WEEKLY, ["a", "not_a", "one", "b"])
    assert_allclose(collect_tuples(fit_df.drop(*KEYS)), [(7, 3, 0, 0, -2, 1)])
    assert set(
        collect_sorted(regression.with_residuals(panel, WEEKLY, ["a", "b"]), "residual")
    ) == {(0.0,)}
