"""Jobs that build future holiday and payday regressors and estimate their effects on sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import fixed_order, regression
from shelfcast.operators import calendars, forecasts, holidays
from shelfcast.operators.panels import distinct_series
from shelfcast.plans.run import EFFECT_COLUMNS, REGRESSORS, Run
from shelfcast.series import SERIES_KEYS, WEEKLY, monday_of
from shelfcast.settings import DEFAULTS, Settings


def future_regressors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write next quarter's flags for every modelled series, based only on each week's Monday."""
    run = Run(spark, source, settings, target)
    series_names = run.dated_lines().select(*SERIES_KEYS, "store_name").distinct()
    series = distinct_series(
        run.in_scope(run.cleaned(series_names), modelled=True), SERIES_KEYS
    )
    future_flags = calendars.future_regressors(
        series, _build_week_start_calendar(run), settings.coming_quarter
    )
    return run.warehouse.table("future_regressors_by_monday").replace(future_flags)


def future_regressors_whole_week(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build next quarter's whole-week flags, as in training; mark where the Monday rule differs."""
    run = Run(spark, source, settings)
    flags = F.struct(*REGRESSORS)
    monday_flags = _build_week_start_calendar(run).select(
        WEEKLY.time, flags.alias("by_monday")
    )
    comparison = (
        calendars.with_calendar(
            run.calendar(settings.coming_quarter), monday_flags, WEEKLY.time
        )
        .withColumn("rules_differ", flags != F.col("by_monday"))
        .drop("by_monday")
    )
    series = distinct_series(run.dated_lines(), SERIES_KEYS)
    return calendars.future_regressors(series, comparison, settings.coming_quarter)


def check_regressor_plans(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that the planned regressors cover every series and published week exactly once."""
    run = Run(spark, source, settings)
    series = distinct_series(run.dated_lines(), SERIES_KEYS)
    return forecasts.check_regressor_plans(
        run.inputs.regressor_plans, series, settings.published
    )


def forecast_planned_regressors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast with planned regressors; write series with invalid plans to ``refused_plans``."""
    run = Run(spark, source, settings, target)
    plans = run.inputs.regressor_plans
    weeks = settings.published
    panel = run.flagged_panel(settings.complete_weeks)
    effects = run.warehouse.table("planning_effects").replace(
        regression.fit_regressor_effects(panel, WEEKLY, REGRESSORS)
    )
    rejected_series = run.warehouse.table("refused_plans").replace(
        forecasts.check_regressor_plans(plans, effects, weeks).filter(
            ~F.col("is_ready")
        )
    )
    accepted_effects = effects.join(rejected_series, list(SERIES_KEYS), "left_anti")
    lift = sum(F.col(flag) * F.col(regression.effect_name(flag)) for flag in REGRESSORS)
    planned_flags = plans.filter(F.col(WEEKLY.time).isin(list(weeks))).distinct()
    return planned_flags.join(accepted_effects, list(SERIES_KEYS)).select(
        F.col(WEEKLY.time).alias("forecast_date"),
        *SERIES_KEYS,
        F.col("intercept").alias("baseline_sales"),
        lift.alias("planned_lift"),
        (F.col("intercept") + lift).alias("predicted_sales"),
    )


def regional_holidays(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add regional public holiday names and counts to every training week of every series."""
    run = Run(spark, source, settings)
    panel = run.panel(settings.training)
    return holidays.add_regional_holidays(
        panel, WEEKLY.time, run.public_holidays
    ).select(
        *panel.columns,
        F.size("holidays").alias("holiday_count"),
        F.array_join("holidays", ",").alias("holiday_names"),
    )


def regressor_effects(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the holiday-week and payday-week effects for each series by least squares."""
    panel = Run(spark, source, settings).flagged_panel(settings.training)
    fits = regression.fit_regressor_effects(panel, WEEKLY, REGRESSORS)
    return fits.select(*SERIES_KEYS, "intercept", *EFFECT_COLUMNS, "r_squared")


def robust_regressor_effects(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate holiday and payday effects with Huber loss to limit the influence of bulk orders."""
    panel = Run(spark, source, settings).flagged_panel(settings.training)
    fits = fixed_order.fit_huber_regression(panel, WEEKLY, REGRESSORS)
    return fits.select(*SERIES_KEYS, "intercept", *EFFECT_COLUMNS, "threshold", "loss")


def regional_holiday_effects(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each public holiday's effect per series, jointly with the two weekly regressors."""
    run = Run(spark, source, settings)
    weeks = settings.training
    calendar = sorted(run.calendar(weeks).collect())
    terms = {"intercept": [1] * len(weeks)}
    terms |= {flag: [week[flag] for week in calendar] for flag in calendars.WEEK_FLAGS}
    for name, dates in holidays.collect_dates_by_name(run.public_holidays).items():
        holiday_weeks = set(map(monday_of, dates))
        terms[f"{settings.holiday_region}:{name}"] = [
            int(week in holiday_weeks) for week in weeks
        ]

    counts = F.map_from_arrays(
        F.lit(list(terms)), F.lit([sum(flags) for flags in terms.values()])
    )
    effects = regression.fit_shared_term_effects(
        run.totals(weeks), WEEKLY, weeks, terms
    )
    flagged_weeks = counts[F.col("term")].alias("flagged_weeks")
    return effects.select(*SERIES_KEYS, "term", flagged_weeks, "effect")


def _build_week_start_calendar(run: Run) -> DataFrame:
    return calendars.week_calendar(
        run.inputs.holiday_dates,
        run.settings.coming_quarter,
        calendars.PAYDAY_WEEK_STARTS,
        "start",
    )
