"""Model maintenance jobs that update stored models without refitting every series."""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import upkeep
from shelfcast.models.forecasting import forecast
from shelfcast.operators.evaluation import with_zero_filled_actuals
from shelfcast.operators.panels import (
    fill_gaps,
    pack_series,
    period_totals,
    spread_series,
)
from shelfcast.plans.run import Run
from shelfcast.series import SERIES_KEYS, WEEKLY, WEEKS_PER_YEAR, Span
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import materialized
from shelfcast.sources.tables import Table
from shelfcast.sources.warehouse import DatedTable

KEYS = list(SERIES_KEYS)

# Delay the initial fit so that lines from the last training day have a full day to arrive.
FIRST_FIT_DELAY = timedelta(days=2)

# Review interval in weeks, and the drift threshold on its mean error, in standard errors.
REVIEW_WEEKS = 4
DRIFT_THRESHOLD = 1.0


def refit_changed_series(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit on lines loaded before the initial fit time, then refit series changed by late data."""
    run = Run(spark, source, settings, target)
    lines = run.inputs.invoice_lines
    first_fit_at = F.lit(settings.training.days.last + FIRST_FIT_DELAY).cast(
        "timestamp_ntz"
    )
    model_table = run.warehouse.dated("models", time=None)
    initial_totals = period_totals(
        lines.filter(F.col("loaded_at") < first_fit_at), WEEKLY, settings.training
    )
    snapshot_table = run.warehouse.table("learned_totals")
    model_table.replace(
        _fit_and_materialize(
            run, snapshot_table.replace(initial_totals), settings.training
        )
    )
    changes = update_models(run, model_table, snapshot_table)
    return changes.join(model_table.read().select(*KEYS, "p", "d", "q", "sigma2"), KEYS)


def update_models(
    run: Run, model_table: DatedTable, snapshot_table: Table
) -> DataFrame:
    """Refit series whose training data differs from the snapshot; return the action per series.

    If a series has no lines left, its model is deleted. ``snapshot_table`` is updated last, so an
    update that fails before then is safe to retry.
    """
    weeks = run.settings.training
    totals = materialized(run.totals(weeks))
    changes = materialized(
        upkeep.detect_history_changes(snapshot_table.read(), totals, WEEKLY)
    )
    stale_series = changes.filter(F.col("action") != "kept")
    refitted_models = _fit_and_materialize(
        run, totals.join(stale_series, KEYS, "left_semi"), weeks
    )
    _replace_models(model_table, f"refit {uuid4()}", stale_series, refitted_models)
    snapshot_table.replace(totals)
    return changes


def retrain_on_drift(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deploy models at the cutoff and review them for drift as the holdout weeks close.

    Returns the output of :func:`review_models`, one row per ``review_week`` and series. With a
    persistent ``target``, a later run resumes from the deployed models and skips completed reviews.
    """
    run = Run(spark, source, settings, target)
    totals = materialized(_packed(run.totals(settings.complete_weeks)))
    model_table = run.warehouse.dated("models_in_service", time=None)
    if not model_table.exists():
        model_table.replace(
            _fit_and_materialize(run, totals, settings.training, WEEKS_PER_YEAR)
        )

    closed_weeks = list(settings.holdout.through(settings.complete_weeks.last))
    review_dates = closed_weeks[2 * REVIEW_WEEKS - 1 :: REVIEW_WEEKS]
    if not review_dates:
        raise ValueError(
            f"a review needs {2 * REVIEW_WEEKS} complete weeks after the cutoff"
        )
    for week in review_dates:
        if not model_table.has_applied(_review_name(week)):
            review_models(run, model_table, totals, week)
    reviews = run.warehouse.table("reviews").read()
    return reviews.select("review_week", *reviews.drop("review_week").columns)


def review_models(
    run: Run, model_table: DatedTable, totals: DataFrame, week: date
) -> DataFrame:
    """Run a champion/challenger review after ``week`` closes; store and return the decisions.

    The last four weeks are the test window, and the four before them are the drift window. A series
    that drifted gets a challenger, trained through the end of the drift window. The test window is
    out of sample for both models, and the challenger is ``promoted`` only if its test error is
    lower; otherwise it is ``rejected``. A model whose horizon ends before the next review is always
    ``renewed``, a newly active series is ``enrolled``, and all other series are ``steady``.

    ``totals`` has a row per series and week, or per series with arrays ``periods`` and ``sales``.
    """
    train_span = run.settings.training.through(week - timedelta(weeks=REVIEW_WEEKS))
    drift_span = Span(train_span[-REVIEW_WEEKS], train_span.last)
    test_span = train_span.following(REVIEW_WEEKS)
    actuals = materialized(
        _unpack_weekly_totals(totals).filter(
            drift_span.through(test_span.last).covers(WEEKLY.time)
        )
    )

    def backtest(models: DataFrame, weeks: Span) -> DataFrame:
        forecasts = forecast(
            models, run.calendar(weeks), WEEKLY, len(weeks), start=weeks.first
        )
        return with_zero_filled_actuals(
            forecasts, actuals.filter(weeks.covers(WEEKLY.time)), WEEKLY
        )

    champions = model_table.read()
    drift_scores = materialized(
        upkeep.compute_drift_scores(backtest(champions, drift_span), WEEKLY)
    )
    horizon_end = F.date_add("last_period", F.size("base_path") * WEEKLY.step)
    expires = (horizon_end < week + timedelta(weeks=REVIEW_WEEKS)).alias("expires")
    champion_status = drift_scores.join(
        champions.select(*KEYS, "last_period", expires), KEYS
    )
    stable_series = champion_status.filter(
        (F.abs("drift_score") <= DRIFT_THRESHOLD) & ~F.col("expires")
    )
    challengers = _fit_and_materialize(
        run, totals.join(stable_series, KEYS, "left_anti"), train_span, WEEKS_PER_YEAR
    )

    test_errors = upkeep.evaluate_challengers(
        backtest(champions, test_span), backtest(challengers, test_span), WEEKLY
    )
    decision = F.when(F.col("expires"), "renewed").otherwise(F.col("decision"))
    is_promoted = F.col("decision").isin("promoted", "renewed", "enrolled")
    train_end = F.when(is_promoted, F.lit(train_span.last)).otherwise(
        F.col("last_period")
    )
    decisions = run.warehouse.table(f"reviews/review_week={week}").replace(
        champion_status.join(test_errors, KEYS, "right")
        .withColumn("decision", decision)
        .withColumn("learned_through", train_end)
        .drop("last_period", "expires")
    )
    promoted_models = challengers.join(decisions.filter(is_promoted), KEYS, "left_semi")
    _replace_models(model_table, _review_name(week), promoted_models, promoted_models)
    return decisions


def _review_name(week: date) -> str:
    return f"review of {week}"


def _packed(totals: DataFrame) -> DataFrame:
    """Pack weekly totals into one row per series, which is much cheaper to filter and shuffle."""
    return pack_series(spread_series(totals, WEEKLY), WEEKLY, sales=F.col(WEEKLY.value))


def _unpack_weekly_totals(totals: DataFrame) -> DataFrame:
    """Explode packed totals to one row per series and week; return unpacked input unchanged."""
    if WEEKLY.time in totals.columns:
        return totals
    weeks = F.inline(F.arrays_zip("periods", "sales"))
    return totals.select(*KEYS, weeks.alias(WEEKLY.time, WEEKLY.value))


def _fit_and_materialize(
    run: Run, totals: DataFrame, weeks: Span, horizon: int | None = None
) -> DataFrame:
    """Fit and materialize models, since a range-partitioned write evaluates its input twice."""
    repartitioned = _unpack_weekly_totals(spread_series(totals, WEEKLY))
    panel = run.flagged(fill_gaps(repartitioned, WEEKLY, weeks, spread=False), weeks)
    return materialized(run.auto_model.fit(panel, horizon or run.settings.horizon))


def _replace_models(
    table: DatedTable, batch_id: str, series: DataFrame, new: DataFrame
) -> None:
    """Delete the models for ``series`` from the table and insert the ``new`` ones."""
    periods = table.periods_of(series)
    table.rewrite(
        batch_id,
        periods,
        lambda old: old.join(series, KEYS, "left_anti").unionByName(new),
    )
