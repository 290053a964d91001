"""Auto-ARIMA: per-series regression on calendar features with automatically selected ARIMA errors.

Fitting runs in a single Spark stage once the panel is repartitioned by series:

1. Pack each series into one row and remove its spikes and level shifts.
2. Regress out the regressor, seasonal and holiday effects.
3. Select the differencing order with KPSS tests on the residuals.
4. Select the ARMA orders with a stepwise AICc search.
5. Refit the regression with those ARIMA errors and forecast over the horizon.

Series that are too short, constant or invalid, or whose fit fails numerically, use their mean.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import sequences
from shelfcast.kernels.arma import candidate_orders, search_orders
from shelfcast.kernels.blocks import Kernel, series_udf
from shelfcast.kernels.cleaning import DISTURBANCES
from shelfcast.kernels.terms import (
    CalendarTerms,
    Season,
    fit_jointly,
    fit_paths,
    prepare_search,
)
from shelfcast.models import history
from shelfcast.models.forecasting import beta_map, get_contribution_column_name
from shelfcast.operators.panels import alias_columns
from shelfcast.series import WEEKLY, SeriesSpec

YEAR_DAYS = 365.25

# Yearly harmonics 4 and 8 are omitted because they duplicate quarterly harmonics 1 and 2.
SEASONS = (
    Season("yearly", YEAR_DAYS, harmonics=(1, 2, 3, 5, 6, 7)),
    Season("quarterly", YEAR_DAYS / 4, harmonics=(1, 2)),
    Season("monthly", YEAR_DAYS / 12, harmonics=(1,)),
    Season("weekly", 7, harmonics=(1, 2, 3)),
)

# Number of series per block. The regression stores dozens of terms per series. The order search
# stores only a few, and repeats its loop over time until the block's slowest fit converges.
REGRESSION_BLOCK, SEARCH_BLOCK = 64, 640


@dataclass(frozen=True)
class AutoArima:
    """Auto-ARIMA estimator that fits one model per series of a gap-free panel.

    Attributes:
        spec: the panel's column specification.
        regressors: panel columns with known future values; each gets a coefficient.
        holidays: public holiday dates by name; significant holidays get a coefficient.
        holiday_window: periods before and after a holiday that may get their own coefficients.
        seasons: candidate seasonalities; those too short for the panel's frequency are skipped.
        order: a fixed ``(p, d, q)`` to use for every series instead of searching.
        max_order: the maximum ``p + q`` to search.
        clean: whether to adjust for spikes, level shifts, late openings and closures.
    """

    spec: SeriesSpec = WEEKLY
    regressors: Sequence[str] = ()
    holidays: Mapping[str, Sequence[date]] = field(default_factory=dict)
    holiday_window: int = 0
    seasons: Sequence[Season] = SEASONS
    order: tuple[int, int, int] | None = None
    max_order: int = 5
    clean: bool = True

    def fit(self, panel: DataFrame, horizon: int) -> DataFrame:
        """Return the model table: status, orders, coefficients and ``horizon``-step paths.

        ``seasonal_path`` and ``regional_path`` are components of ``base_path``, for explainability.
        ``last_value`` and ``mean_value`` are the naive baselines the model should outperform.
        ``converged`` is true if the fit of every candidate order converged within tolerance.
        """

        def constant_path_sql(value: str) -> str:
            return f"array_repeat({value}, {horizon})"

        columns = {
            "status": _fitted_or_fallback("'fitted'", "'fallback'"),
            "n_obs": F.size("y"),
            "last_period": F.col("last_period"),
            "last_value": F.element_at("y", -1),
            "mean_value": F.col("mean_value"),
            "p": _fitted_or_fallback("search.p", "0"),
            "d": _fitted_or_fallback("d", "0"),
            "q": _fitted_or_fallback("search.q", "0"),
            "ar": _fitted_or_fallback("slice(search.ar, 1, search.p)", "array()"),
            "ma": _fitted_or_fallback("slice(search.ma, 1, search.q)", "array()"),
            "aicc": _fitted_or_fallback("array_min(search.aicc)", "NULL"),
            "converged": _fitted_or_fallback("search.settled", "true"),
            "sigma2": _fitted_or_fallback("fit.sigma2", "variance"),
            "seasons": self._detected_seasons(),
            "beta": self._beta(),
            "base_path": _fitted_or_fallback(
                "fit.base_path", constant_path_sql("mean_value")
            ),
            "se_path": _fitted_or_fallback(
                "fit.se_path", constant_path_sql("sqrt(variance)")
            ),
            "seasonal_path": _fitted_or_fallback(
                "fit.seasonal_path", constant_path_sql("0d")
            ),
            "regional_path": _fitted_or_fallback(
                "fit.regional_path", constant_path_sql("0d")
            ),
        }
        path_fields = ["base_path", "seasonal_path", "regional_path"]
        series = self._fitted(self._packed(panel), horizon, fit_paths, path_fields)
        return series.select(*self.spec.keys, *alias_columns(columns))

    def candidates(self, panel: DataFrame) -> DataFrame:
        """Return one row per series and evaluated order, with ``aicc`` and ``is_chosen``."""
        p, q = (
            F.lit(list(orders))
            for orders in zip(*candidate_orders(self._largest_order))
        )
        scores = F.arrays_zip(
            p.alias("p"), q.alias("q"), F.col("search.aicc").alias("aicc")
        )
        scores_df = self._searched(self._packed(panel)).select("*", F.inline(scores))
        return scores_df.filter(
            _fitted_or_fallback("aicc < double('inf')", "p + q = 0")
        ).select(
            *self.spec.keys,
            "p",
            _fitted_or_fallback("d", "0").alias("d"),
            "q",
            _fitted_or_fallback("aicc", "NULL").alias("aicc"),
            _fitted_or_fallback("p = search.p AND q = search.q", "true").alias(
                "is_chosen"
            ),
        )

    def decompose(self, panel: DataFrame) -> DataFrame:
        """Decompose the history into fitted components, with one row per series and period.

        The value is the sum of ``trend``, the ``*_part`` columns and the one-step ``residual``.
        ``trend`` is the one-step prediction of the cleaned series at its latest level, and
        ``step_part`` is the period's offset from that level. ``expected`` is the one-step
        prediction of the value, excluding new spikes and shifts; ``sigma`` is its standard error.
        """
        array_cols = {
            name: F.col(name) for name in ["y", "trading", "original", *self._xs]
        }
        array_cols |= {name: F.col("prepared")[name] for name in DISTURBANCES}
        array_cols |= {
            name: F.col("fit")[name] for name in ["errors", *self._components]
        }
        array_fields = ["former_effects", "errors", *self._components]
        packed_df = self._packed(panel, ["original"])
        series = self._fitted(
            packed_df, 1, fit_jointly, array_fields, DISTURBANCES
        ).select(
            *self.spec.keys,
            "is_fitted",
            _fitted_or_fallback("0d", "mean_value").alias("level"),
            _fitted_or_fallback("sqrt(fit.sigma2)", "sqrt(variance)").alias("sigma"),
            self._detected_seasons().alias("seasons"),
            "fit.effects",
            "fit.former_effects",
            F.element_at("trading", -1).alias("trades_now"),
            "periods",
            *alias_columns(array_cols),
        )
        # Index the arrays: zipping would copy all of them even when few columns are selected.
        exploded_df = series.select(
            "*", F.posexplode_outer("periods").alias("_at", "_period")
        )
        periods = exploded_df.withColumns(
            {name: F.get(f"`{name}`", F.col("_at")) for name in array_cols}
        )

        components = {f"{name}_part": f"`{name}`" for name in self._season_names}
        for i, (name, x) in enumerate(zip(self.regressors, self._xs)):
            effect = f"effects[{i}] + if(trading = trades_now, 0d, former_effects[{i}])"
            components[get_contribution_column_name(name)] = (
                f"if({x} = 0, 0d, {x} * ({effect}))"
            )
        components |= {
            f"{name}_part": f"`{name}`"
            for name in ["regional", "window", "spike", "step"]
        }
        return periods.select(
            F.col("_period").alias(self.spec.time),
            *self.spec.keys,
            F.col("original").alias(self.spec.value),
            "seasons",
            _fitted_or_fallback("base - errors", "level").alias("trend"),
            *(
                _fitted_or_fallback(expr, "0d").alias(name)
                for name, expr in components.items()
            ),
            _fitted_or_fallback("errors", "y - level").alias("residual"),
            _fitted_or_fallback("y - errors - spike - shift", "level").alias(
                "expected"
            ),
            "sigma",
        )

    @cached_property
    def _terms(self) -> CalendarTerms:
        epoch, step = date(1970, 1, 1), self.spec.step
        holiday_epoch_days = [
            sorted((day - epoch).days for day in days)
            for _, days in sorted(self.holidays.items())
        ]
        detectable = [
            season
            for season in self.seasons
            if season.days > 2 * max(season.harmonics) * step
        ]
        return CalendarTerms(step, detectable, holiday_epoch_days, self.holiday_window)

    @property
    def _largest_order(self) -> int:
        return self.order[0] + self.order[2] if self.order else self.max_order

    @property
    def _season_names(self) -> list[str]:
        return [season.name for season in self._terms.seasons]

    @property
    def _components(self) -> list[str]:
        """Names of the fitted arrays that sum to the series, excluding regressor effects."""
        return ["base", "regional", "window", *self._season_names]

    @property
    def _xs(self) -> list[str]:
        return history.get_regressor_aliases(self.regressors)

    @property
    def _inputs(self) -> list[Column | str]:
        """Packed columns passed to the regression kernels after the series values."""
        return ["trading", F.unix_date("last_period"), *self._xs]

    def _beta(self) -> Column:
        effects = (
            _fitted_or_fallback(f"fit.effects[{i}]", "0d")
            for i in range(len(self.regressors))
        )
        return beta_map(dict(zip(self.regressors, effects)))

    def _detected_seasons(self) -> Column:
        seasons = enumerate(self._season_names)
        season_exprs = [
            f"if(fit.has_season[{i}], '{name}', NULL)" for i, name in seasons
        ]
        names = _fitted_or_fallback(f"array({', '.join(season_exprs)})", "array()")
        return F.array_compact(names.cast("array<string>"))

    def _packed(self, panel: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Pack the panel into one row per series, including arrays for ``extra_cols``."""
        spec, regressor_cols = self.spec, self._xs
        sanitized_df = history.sanitize_panel(panel, spec, self.regressors)
        series = history.pack_history(sanitized_df, spec, regressor_cols, extra_cols)
        return (
            history.with_trading_flag(series, spec.step, regressor_cols)
            if self.clean
            else series
        )

    def _searched(
        self, series: DataFrame, disturbances: Sequence[str] = ()
    ) -> DataFrame:
        """Run the order search, adding ``d``, ``search`` and ``prepared`` with ``disturbances``."""
        kernel = partial(prepare_search, self._terms, self.clean, disturbances)
        array_fields = (
            f"{name} array<double>" for name in ["u", "adjusted", *disturbances]
        )
        prepare_udf = series_udf(
            kernel, ", ".join(["d int", *array_fields]), REGRESSION_BLOCK
        )
        fixed_p, d, _ = self.order or (None, F.col("prepared.d"), None)
        search_kwargs = {
            "max_order": self._largest_order,
            "other_terms": len(self.regressors) + 1,
        }
        search_udf = series_udf(
            partial(search_orders, fixed_p=fixed_p, **search_kwargs),
            "p int, q int, ar array<double>, ma array<double>, aicc array<double>, settled boolean",
            SEARCH_BLOCK,
        )
        prepared_df = series.withColumn("prepared", prepare_udf("y", *self._inputs))
        return prepared_df.withColumn("d", F.lit(d)).withColumn(
            "search", search_udf("prepared.u", "d")
        )

    def _fitted(
        self,
        series: DataFrame,
        horizon: int,
        kernel: Kernel,
        array_fields: Sequence[str],
        disturbances: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``search`` and the final ``fit`` to packed series, plus ``variance`` for fallbacks.

        ``array_fields`` names the arrays that ``kernel`` returns after ``se_path``.
        """
        if horizon < 1:
            raise ValueError("the horizon must be at least one period")
        base_schema = "sigma2 double, effects array<double>, has_season array<boolean>"
        schema = ", ".join(
            [
                base_schema,
                *(f"`{name}` array<double>" for name in ["se_path", *array_fields]),
            ]
        )
        fit_udf = series_udf(
            partial(kernel, self._terms, horizon), schema, REGRESSION_BLOCK
        )
        variance = F.zeroifnull(sequences.variance(F.array_compact("y")))
        inputs = ["d", "search.ar", "search.ma", "prepared.adjusted", *self._inputs]
        return (
            self._searched(series, disturbances)
            .withColumn("fit", fit_udf(*inputs))
            .withColumn("is_fitted", F.expr("is_fitted AND fit.sigma2 < double('inf')"))
            .withColumn("variance", F.when(~F.col("is_fitted"), variance))
        )


def fit_models(
    panel: DataFrame,
    spec: SeriesSpec,
    regressors: Sequence[str] = (),
    horizon: int = 12,
    **options,
) -> DataFrame:
    """Fit a model to every series. ``options`` are passed to :class:`AutoArima`."""
    return AutoArima(spec, regressors, **options).fit(panel, horizon)


def extract_coefficients(models: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return one coefficient per model and ``term`` (each regressor, ``ar1``, ``ma1``, etc.)."""

    def lag_coefficient_map(col_name: str) -> Column:
        return F.map_from_arrays(
            F.expr(f"transform({col_name}, (_, i) -> '{col_name}' || (i + 1))"),
            col_name,
        )

    terms = F.explode(
        F.map_concat("beta", lag_coefficient_map("ar"), lag_coefficient_map("ma"))
    ).alias("term", "coefficient")
    seasons = F.array_join("seasons", ",").alias("seasons")
    return models.select(
        *spec.keys, "status", "p", "d", "q", "aicc", "converged", seasons, terms
    )


def _fitted_or_fallback(fitted_sql: str, fallback_sql: str) -> Column:
    """Evaluate ``fitted_sql`` for fitted series and ``fallback_sql`` otherwise."""
    return F.expr(f"if(is_fitted, {fitted_sql}, {fallback_sql})")
