"""Job registry: functions in the job modules whose first parameters are ``spark, source``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    backtests,
    cross_series,
    demand,
    exploration,
    features,
    fixed_models,
    incremental,
    insight,
    model_upkeep,
    preparation,
    production,
    quality,
    regressors,
    scoring,
)
from shelfcast.streaming import closing, forecasts, name_watch, staging, totals

_MODULES = (
    exploration,
    quality,
    demand,
    features,
    regressors,
    preparation,
    production,
    insight,
    fixed_models,
    backtests,
    cross_series,
    scoring,
    incremental,
    model_upkeep,
    staging,
    totals,
    closing,
    name_watch,
    forecasts,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
