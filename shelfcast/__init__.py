"""Sales analytics and forecasting for many time series in parallel, built on PySpark."""

from shelfcast.series import DAILY, WEEKLY, SeriesSpec, Span
from shelfcast.settings import Settings

__all__ = ["DAILY", "WEEKLY", "SeriesSpec", "Settings", "Span"]
