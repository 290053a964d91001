"""Model fitting and forecasting for each time series in a panel."""
