"""DataFrame transformations that operate on any number of time series."""
