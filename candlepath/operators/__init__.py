"""DataFrame operators: series windows, indicators, cleaning, metrics."""
