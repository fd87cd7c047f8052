"""DataFrame-to-DataFrame operators: statistics, sampling, windows, preprocessing,
metrics, forecasting and model selection."""
