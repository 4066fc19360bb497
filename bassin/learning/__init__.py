"""Statistical models for the time series: forecasting, alert risk, clustering, spending and seasonal adjustment."""
