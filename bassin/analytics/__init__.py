"""Queries on the models for analysts and dashboards: curves, rankings, breakdowns and time series."""
