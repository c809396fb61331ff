"""Forecasting models and statistical tests, fitted for all stations in parallel.

Spark builds and partitions the series, joins saved model state to them, and explodes and scores forecasts.
Only the inherently sequential step, fitting a single series, runs in NumPy inside a task.
"""
