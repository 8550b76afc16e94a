"""Forecasting, classification and clustering models trained on the reports.

Forecasting models are trained on data before ``cutoff_s`` and evaluated on data after it. Each
returns the actual value alongside its prediction, so accuracy can be computed from the result.
"""
