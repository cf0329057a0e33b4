"""Models, training and evaluation metrics for quantile forecasts of lateness series."""
