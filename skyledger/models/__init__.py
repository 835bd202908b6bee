"""Robust, multivariate, predictive and clustering models that need multiple aggregations to fit."""
