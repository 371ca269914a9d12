"""Smoothing, curve fitting, peer grouping and forecasting for the reported time series.

Spark handles grouping and shuffling. NumPy is used only inside tasks, for computations with no
Spark built-in, on a single location's series or a fixed-size block.
"""
