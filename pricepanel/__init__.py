"""pricepanel: Spark operators for daily price panels.

The library turns raw, text-typed price rows (one reported price per state,
commodity, day and price type) into a validated long table, a wide
retail/wholesale panel with a margin, a star schema, and a set of exact
statistics (summaries, rank tests, variance tests, a fixed-effects regression,
power analysis and resampling). Every operator takes and returns Spark
DataFrames and does its heavy work on the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
