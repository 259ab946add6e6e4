"""Weekly regional housing-market analytics on Spark.

Loads tab-separated market feeds into a Parquet lake insert-only, stages and cleans
the rows, builds a star schema of regions, region types and states, and produces
the peak and weekly average reports with the dashboard views built on them.
Every step is a function from DataFrames to a DataFrame.
"""

__all__ = ["schema"]
